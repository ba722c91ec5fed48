-- The sector that most portfolios give each ticker, ties to the lowest.
SELECT ticker, upper(trim(sector, $white_space)) AS known_sector
FROM stored_positions WHERE ticker <> '' AND known_sector <> '' GROUP BY ticker, known_sector
QUALIFY row_number() OVER (
    PARTITION BY ticker ORDER BY count(DISTINCT portfolio_id) DESC, known_sector) = 1
