SELECT DISTINCT * FROM (
    SELECT portfolio_id, upper(trim(ticker, $white_space)) AS ticker,
           upper(trim(ticker_role, $white_space)) AS role
    FROM universe_rows
) WHERE ticker <> '' AND role IN ('HOLDING', 'WATCHLIST', 'BENCHMARK')
