SELECT portfolio_id, snapshot_date, row_no, 'negative_shares' AS rule, nullif(ticker, '') AS ticker
FROM stored_positions WHERE shares < 0
UNION ALL
SELECT portfolio_id, snapshot_date, row_no, 'blank_ticker', NULL
FROM stored_positions WHERE coalesce(ticker, '') = ''
UNION ALL
SELECT portfolio_id, snapshot_date, row_no, 'duplicate_ticker', ticker
FROM stored_positions WHERE ticker <> ''
QUALIFY row_number() OVER (PARTITION BY portfolio_id, snapshot_date, ticker ORDER BY row_no) = 2
