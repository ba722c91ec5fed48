SELECT portfolio_id, pulled_at, row_no, 'bad_shares' AS rule, ticker, shares_text
FROM sheet_data_rows WHERE bad_shares
UNION ALL
SELECT portfolio_id, pulled_at, row_no, 'negative_shares', ticker, shares_text
FROM sheet_data_rows WHERE ticker <> '' AND shares < 0
UNION ALL
SELECT portfolio_id, pulled_at, row_no, 'duplicate_ticker', ticker, shares_text
FROM sheet_data_rows WHERE ticker <> ''
QUALIFY row_number() OVER (PARTITION BY portfolio_id, pulled_at, ticker ORDER BY row_no) = 2
