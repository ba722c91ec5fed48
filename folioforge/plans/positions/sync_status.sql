WITH pulls AS (
    SELECT portfolio_id, pulled_at, n_rows, list(rule) AS header_rules, count(rule) AS n_rules
    FROM sheet_fields GROUP BY ALL
), broken AS (
    SELECT portfolio_id, pulled_at, list(rule) AS row_rules FROM sheet_row_violations GROUP BY ALL
), filled AS (
    SELECT DISTINCT portfolio_id, pulled_at, true AS has_positions
    FROM sheet_data_rows WHERE ticker <> ''
)
SELECT portfolio_id, pulled_at, n_rows,
       CASE WHEN n_rows = 0 THEN 'empty_sheet'
            WHEN list_contains(header_rules, 'unmapped') THEN 'bad_mapping'
            WHEN n_rules > 0 THEN 'bad_columns'
            WHEN list_contains(row_rules, 'bad_shares') THEN 'bad_shares'
            WHEN has_positions IS NULL THEN 'no_positions'
            WHEN list_contains(row_rules, 'duplicate_ticker') THEN 'duplicate_ticker'
            WHEN list_contains(row_rules, 'negative_shares') THEN 'negative_shares'
            ELSE 'ok' END AS status
FROM pulls
LEFT JOIN broken USING (portfolio_id, pulled_at)
LEFT JOIN filled USING (portfolio_id, pulled_at)
