WITH held AS (SELECT portfolio_id, ticker FROM current_positions WHERE ticker <> ''),
listed AS (SELECT portfolio_id, ticker FROM clean_universe WHERE role = 'HOLDING'),
issues AS (
    SELECT *, 'not_listed' AS issue FROM (SELECT * FROM held EXCEPT SELECT * FROM listed)
    UNION ALL
    SELECT *, 'not_held' FROM (SELECT * FROM listed EXCEPT SELECT * FROM held)
)
SELECT portfolio_id, ticker, issue, role IS NOT NULL AS on_watchlist
FROM issues
LEFT JOIN (SELECT * FROM clean_universe WHERE role = 'WATCHLIST') USING (portfolio_id, ticker)
