-- The net shares, zero included, of every ticker a portfolio ever held on each of its dates.
SELECT portfolio_id, snapshot_date, ticker, coalesce(shares, 0) AS new_shares,
       lag(coalesce(shares, 0)) OVER in_order AS old_shares,
       lag(snapshot_date) OVER in_order AS prev_date
FROM (SELECT DISTINCT portfolio_id, snapshot_date FROM position_snapshots)
JOIN (SELECT DISTINCT portfolio_id, ticker FROM net_positions) USING (portfolio_id)
LEFT JOIN net_positions USING (portfolio_id, snapshot_date, ticker)
WINDOW in_order AS (PARTITION BY portfolio_id, ticker ORDER BY snapshot_date)
