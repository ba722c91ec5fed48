SELECT portfolio_id, snapshot_date, row_no, ticker,
       CASE WHEN isfinite(shares) THEN shares END AS shares, stock_name AS name, sector
FROM position_snapshots ANTI JOIN pulled_snapshots USING (portfolio_id, snapshot_date)
UNION ALL
SELECT portfolio_id, snapshot_date, row_no, ticker, shares, name, sector FROM pulled_snapshots
