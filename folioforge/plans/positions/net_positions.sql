-- The non-zero net shares per snapshot and ticker.
SELECT portfolio_id, snapshot_date, ticker, round(sum(shares), 6) AS shares
FROM stored_positions WHERE ticker <> ''
GROUP BY ALL HAVING round(sum(shares), 6) <> 0
