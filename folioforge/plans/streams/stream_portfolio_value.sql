WITH marks AS (
    SELECT ticker, trade_date, close FROM clean_prices_daily
    QUALIFY trade_date = max(trade_date) OVER (PARTITION BY ticker)
)
SELECT portfolio_id, count(ticker) AS n_positions, count(ticker) - count(close) AS n_unpriced,
       coalesce(sum(shares * close), 0) AS total_value,
       min(trade_date) AS oldest_mark, max(trade_date) AS newest_mark
FROM (SELECT DISTINCT portfolio_id, snapshot_date FROM current_positions)
LEFT JOIN net_positions USING (portfolio_id, snapshot_date)
LEFT JOIN marks USING (ticker)
GROUP BY portfolio_id
