WITH stored AS (
    SELECT ticker, trade_date, arg_max(adj_close, fetched_at) AS old_close FROM price_bars
    WHERE isfinite(adj_close) AND fetched_at < TIMESTAMPTZ '2025-06-25 00:00:00+00' GROUP BY ALL
)
SELECT ticker, trade_date, CASE WHEN old_close IS NULL THEN 'insert' ELSE 'update' END AS change,
       old_close, close AS new_close
FROM clean_prices_daily LEFT JOIN stored USING (ticker, trade_date)
WHERE old_close IS DISTINCT FROM close
