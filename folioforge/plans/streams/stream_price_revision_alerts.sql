SELECT ticker, trade_date, arg_min(adj_close, fetched_at) AS first_close,
       arg_max(adj_close, fetched_at) AS last_close, max(fetched_at) AS revised_at
FROM price_bars WHERE isfinite(adj_close) GROUP BY ticker, trade_date
HAVING round(abs(last_close - first_close), 9) > round(0.01 * abs(first_close), 9)
