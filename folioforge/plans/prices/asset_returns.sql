SELECT ticker, period, lag(period) OVER in_order AS prev_period,
       date_diff('month', prev_period, period) AS months_spanned,
       close / nullif(lag(close) OVER in_order, 0) - 1 AS asset_return
FROM monthly_closes WINDOW in_order AS (PARTITION BY ticker ORDER BY period)
QUALIFY prev_period IS NOT NULL
