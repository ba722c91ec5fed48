-- Every held ticker in every month of its portfolio's calendar, with its return if it has one.
WITH calendars AS (
    SELECT DISTINCT portfolio_id, period FROM net_weights JOIN monthly_closes USING (ticker)
)
SELECT portfolio_id, ticker, weight, period,
       close / nullif(lag(close) OVER (PARTITION BY portfolio_id, ticker ORDER BY period), 0) - 1
           AS asset_return
FROM net_weights JOIN calendars USING (portfolio_id) LEFT JOIN monthly_closes USING (ticker, period)
