WITH daily AS (
    SELECT ticker, trade_date, close,
           close / nullif(lag(close) OVER (PARTITION BY ticker ORDER BY trade_date), 0) - 1
               AS daily_return
    FROM clean_prices_daily
)
SELECT *, CASE WHEN count(daily_return) OVER last_quarter = 63
               THEN sqrt(252) * stddev_samp(daily_return) OVER last_quarter END AS volatility_63d
FROM daily WINDOW last_quarter AS (PARTITION BY ticker ORDER BY trade_date ROWS 62 PRECEDING)
