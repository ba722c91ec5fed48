-- The dates on which any ticker has a close, numbered in order.
SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS day_no
FROM clean_prices_daily GROUP BY trade_date
