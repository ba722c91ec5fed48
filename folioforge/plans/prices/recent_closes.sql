-- All closes on the five latest trading days of the two weeks ending on the run date.
SELECT ticker, trade_date, close FROM clean_prices_daily
WHERE trade_date BETWEEN DATE '2025-06-17' AND DATE '2025-06-30'
QUALIFY dense_rank() OVER (ORDER BY trade_date DESC) <= 5
