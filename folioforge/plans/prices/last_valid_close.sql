SELECT ticker, trade_date, close, dense_rank() OVER (ORDER BY trade_date DESC) - 1 AS days_behind
FROM clean_prices_daily WHERE trade_date <= DATE '2025-06-30'
QUALIFY trade_date = max(trade_date) OVER (PARTITION BY ticker)
