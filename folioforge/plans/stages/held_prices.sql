SELECT ticker, max(trade_date) AS price_date, arg_max(close, trade_date) AS price
FROM recent_prices GROUP BY ticker
