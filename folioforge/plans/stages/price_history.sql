SELECT ticker, trade_date, close FROM clean_prices_daily SEMI JOIN portfolio_weights USING (ticker)
WHERE trade_date >= DATE '2020-06-30' AND trade_date < DATE '2025-06-30'
