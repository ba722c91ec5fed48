SELECT * FROM clean_prices_daily
