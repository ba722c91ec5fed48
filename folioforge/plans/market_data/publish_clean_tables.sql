SELECT 'prices_daily' AS table_name, count(*) AS n_rows, count(DISTINCT ticker) AS n_symbols,
       min(trade_date) AS first_date, max(trade_date) AS last_date
FROM clean_prices_daily
UNION ALL
SELECT 'holdings', count(*), count(DISTINCT ticker), min(price_date), max(price_date)
FROM build_holdings
UNION ALL
SELECT 'universe', count(*), count(DISTINCT ticker), NULL, NULL FROM clean_universe
UNION ALL
SELECT 'macro', count(*), count(DISTINCT series_code), min(obs_date), max(obs_date)
FROM clean_macro_series
