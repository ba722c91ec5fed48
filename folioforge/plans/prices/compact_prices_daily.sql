SELECT date_trunc('month', trade_date)::DATE AS period, count(*) AS n_rows,
       count(DISTINCT ticker) AS n_tickers,
       count(*) FILTER (fetched_at >= TIMESTAMPTZ '2025-06-25 00:00:00Z') AS n_merged,
       sum(close) AS close_sum, max(fetched_at) AS last_fetched_at
FROM clean_prices_daily GROUP BY ALL
