SELECT fetch_date, count(*) AS n_bars, count(*) FILTER (isfinite(adj_close) IS NOT TRUE) AS n_empty,
       count(*) FILTER (trade_date < fetch_date) AS n_old,
       max(fetch_date - trade_date) AS max_lag_days
FROM (SELECT DISTINCT ON (ticker, trade_date, fetched_at)
             *, make_timestamp(epoch_us(fetched_at))::DATE AS fetch_date
      FROM price_bars)
GROUP BY fetch_date
