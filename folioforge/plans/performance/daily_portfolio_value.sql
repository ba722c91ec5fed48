SELECT portfolio_id, day AS trade_date, snapshot_date,
       coalesce(sum(shares * close), 0) AS total_value, count(ticker) AS n_positions,
       count(*) FILTER (close_date < day) AS n_stale, count(ticker) - count(close) AS n_unpriced
FROM position_days GROUP BY ALL
