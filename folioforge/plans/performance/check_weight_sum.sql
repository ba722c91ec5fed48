SELECT portfolio_id, count(*) AS n_rows, count(DISTINCT ticker) AS n_tickers,
       count(*) FILTER (isfinite(weight) IS NOT TRUE) AS n_missing,
       coalesce(sum(weight) FILTER (isfinite(weight)), 0) AS weight_sum,
       abs(weight_sum - 1) < 1e-6 AS passed
FROM portfolio_weights GROUP BY portfolio_id
