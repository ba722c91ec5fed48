-- One weight per ticker of each portfolio whose weights sum to 1.
SELECT portfolio_id, ticker, coalesce(sum(weight) FILTER (isfinite(weight)), 0) AS weight
FROM portfolio_weights JOIN check_weight_sum USING (portfolio_id) WHERE passed GROUP BY ALL
