WITH observations AS MATERIALIZED (
    SELECT portfolio_id AS id, excess_return AS y, mkt_rf AS x1, smb AS x2, hml AS x3
    FROM regression_input WHERE period < DATE '2024-07-01'
), trained AS (
    SELECT id AS portfolio_id, n_obs AS n_train, b0, b1, b2, b3, avg(y) AS mean_y,
           sqrt(avg(residual * residual)) AS train_rmse
    FROM $least_squares WHERE n_obs >= 24 GROUP BY ALL
)
SELECT portfolio_id, n_train, count(*) AS n_test, train_rmse,
       sqrt(avg(pow(excess_return - b0 - b1 * mkt_rf - b2 * smb - b3 * hml, 2))) AS test_rmse,
       sqrt(avg(pow(excess_return - mean_y, 2))) AS baseline_rmse
FROM trained JOIN regression_input USING (portfolio_id)
WHERE period >= DATE '2024-07-01' GROUP BY ALL
