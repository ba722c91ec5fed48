WITH observations AS MATERIALIZED (
    SELECT ticker AS id, asset_return - rf AS y, mkt_rf AS x1, smb AS x2, hml AS x3
    FROM one_month_returns JOIN load_factor_file USING (period)
)
SELECT id AS ticker, n_obs, b0 AS alpha, b1 AS beta_mkt, b2 AS beta_smb, b3 AS beta_hml,
       sqrt(sum(residual * residual) / (n_obs - 4)) AS residual_vol,
       CASE WHEN min(y) < max(y) THEN 1 - avg(residual * residual) / var_pop(y) END AS r_squared
FROM $least_squares GROUP BY id, n_obs, b0, b1, b2, b3
