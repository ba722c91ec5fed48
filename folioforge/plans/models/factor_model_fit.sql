WITH beta_arguments AS MATERIALIZED (
    SELECT portfolio_id, n_obs, sum(residual * residual) AS ssr, n_obs * var_pop(y) AS tss,
           least(ssr / tss, 1) AS x, (n_obs - 4) / 2 AS a, 1.5 AS b
    FROM portfolio_residuals GROUP BY portfolio_id, n_obs
)
SELECT portfolio_id, n_obs, 3::BIGINT AS df_model, n_obs - 4 AS df_resid,
       1 - ssr / nullif(tss, 0) AS r_squared,
       1 - (1 - r_squared) * (n_obs - 1) / df_resid AS adj_r_squared,
       (tss - ssr) / 3 / nullif(ssr / df_resid, 0) AS f_stat, tail AS f_p_value,
       -n_obs / 2 * (ln(2 * pi() * nullif(ssr, 0) / n_obs) + 1) AS log_likelihood,
       8 - 2 * log_likelihood AS aic, 4 * ln(n_obs) - 2 * log_likelihood AS bic
FROM $incomplete_beta
