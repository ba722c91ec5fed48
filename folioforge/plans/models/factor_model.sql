WITH beta_arguments AS MATERIALIZED (
    SELECT portfolio_id, term, coef, n_obs - 4 AS df,
           sqrt(sum(residual * residual) / df * sum(h * h)) AS std_err,
           coef / nullif(std_err, 0) AS t_stat,
           df / (df + t_stat * t_stat) AS x, df / 2 AS a, 0.5 AS b
    FROM portfolio_terms GROUP BY portfolio_id, term, coef, n_obs
), estimates AS (
    SELECT * FROM $incomplete_beta JOIN critical_t USING (df)
), samples AS (
    SELECT portfolio_id, passed, count(period) AS n_obs
    FROM check_weight_sum LEFT JOIN regression_input USING (portfolio_id) GROUP BY ALL
)
SELECT portfolio_id, term,
       CASE WHEN NOT passed THEN 'bad_weights' WHEN n_obs < 5 THEN 'too_few'
            WHEN coef IS NULL THEN 'singular' ELSE 'ok' END AS status,
       n_obs, coef, std_err, t_stat, tail AS p_value,
       coef - critical * std_err AS ci_low, coef + critical * std_err AS ci_high
FROM (SELECT *, unnest(['const', 'mkt_rf', 'smb', 'hml']) AS term FROM samples)
LEFT JOIN estimates USING (portfolio_id, term)
