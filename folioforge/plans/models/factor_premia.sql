WITH observations AS MATERIALIZED (
    SELECT period AS id, asset_return - rf AS y, beta_mkt AS x1, beta_smb AS x2, beta_hml AS x3
    FROM ticker_factor_betas
    JOIN one_month_returns USING (ticker)
    JOIN load_factor_file USING (period)
    WHERE n_obs >= 24
), months AS (
    SELECT unnest(['const', 'mkt_rf', 'smb', 'hml']) AS term, unnest([b0, b1, b2, b3]) AS coef
    FROM (SELECT DISTINCT ON (id) * FROM $least_squares)
)
SELECT term, count(*) AS n_months, avg(coef) AS premium, stddev(coef) / sqrt(n_months) AS std_err,
       premium / nullif(std_err, 0) AS t_stat
FROM months GROUP BY term HAVING n_months >= 2
