-- A fresh fit for each run date, on the bars known when that day starts.
WITH all_bars AS MATERIALIZED (SELECT * FROM price_bars), runs AS (
    (WITH price_bars AS (FROM all_bars WHERE fetched_at < TIMESTAMPTZ '2025-05-29 00:00:00Z')
     SELECT DATE '2025-05-29' AS as_of, * FROM $factor_model('2025-05-29'))
    UNION ALL
    (WITH price_bars AS (FROM all_bars WHERE fetched_at < TIMESTAMPTZ '2025-05-30 00:00:00Z')
     SELECT DATE '2025-05-30' AS as_of, * FROM $factor_model('2025-05-30'))
    UNION ALL
    (WITH price_bars AS (FROM all_bars WHERE fetched_at < TIMESTAMPTZ '2025-06-30 00:00:00Z')
     SELECT DATE '2025-06-30' AS as_of, * FROM $factor_model('2025-06-30'))
    UNION ALL
    (WITH price_bars AS (FROM all_bars WHERE fetched_at < TIMESTAMPTZ '2025-07-01 00:00:00Z')
     SELECT DATE '2025-07-01' AS as_of, * FROM $factor_model('2025-07-01'))
)
SELECT as_of, portfolio_id, status, n_obs,
       max(coef) FILTER (term = 'const') AS alpha,
       max(std_err) FILTER (term = 'const') AS alpha_std_err,
       max(coef) FILTER (term = 'mkt_rf') AS beta_mkt,
       max(coef) FILTER (term = 'smb') AS beta_smb,
       max(coef) FILTER (term = 'hml') AS beta_hml
FROM runs GROUP BY ALL
