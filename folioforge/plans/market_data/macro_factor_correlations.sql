WITH levels AS (
    SELECT series_code, date_trunc('month', obs_date)::DATE AS period,
           arg_max(value, obs_date) AS level
    FROM clean_macro_series WHERE value IS NOT NULL GROUP BY ALL
), changes AS (
    SELECT this.series_code, this.period, this.level - previous.level AS change
    FROM levels this JOIN levels previous
      ON this.series_code = previous.series_code
     AND this.period = previous.period + INTERVAL 1 MONTH
)
SELECT series_code, count(*) AS n_months,
       CASE WHEN least(stddev(change), stddev(mkt_rf)) >= 1e-9
            THEN corr(change, mkt_rf) END AS corr_mkt,
       CASE WHEN least(stddev(change), stddev(smb)) >= 1e-9
            THEN corr(change, smb) END AS corr_smb,
       CASE WHEN least(stddev(change), stddev(hml)) >= 1e-9
            THEN corr(change, hml) END AS corr_hml
FROM changes JOIN load_factor_file USING (period)
GROUP BY series_code HAVING count(*) >= 24
