WITH listed AS (
    SELECT ticker, min(period) AS first_close, max(period) AS last_close
    FROM monthly_closes GROUP BY ticker
)
SELECT ticker, period,
       rf + alpha + beta_mkt * mkt_rf + beta_smb * smb + beta_hml * hml AS estimated_return,
       period <= first_close AS before_listing
FROM ticker_factor_betas
JOIN listed USING (ticker)
JOIN load_factor_file ON period BETWEEN DATE '2020-07-01' AND last_close
ANTI JOIN one_month_returns USING (ticker, period)
WHERE n_obs >= 12
