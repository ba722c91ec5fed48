WITH early_bars AS MATERIALIZED (
    SELECT * FROM price_bars WHERE fetched_at < TIMESTAMPTZ '2025-07-10 00:00:00+00'
), old_closes AS (
    WITH price_bars AS (SELECT * FROM early_bars) SELECT * FROM $monthly_closes
), old_fit AS (
    WITH price_bars AS (SELECT * FROM early_bars) SELECT * FROM $factor_model
), revised AS (
    SELECT portfolio_id, count(*) AS n_revised FROM net_weights
    WHERE ticker IN (SELECT ticker FROM old_closes FULL JOIN monthly_closes USING (ticker, period)
                     WHERE old_closes.close IS DISTINCT FROM monthly_closes.close)
    GROUP BY portfolio_id
)
SELECT portfolio_id, n_revised, old_fit.n_obs AS old_n_obs, new_fit.n_obs AS new_n_obs,
       max(old_fit.coef) FILTER (term = 'const') AS old_alpha,
       max(new_fit.coef) FILTER (term = 'const') AS new_alpha,
       max(old_fit.coef) FILTER (term = 'mkt_rf') AS old_beta_mkt,
       max(new_fit.coef) FILTER (term = 'mkt_rf') AS new_beta_mkt
FROM revised JOIN old_fit USING (portfolio_id) JOIN factor_model new_fit USING (portfolio_id, term)
GROUP BY ALL
