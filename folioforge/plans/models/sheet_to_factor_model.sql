WITH synced AS MATERIALIZED (
    SELECT portfolio_id, DATE '2025-06-30' AS snapshot_date, row_number() OVER () AS row_no,
           ticker, shares
    FROM sync_positions
), valued AS MATERIALIZED (
    WITH position_snapshots AS (SELECT * FROM synced) SELECT * FROM $build_holdings
), fitted AS (
    WITH portfolio_weights AS (SELECT portfolio_id, ticker, weight FROM valued)
    SELECT portfolio_id, status, n_obs, r_squared,
           max(coef) FILTER (term = 'const') AS alpha,
           max(coef) FILTER (term = 'mkt_rf') AS beta_mkt,
           max(coef) FILTER (term = 'smb') AS beta_smb,
           max(coef) FILTER (term = 'hml') AS beta_hml
    FROM $factor_model LEFT JOIN $factor_model_fit USING (portfolio_id, n_obs) GROUP BY ALL
)
SELECT portfolio_id,
       CASE WHEN n_positions IS NULL THEN 'sync_failed' WHEN status IS NULL THEN 'holdings_failed'
            WHEN status <> 'ok' THEN 'model_failed' ELSE 'ok' END AS outcome,
       n_positions, total_value, n_obs, alpha, beta_mkt, beta_smb, beta_hml, r_squared
FROM (SELECT DISTINCT portfolio_id FROM sheet_rows)
LEFT JOIN (SELECT portfolio_id, count(*) AS n_positions FROM synced GROUP BY 1)
    USING (portfolio_id)
LEFT JOIN (SELECT portfolio_id, sum(value) AS total_value FROM valued GROUP BY 1)
    USING (portfolio_id)
LEFT JOIN fitted USING (portfolio_id)
