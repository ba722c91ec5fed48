SELECT portfolio_id, as_of, coalesce(sum(weight) FILTER (n_obs IS NOT NULL), 0) AS covered_weight,
       coalesce(sum(weight * beta_mkt), 0) AS beta_mkt,
       coalesce(sum(weight * beta_smb), 0) AS beta_smb,
       coalesce(sum(weight * beta_hml), 0) AS beta_hml
FROM backfill_holdings LEFT JOIN ticker_factor_betas USING (ticker) GROUP BY ALL
