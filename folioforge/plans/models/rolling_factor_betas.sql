WITH observations AS MATERIALIZED (
    SELECT portfolio_id, ending.period, (portfolio_id, ending.period) AS id,
           past.excess_return AS y, past.mkt_rf AS x1, past.smb AS x2, past.hml AS x3
    FROM regression_input ending JOIN regression_input past USING (portfolio_id)
    WHERE date_diff('month', past.period, ending.period) BETWEEN 0 AND 35
)
SELECT DISTINCT ON (id) portfolio_id, period, n_obs,
       b0 AS alpha, b1 AS beta_mkt, b2 AS beta_smb, b3 AS beta_hml
FROM $least_squares WHERE n_obs >= 24
