-- Those rows once per term, with the weight h that the row has in the term's coefficient.
SELECT portfolio_id, period, n_obs, residual, unnest(['const', 'mkt_rf', 'smb', 'hml']) AS term,
       unnest([b0, b1, b2, b3]) AS coef, unnest([h0, h1, h2, h3]) AS h
FROM portfolio_residuals
