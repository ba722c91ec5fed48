SELECT portfolio_id, period, excess_return, b0 AS alpha, b1 * mkt_rf AS mkt_part,
       b2 * smb AS smb_part, b3 * hml AS hml_part, residual
FROM portfolio_residuals
