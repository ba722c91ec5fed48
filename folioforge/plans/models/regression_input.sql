SELECT portfolio_id, period, portfolio_return - rf AS excess_return, mkt_rf, smb, hml
FROM portfolio_returns JOIN load_factor_file USING (period)
