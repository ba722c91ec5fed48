SELECT ticker, period, trade_date, close, asset_return
FROM monthly_closes LEFT JOIN asset_returns USING (ticker, period)
