SELECT portfolio_id, ticker, period, weight, asset_return, weight * asset_return AS weighted_return
FROM return_grid JOIN complete_periods USING (portfolio_id, period) WHERE kept
