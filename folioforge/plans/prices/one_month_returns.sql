-- The monthly returns that exist and span exactly one month.
SELECT ticker, period, asset_return FROM asset_returns
WHERE months_spanned = 1 AND asset_return IS NOT NULL
