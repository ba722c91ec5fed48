SELECT portfolio_id, period, sum(weight * asset_return) AS portfolio_return
FROM return_grid GROUP BY ALL HAVING count(asset_return) = count(*)
