SELECT portfolio_id, period, count(asset_return) = count(*) AS kept FROM return_grid GROUP BY ALL
