SELECT portfolio_id, ticker AS benchmark, count(*) AS n_months,
       12 * avg(portfolio_return - asset_return) AS active_return,
       sqrt(12) * stddev(portfolio_return - asset_return) AS tracking_error,
       CASE WHEN tracking_error >= 1e-12
            THEN active_return / tracking_error END AS information_ratio,
       CASE WHEN min(asset_return) < max(asset_return)
            THEN regr_slope(portfolio_return, asset_return) END AS beta
FROM clean_universe
JOIN portfolio_returns USING (portfolio_id)
JOIN one_month_returns USING (ticker, period)
WHERE role = 'BENCHMARK' GROUP BY portfolio_id, ticker HAVING count(*) >= 2
