SELECT portfolio_id, ticker, weight, weight * avg(asset_return) AS return_contribution,
       CASE WHEN min(portfolio_return) < max(portfolio_return)
            THEN weight * regr_slope(asset_return, portfolio_return) END AS risk_share
FROM return_grid JOIN portfolio_returns USING (portfolio_id, period)
GROUP BY portfolio_id, ticker, weight HAVING count(*) >= 12
