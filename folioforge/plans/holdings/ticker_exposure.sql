WITH holders AS (
    SELECT ticker, portfolio_id, coalesce(sum(shares), 0) AS shares,
           coalesce(sum(value), 0) AS value
    FROM build_holdings GROUP BY ALL
), volumes AS (
    SELECT ticker, list_avg(list(volume ORDER BY trade_date DESC)[1:20]) AS mean_volume
    FROM clean_prices_daily WHERE trade_date <= DATE '2025-06-30' GROUP BY ticker
)
SELECT ticker, count(*) AS n_portfolios, sum(shares) AS total_shares, sum(value) AS total_value,
       first(portfolio_id ORDER BY round(shares, 6) DESC, portfolio_id) AS top_portfolio_id,
       sum(shares) / nullif(mean_volume, 0) AS days_of_volume
FROM holders JOIN volumes USING (ticker) GROUP BY ticker, mean_volume
