WITH held AS (
    SELECT portfolio_id, ticker, sum(shares) AS shares, sum(weight) AS held_weight
    FROM build_holdings GROUP BY ALL
), totals AS (
    SELECT portfolio_id, price_date AS trade_date, sum(value) AS total_value
    FROM build_holdings SEMI JOIN net_weights USING (portfolio_id) GROUP BY ALL
)
SELECT portfolio_id, ticker, coalesce(shares, 0) AS current_shares,
       coalesce(held_weight, 0) AS current_weight, coalesce(weight, 0) AS target_weight,
       target_weight * total_value / nullif(close, 0) AS target_shares
FROM (SELECT * FROM held FULL JOIN net_weights USING (portfolio_id, ticker))
JOIN totals USING (portfolio_id)
LEFT JOIN clean_prices_daily USING (ticker, trade_date)
