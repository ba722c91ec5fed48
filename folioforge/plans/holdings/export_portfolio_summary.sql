SELECT portfolio_id, portfolio_name, as_of, price_date, count(*) AS n_positions,
       sum(value) AS total_value, max(weight) AS max_weight
FROM build_holdings LEFT JOIN portfolios USING (portfolio_id) GROUP BY ALL
