SELECT portfolio_id, as_of, shared.price_date, count(*) AS n_positions,
       coalesce(sum(own.value), 0) AS total_value, rule
FROM position_value own JOIN current_valuation shared USING (portfolio_id, row_no) GROUP BY ALL
