SELECT a.portfolio_id AS portfolio_a, b.portfolio_id AS portfolio_b, count(*) AS n_common,
       sum(least(a.weight, b.weight)) AS overlap
FROM net_weights a JOIN net_weights b USING (ticker)
WHERE a.portfolio_id < b.portfolio_id AND a.weight > 0 AND b.weight > 0
GROUP BY ALL HAVING round(overlap, 9) >= 0.8
