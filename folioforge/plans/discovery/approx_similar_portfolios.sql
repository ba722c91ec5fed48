WITH members AS (
    SELECT portfolio_id, ticker, count(*) OVER (PARTITION BY portfolio_id) AS size
    FROM current_positions WHERE ticker <> '' GROUP BY portfolio_id, ticker
)
SELECT a.portfolio_id AS portfolio_a, b.portfolio_id AS portfolio_b, count(*) AS n_common,
       n_common / (a.size + b.size - n_common) AS jaccard
FROM members a JOIN members b USING (ticker) WHERE a.portfolio_id < b.portfolio_id
GROUP BY a.portfolio_id, b.portfolio_id, a.size, b.size
HAVING 10 * n_common >= 7 * (a.size + b.size - n_common)
