WITH scores AS (
    SELECT portfolio_id, term, coef, h * residual AS u,
           row_number() OVER (PARTITION BY portfolio_id, term ORDER BY period) AS t
    FROM portfolio_terms
)
SELECT portfolio_id, term, coef,
       sqrt(sum((1 - abs(a.t - b.t) / 4) * a.u * b.u)) AS hac_std_err
FROM scores a JOIN scores b USING (portfolio_id, term, coef)
WHERE abs(a.t - b.t) <= 3 GROUP BY ALL
