WITH placed AS (
    SELECT portfolio_id, coef AS alpha, p_value, row_number() OVER (ORDER BY p_value) AS place,
           count(*) OVER () AS n_tests
    FROM factor_model WHERE status = 'ok' AND term = 'const'
)
SELECT portfolio_id, alpha, p_value, rank() OVER (ORDER BY round(alpha, 9) DESC) AS alpha_rank,
       min(p_value * n_tests / place) OVER (ORDER BY place DESC) AS q_value,
       coalesce(q_value <= 0.05, false) AS significant
FROM placed
