-- Student's two-sided 5% critical value for 1 to 60 degrees of freedom. Bisects on the angle
-- atan(t / sqrt(df)), whose density is a power of its cosine, integrated by Simpson's rule.
WITH RECURSIVE halving(df, step, angle) AS (
    SELECT unnest(range(1, 61)), 0, pi() / 4
    UNION ALL
    SELECT df, step + 1, angle + pi() / pow(2, step + 3) * sign(0.95
        - 2 * exp(lgamma((df + 1) / 2) - lgamma(df / 2)) / sqrt(pi()) * angle / 3000
        * list_sum([if(i IN (0, 1000), 1, 2 + 2 * (i % 2)) * pow(cos(angle * i / 1000), df - 1)
                    FOR i IN range(1001)]))
    FROM halving WHERE step < 48
)
SELECT df, sqrt(df) * tan(angle) AS critical FROM halving WHERE step = 48
