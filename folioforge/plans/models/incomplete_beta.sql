-- Adds to beta_arguments the regularised incomplete beta function of x, a and b, as tail.
-- It sums the hypergeometric series, mirrored where that converges faster.
WITH mirrored AS (
    SELECT *, x > 0.9 AS flip, if(flip, 1 - x, x) AS z, if(flip, b, a) AS p, if(flip, a, b) AS q
    FROM beta_arguments
), summed AS (
    SELECT *, list_sum([exp(lgamma(p + q + k) - lgamma(p + 1 + k) - lgamma(q))
                        * pow(z, p + k) * pow(1 - z, q) FOR k IN range(400)]) AS series
    FROM mirrored
)
SELECT * EXCLUDE (flip, z, p, q, series), if(flip, 1 - series, series) AS tail FROM summed
