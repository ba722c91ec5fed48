-- Fits y on 1, x1, x2 and x3 for each id of observations, by Gram-Schmidt orthogonalisation.
-- Gives the rows of the groups that can be fitted, with the coefficients b0 to b3, the residual,
-- and h0 to h3, the weight that the row's y has in each coefficient.
WITH centred AS (
    SELECT *, count(*) OVER fit AS n_obs,
           avg(x1) OVER fit AS m1, avg(x2) OVER fit AS m2, avg(x3) OVER fit AS m3,
           regr_slope(x2, x1) OVER fit AS a21, regr_slope(x3, x1) OVER fit AS a31,
           x1 - m1 AS u1, x2 - m2 - a21 * u1 AS u2
    FROM observations WINDOW fit AS (PARTITION BY id)
    QUALIFY n_obs >= 5 AND min(x1) OVER fit < max(x1) OVER fit
        AND min(x2) OVER fit < max(x2) OVER fit AND min(x3) OVER fit < max(x3) OVER fit
), orthogonal AS (
    SELECT *, sum((x3 - m3) * u2) OVER fit / nullif(sum(u2 * u2) OVER fit, 0) AS a32,
           x3 - m3 - a31 * u1 - a32 * u2 AS u3
    FROM centred WINDOW fit AS (PARTITION BY id)
), weighted AS (
    SELECT *, u3 / sum(u3 * u3) OVER fit AS h3, u2 / sum(u2 * u2) OVER fit - a32 * h3 AS h2,
           u1 / sum(u1 * u1) OVER fit - a21 * h2 - a31 * h3 AS h1,
           1 / n_obs - m1 * h1 - m2 * h2 - m3 * h3 AS h0
    FROM orthogonal WINDOW fit AS (PARTITION BY id)
    QUALIFY avg(u2 * u2) OVER fit / var_pop(x2) OVER fit
          * avg(u3 * u3) OVER fit / var_pop(x3) OVER fit >= 1e-10
)
SELECT *, sum(h0 * y) OVER fit AS b0, sum(h1 * y) OVER fit AS b1, sum(h2 * y) OVER fit AS b2,
       sum(h3 * y) OVER fit AS b3, y - b0 - b1 * x1 - b2 * x2 - b3 * x3 AS residual
FROM weighted WINDOW fit AS (PARTITION BY id)
