WITH places AS (
    SELECT month.period, late.ticker,
           ceil(10 * row_number() OVER (PARTITION BY month.period
                                        ORDER BY round(late.close / early.close, 9), late.ticker)
                / count(*) OVER (PARTITION BY month.period))::INTEGER AS decile
    FROM load_factor_file AS month
    JOIN monthly_closes AS late ON late.period = month.period - INTERVAL 2 MONTH
    JOIN monthly_closes AS early
        ON early.period = month.period - INTERVAL 13 MONTH AND early.ticker = late.ticker
    WHERE late.close > 0 AND early.close > 0
), earned AS (
    SELECT 'D' || decile AS id, period, avg(asset_return) - rf AS y
    FROM places JOIN one_month_returns USING (ticker, period) JOIN load_factor_file USING (period)
    GROUP BY decile, period, rf
), observations AS MATERIALIZED (
    SELECT id, y, mkt_rf AS x1, smb AS x2, hml AS x3
    FROM (SELECT * FROM earned
          UNION ALL
          SELECT 'spread', period, best.y - worst.y
          FROM earned AS best JOIN earned AS worst USING (period)
          WHERE best.id = 'D10' AND worst.id = 'D1')
    JOIN load_factor_file USING (period)
)
SELECT id AS series, n_obs, avg(y) AS mean_excess, b0 AS alpha,
       sqrt(sum(residual * residual) / (n_obs - 4) * sum(h0 * h0)) AS alpha_std_err,
       b1 AS beta_mkt, b2 AS beta_smb, b3 AS beta_hml
FROM $least_squares GROUP BY id, n_obs, b0, b1, b2, b3
