WITH compounded AS (
    SELECT *, portfolio_return - rf AS excess,
           product(1 + portfolio_return) OVER (PARTITION BY portfolio_id ORDER BY period) AS wealth
    FROM portfolio_returns LEFT JOIN load_factor_file USING (period)
), falls AS (
    SELECT *, 1 - wealth / greatest(1, max(wealth) OVER (PARTITION BY portfolio_id ORDER BY period))
               AS drawdown
    FROM compounded
)
SELECT portfolio_id, count(*) AS n_months, arg_max(wealth, period) AS growth,
       sqrt(12) * stddev(portfolio_return) AS volatility,
       CASE WHEN min(excess) < max(excess)
            THEN sqrt(12) * avg(excess) / stddev(excess) END AS sharpe,
       max(drawdown) AS max_drawdown,
       CASE WHEN max_drawdown > 0 THEN first(period ORDER BY round(drawdown, 9) DESC, period) END
           AS trough_period
FROM falls GROUP BY portfolio_id
