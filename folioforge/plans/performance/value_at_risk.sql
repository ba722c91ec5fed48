WITH days AS (
    SELECT list(trade_date ORDER BY trade_date DESC)[1:250] AS dates
    FROM trading_days WHERE trade_date <= DATE '2025-06-30'
), profits AS (
    SELECT portfolio_id, trade_date, sum(value) AS total_value,
           coalesce(sum(value * daily_return), 0) AS profit
    FROM (SELECT *, unnest((SELECT dates FROM days)) AS trade_date FROM build_holdings)
    LEFT JOIN daily_returns_volatility USING (ticker, trade_date)
    GROUP BY ALL
), tails AS (
    SELECT portfolio_id, count(*) AS n_days, max(total_value) AS total_value,
           list(profit ORDER BY profit)[1:ceil(count(*) / 20)::INT] AS lowest
    FROM profits GROUP BY portfolio_id
)
SELECT portfolio_id, n_days, total_value, -lowest[-1] AS var_95, -list_avg(lowest) AS shortfall_95,
       -lowest[1] AS worst_loss
FROM tails
