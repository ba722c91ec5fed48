WITH steps AS (
    SELECT trade_date AS day, lead(trade_date) OVER (ORDER BY trade_date) AS next_day
    FROM trading_days WHERE trade_date <= DATE '2025-06-30' QUALIFY next_day IS NOT NULL
), growths AS (
    SELECT portfolio_id, next_day, sum(shares * priced.close) / sum(shares * held.close) AS growth
    FROM (SELECT * FROM position_days JOIN steps USING (day) WHERE close IS NOT NULL) held
    ASOF JOIN clean_prices_daily priced ON held.ticker = priced.ticker AND next_day >= trade_date
    GROUP BY ALL HAVING sum(shares * held.close) > 0
)
SELECT portfolio_id, date_trunc('month', next_day)::DATE AS period, count(*) AS n_days,
       product(growth) AS growth
FROM growths GROUP BY ALL
