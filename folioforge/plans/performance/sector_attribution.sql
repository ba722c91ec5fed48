WITH months AS (
    SELECT date_trunc('month', trade_date)::DATE AS period, max(trade_date) AS end_day,
           lag(max(trade_date)) OVER (ORDER BY period) AS day
    FROM trading_days WHERE trade_date <= $as_of GROUP BY period
), own AS (
    SELECT portfolio_id, period, coalesce(known_sector, 'UNKNOWN') AS sector,
           sum(shares * held.close) AS start_value, sum(shares * later.close) AS end_value
    FROM (SELECT * FROM position_days JOIN months USING (day)
          LEFT JOIN known_sectors USING (ticker) WHERE shares > 0 AND close > 0) held
    ASOF JOIN clean_prices_daily later ON held.ticker = later.ticker AND end_day >= trade_date
    GROUP BY ALL
), pooled AS (
    SELECT period, sector, sum(start_value) / sum(sum(start_value)) OVER pool AS pooled_weight,
           sum(end_value) / sum(start_value) - 1 AS pooled_return,
           sum(sum(end_value)) OVER pool / sum(sum(start_value)) OVER pool - 1 AS overall_return
    FROM own GROUP BY period, sector WINDOW pool AS (PARTITION BY period)
)
SELECT portfolio_id, period, sector, coalesce(start_value / total_value, 0) AS weight,
       end_value / start_value - 1 AS sector_return, pooled_weight, pooled_return,
       (weight - pooled_weight) * (pooled_return - overall_return) AS allocation,
       coalesce(weight * (sector_return - pooled_return), 0) AS selection
FROM (SELECT portfolio_id, period, sum(start_value) AS total_value FROM own GROUP BY ALL)
JOIN pooled USING (period) LEFT JOIN own USING (portfolio_id, period, sector)
