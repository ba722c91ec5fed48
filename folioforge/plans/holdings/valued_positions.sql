-- Each row of to_value with its portfolio's shared price date, its price there and its weight.
WITH candidates AS (
    SELECT as_of, trade_date
    FROM (SELECT DISTINCT as_of FROM to_value)
    JOIN trading_days ON trade_date BETWEEN as_of - 13 AND as_of
    QUALIFY row_number() OVER (PARTITION BY as_of ORDER BY trade_date DESC) <= 5
), shared AS (
    SELECT portfolio_id, as_of, max(trade_date) AS trade_date
    FROM to_value JOIN candidates USING (as_of) JOIN clean_prices_daily USING (ticker, trade_date)
    GROUP BY ALL
)
SELECT portfolio_id, row_no, as_of, ticker, shares, trade_date AS price_date, close AS price,
       shares * close AS value, value / sum(value) OVER valuation AS weight,
       CASE WHEN trade_date IS NULL THEN 'no_prices'
            WHEN bool_or(close IS NULL) OVER valuation THEN 'missing_price'
            WHEN coalesce(sum(value) OVER valuation, 0) <= 0 THEN 'non_positive_total' END AS rule
FROM to_value
LEFT JOIN shared USING (portfolio_id, as_of)
LEFT JOIN clean_prices_daily USING (ticker, trade_date)
WINDOW valuation AS (PARTITION BY portfolio_id, as_of)
