WITH usual AS (
    SELECT ticker, median(daily_return) AS middle, mad(daily_return) AS spread
    FROM daily_returns_volatility GROUP BY ticker
)
SELECT ticker, trade_date, close, daily_return, (daily_return - middle) / (1.4826 * spread) AS score
FROM daily_returns_volatility JOIN usual USING (ticker)
WHERE spread >= 1e-12 AND abs(score) > 10
