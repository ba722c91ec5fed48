WITH bars AS (
    SELECT DISTINCT ticker, trade_date, fetched_at, adj_close AS close,
           CASE WHEN isfinite(adj_low) THEN adj_low END AS low,
           CASE WHEN isfinite(adj_high) THEN adj_high END AS high,
           fetched_at = max(fetched_at) OVER (PARTITION BY ticker, trade_date) AS in_use
    FROM price_bars WHERE isfinite(adj_close)
)
SELECT ticker, trade_date, fetched_at, rule, close, low, high, in_use
FROM bars, (VALUES ('non_positive_close', close <= 0), ('below_low', close < low),
                   ('above_high', close > high)) AS rules(rule, broken)
WHERE broken
