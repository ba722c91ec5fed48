WITH marks AS (
    SELECT ticker, max(trade_date) AS last_date, arg_max(close, trade_date) AS last_close,
           arg_max(close, trade_date) FILTER (trade_date <= DATE '2025-05-30') AS close_1m,
           arg_max(close, trade_date) FILTER (trade_date <= DATE '2025-03-30') AS close_3m,
           arg_max(close, trade_date) FILTER (trade_date <= DATE '2024-06-30') AS close_12m
    FROM clean_prices_daily WHERE trade_date <= DATE '2025-06-30' GROUP BY ticker
)
SELECT portfolio_id, ticker, last_date AS trade_date, last_close AS close,
       last_close / nullif(close_1m, 0) - 1 AS return_1m,
       last_close / nullif(close_3m, 0) - 1 AS return_3m,
       last_close / nullif(close_12m, 0) - 1 AS return_12m,
       CASE WHEN return_12m IS NOT NULL THEN rank() OVER (
           PARTITION BY portfolio_id ORDER BY round(return_12m, 9) DESC NULLS LAST) END AS rank_12m
FROM clean_universe LEFT JOIN marks USING (ticker) WHERE role = 'WATCHLIST'
