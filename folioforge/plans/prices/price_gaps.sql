WITH steps AS (
    SELECT ticker, lag(trade_date) OVER in_order AS since, trade_date AS until,
           lag(close) OVER in_order AS close_before, close AS close_after
    FROM clean_prices_daily JOIN trading_days USING (trade_date)
    WINDOW in_order AS (PARTITION BY ticker ORDER BY trade_date)
    QUALIFY day_no - lag(day_no) OVER in_order > 1
)
SELECT ticker, min(trade_date) AS gap_start, max(trade_date) AS gap_end, count(*) AS n_days,
       close_before, close_after
FROM steps JOIN trading_days ON trade_date > since AND trade_date < until
GROUP BY ticker, since, close_before, close_after
