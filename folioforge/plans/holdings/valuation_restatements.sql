WITH known AS (
    SELECT *, (SELECT arg_max(adj_close, fetched_at) FROM price_bars bar
               WHERE bar.ticker = holding.ticker AND trade_date = price_date AND isfinite(adj_close)
                 AND make_timestamp(epoch_us(fetched_at))::DATE <= as_of) AS known_price
    FROM backfill_holdings holding
)
SELECT portfolio_id, as_of, count(*) FILTER (known_price IS NULL) AS n_late,
       count(*) FILTER (known_price <> price) AS n_revised,
       CASE WHEN n_late = 0 THEN sum(shares * known_price) END AS known_value,
       sum(value) AS final_value
FROM known GROUP BY portfolio_id, as_of HAVING n_late + n_revised > 0
