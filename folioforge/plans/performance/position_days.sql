-- The positions in force on each trading day with their latest close; one blank row if none are.
WITH in_force AS (
    SELECT portfolio_id, trade_date AS day, max(snapshot_date) AS snapshot_date
    FROM (SELECT DISTINCT portfolio_id, snapshot_date FROM position_snapshots)
    JOIN trading_days ON trade_date BETWEEN snapshot_date AND DATE '2025-06-30'
    GROUP BY ALL
)
SELECT held.*, close, trade_date AS close_date
FROM (SELECT * FROM in_force LEFT JOIN net_positions USING (portfolio_id, snapshot_date)) held
ASOF LEFT JOIN clean_prices_daily priced ON held.ticker = priced.ticker AND day >= trade_date
