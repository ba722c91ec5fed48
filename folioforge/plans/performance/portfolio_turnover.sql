WITH traded AS (
    SELECT portfolio_id, year(snapshot_date) AS year, count(*) AS n_trades,
           count(*) - count(amount) AS n_unpriced,
           coalesce(sum(amount) FILTER (new_shares > old_shares), 0) AS bought,
           coalesce(sum(-amount) FILTER (new_shares < old_shares), 0) AS sold
    FROM priced_changes GROUP BY ALL
), sizes AS (
    SELECT portfolio_id, year(as_of) AS year, sum(value) / count(DISTINCT as_of) AS mean_value
    FROM backfill_holdings GROUP BY ALL
)
SELECT traded.*, least(bought, sold) / mean_value AS turnover
FROM traded LEFT JOIN sizes USING (portfolio_id, year)
