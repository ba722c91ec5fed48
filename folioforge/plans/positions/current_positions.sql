-- The rows of each portfolio's latest snapshot through the run date.
SELECT * FROM stored_positions WHERE snapshot_date <= $as_of
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY portfolio_id)
