SELECT portfolio_id, ticker, snapshot_date AS valid_from,
       lead(snapshot_date) OVER (PARTITION BY portfolio_id, ticker ORDER BY snapshot_date)
           AS valid_to,
       new_shares AS shares
FROM position_grid WHERE old_shares IS DISTINCT FROM new_shares
QUALIFY new_shares <> 0
