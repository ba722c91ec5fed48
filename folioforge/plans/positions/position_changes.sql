SELECT portfolio_id, snapshot_date, ticker, prev_date, old_shares, new_shares,
       CASE WHEN old_shares = 0 THEN 'opened' WHEN new_shares = 0 THEN 'closed'
            WHEN new_shares > old_shares THEN 'increased' ELSE 'reduced' END AS change
FROM position_grid WHERE old_shares <> new_shares
