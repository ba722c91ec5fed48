SELECT portfolio_id, as_of, ticker, shares, name, sector FROM pulled_snapshots
QUALIFY pulled_at = max(pulled_at) OVER (PARTITION BY portfolio_id)
