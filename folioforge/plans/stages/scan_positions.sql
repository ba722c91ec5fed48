SELECT portfolio_id, ticker, shares FROM sync_positions
