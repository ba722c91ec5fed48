SELECT portfolio_id, ticker, weight FROM build_holdings
