WITH tickers AS (
    SELECT portfolio_id, ticker, count(period) AS n_calendar,
           greatest(count(period) - 1, 0) - count(asset_return) AS missing
    FROM net_weights LEFT JOIN return_grid USING (portfolio_id, ticker) GROUP BY ALL
), kept AS (SELECT portfolio_id, count(*) AS n FROM portfolio_returns GROUP BY ALL)
SELECT portfolio_id, count(*) AS n_tickers, n_calendar, coalesce(n, 0) AS n_kept,
       first(ticker ORDER BY missing DESC, ticker) FILTER (missing > 0) AS worst_ticker,
       max(missing) AS worst_missing
FROM tickers LEFT JOIN kept USING (portfolio_id) GROUP BY portfolio_id, n_calendar, n
