SELECT portfolio_id,
       row_number() OVER (PARTITION BY portfolio_id
                          ORDER BY weight DESC NULLS LAST, ticker, row_no) AS rank,
       ticker, shares, price, value, weight
FROM build_holdings QUALIFY rank <= 10
