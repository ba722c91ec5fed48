SELECT portfolio_id, row_no, ticker, shares, trade_date AS price_date, close AS price,
       shares * close AS value
FROM current_positions LEFT JOIN recent_closes USING (ticker)
QUALIFY row_number() OVER (PARTITION BY portfolio_id, row_no ORDER BY trade_date DESC) = 1
