SELECT portfolio_id, pulled_at, row_no, ticker_text, shares_text, name AS name_text,
       sector AS sector_text
FROM sheet_data_rows
