SELECT portfolio_id, pulled_at, row_no, ticker, shares_text, shares, bad_shares
FROM sheet_data_rows
