SELECT holding.*, nullif(stock_name, '') AS name, nullif(sector, '') AS sector
FROM build_holdings holding JOIN current_positions USING (portfolio_id, row_no)
