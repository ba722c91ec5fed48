SELECT ticker, count(DISTINCT portfolio_id) AS n_portfolios,
       row_number() OVER (ORDER BY ticker) AS sort_order
FROM current_positions WHERE ticker <> '' GROUP BY ticker
