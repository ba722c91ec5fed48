SELECT DISTINCT portfolio_id,
       CASE WHEN rule = 'missing_price' THEN coalesce(ticker, '') ELSE '' END AS ticker,
       rule, price_date
FROM current_valuation WHERE rule <> 'missing_price' OR price IS NULL
