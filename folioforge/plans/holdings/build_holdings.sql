SELECT * EXCLUDE (rule) FROM current_valuation WHERE rule IS NULL
