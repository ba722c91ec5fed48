SELECT portfolio_id, pulled_at, field, rule, header FROM sheet_fields WHERE rule IS NOT NULL
