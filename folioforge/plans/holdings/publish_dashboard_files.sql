SELECT as_of, portfolio_id, nullif(portfolio_name, '') AS portfolio_name, n_positions, total_value,
       (sum(n_positions) OVER so_far - n_positions + 1)::BIGINT AS first_record,
       (sum(n_positions) OVER so_far)::BIGINT AS last_record, total_value AS file_value
FROM (SELECT * FROM $export_portfolio_summary('2025-06-27')
      UNION ALL SELECT * FROM $export_portfolio_summary)
WINDOW so_far AS (PARTITION BY as_of ORDER BY portfolio_id)
