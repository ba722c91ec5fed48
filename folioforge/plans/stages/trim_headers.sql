SELECT portfolio_id, pulled_at, generate_subscripts(cells, 1) AS column_no,
       trim(coalesce(unnest(cells), ''), $white_space) AS header
FROM (SELECT * FROM sheet_rows
      QUALIFY row_no = min(row_no) OVER (PARTITION BY portfolio_id, pulled_at))
