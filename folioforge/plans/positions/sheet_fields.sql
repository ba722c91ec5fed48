-- Each field of each pull, with the number of headers that match its setting.
WITH pulls AS (
    SELECT portfolio_id, pulled_at, min(row_no) AS header_row, count(*) - 1 AS n_rows,
           [trim(coalesce(cell, ''), $white_space) FOR cell IN arg_min(cells, row_no)] AS headers
    FROM sheet_rows GROUP BY portfolio_id, pulled_at
), settings AS (
    SELECT pulls.*, unnest(['ticker', 'shares', 'name', 'sector']) AS field,
           unnest([ticker_header, shares_header, name_header, sector_header]) AS header
    FROM pulls LEFT JOIN portfolios USING (portfolio_id)
)
SELECT portfolio_id, pulled_at, header_row, n_rows, field, header,
       list_position(headers, header) AS place,
       CASE WHEN header IS NULL THEN CASE WHEN field IN ('ticker', 'shares') THEN 'unmapped' END
            WHEN len([h FOR h IN headers IF h = header]) = 0 THEN 'absent'
            WHEN len([h FOR h IN headers IF h = header]) > 1 THEN 'repeated' END AS rule
FROM settings
