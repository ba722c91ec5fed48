-- The rows below the header of each pull whose columns can be mapped, as typed and as cleaned.
WITH typed AS (
    SELECT portfolio_id, pulled_at, row_no,
           max(cell) FILTER (field = 'ticker') AS ticker_text,
           max(cell) FILTER (field = 'shares') AS shares_text,
           max(cell) FILTER (field = 'name') AS name,
           max(cell) FILTER (field = 'sector') AS sector
    FROM (SELECT *, coalesce(cells[place], '') AS cell
          FROM sheet_rows JOIN sheet_fields USING (portfolio_id, pulled_at)
          ANTI JOIN sheet_column_violations USING (portfolio_id, pulled_at)
          WHERE row_no > header_row AND header IS NOT NULL)
    GROUP BY ALL
)
SELECT *, upper(trim(ticker_text, $white_space)) AS ticker,
       trim(replace(shares_text, ',', ''), $white_space) AS digits,
       CASE WHEN regexp_full_match(digits, $decimal_number) AND isfinite(try_cast(digits AS DOUBLE))
            THEN try_cast(digits AS DOUBLE) END AS shares,
       digits <> '' AND shares IS NULL AS bad_shares
FROM typed
