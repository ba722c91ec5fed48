-- Every line of the factor file with its four values in percent and its verdict.
WITH fields AS (
    SELECT line_no, row_number() OVER (ORDER BY line_no) AS place,
           string_split(line_text, ',')[1] AS month_key,
           [trim(cell, $white_space) FOR cell IN string_split(line_text, ',')[2:5]] AS cells,
           [try_cast(cell AS DOUBLE) FOR cell IN cells
            IF regexp_full_match(cell, $decimal_number)
           AND isfinite(try_cast(cell AS DOUBLE))] AS numbers
    FROM factor_lines
), faults AS (
    SELECT *, CASE WHEN place <= 4 THEN 'preamble'
                   WHEN NOT regexp_full_match(month_key, '[0-9]{6}') THEN 'not_monthly'
                   WHEN month_key[1:4] = '0000' OR month_key[5:6] NOT BETWEEN '01' AND '12'
                       THEN 'bad_month'
                   WHEN len(numbers) < 4 THEN 'bad_value' END AS fault
    FROM fields
)
SELECT line_no, numbers,
       coalesce(fault, CASE WHEN line_no = max(line_no) OVER (PARTITION BY month_key, fault)
                            THEN 'kept' ELSE 'superseded' END) AS verdict,
       CASE WHEN coalesce(fault, 'bad_value') = 'bad_value'
            THEN try_strptime(month_key, '%Y%m')::DATE END AS period
FROM faults
