WITH fields AS (
    SELECT row_number() OVER (ORDER BY line_no) AS place, string_split(line_text, ',') AS cells
    FROM factor_lines
), months AS (
    SELECT strptime(line.cells[1], '%Y%m')::DATE AS period, header.cells[2:] AS names, line.place,
           [trim(cell, $white_space) FOR cell IN line.cells[2:len(header.cells)]] AS typed,
           [try_cast(cell AS DOUBLE) FOR cell IN typed
            IF regexp_full_match(cell, $decimal_number)
           AND isfinite(try_cast(cell AS DOUBLE))] AS numbers
    FROM fields AS line JOIN fields AS header ON header.place = 4
    WHERE line.place > 4 AND regexp_full_match(line.cells[1], '[0-9]{6}')
)
SELECT period, factor, arg_max(numbers[list_position(names, factor)], place) / 100 AS value
FROM months, unnest(names) AS named(factor) WHERE len(numbers) = len(names) GROUP BY ALL
