"""Parsing of the monthly three-factor text file.

The file has a preamble, a header and monthly lines ``YYYYMM, Mkt-RF, SMB, HML, RF`` in percent,
followed by annual figures and a footer, which are identified by their first field alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioforge.functions.text import parse_number
from folioforge.operators.columns import with_columns_evaluated_once
from folioforge.operators.skew import lookup
from folioforge.operators.validation import ValidationError

FACTORS = ("mkt_rf", "smb", "hml")
FILE_COLUMNS = (*FACTORS, "rf")
# The names of FILE_COLUMNS as they appear in the file's header.
HEADER_NAMES = ("Mkt-RF", "SMB", "HML", "RF")
PREAMBLE_LINES = 4


def parse_header_names(lines: DataFrame) -> list[str]:
    """Return the raw header names of the value columns, which must include all ``HEADER_NAMES``."""
    preamble = lines.orderBy("line_no").take(PREAMBLE_LINES)
    header_names = (
        preamble[-1].line_text.split(",")[1:] if len(preamble) == PREAMBLE_LINES else []
    )
    if missing := [name for name in HEADER_NAMES if name not in header_names]:
        raise ValidationError(
            f"The factor file's header lacks {missing}; it has {header_names}."
        )
    return header_names


def map_header_to_columns(header_names: Sequence[str]) -> list[str]:
    """Map the output of ``parse_header_names`` to column names; a duplicate's first occurrence wins."""
    columns_by_index = {
        header_names.index(name): column
        for name, column in zip(HEADER_NAMES, FILE_COLUMNS)
    }
    return [
        columns_by_index.get(index, f"other_{index}")
        for index in range(len(header_names))
    ]


def parse_all_factors(lines: DataFrame) -> DataFrame:
    """Return the monthly ``value`` of every ``factor`` in the header, for any column layout."""
    header_names = parse_header_names(lines)
    columns = map_header_to_columns(header_names)
    factor_structs = (
        F.struct(
            F.lit(name).alias("factor"),
            F.col(columns[header_names.index(name)]).alias("value"),
        )
        for name in dict.fromkeys(header_names)
    )
    return _get_monthly_values(lines, columns).select(
        "period", F.inline(F.array(*factor_structs))
    )


def parse_lines(lines: DataFrame, columns: Sequence[str] = FILE_COLUMNS) -> DataFrame:
    """Parse each line into ``key``, ``period`` and percent values, with a ``fault`` if invalid."""
    preamble_end = (
        lines.orderBy("line_no").limit(PREAMBLE_LINES).selectExpr("max(line_no)")
    )
    fields = lines.withColumn("preamble_end", preamble_end.scalar()).selectExpr(
        "line_no",
        "line_no <= preamble_end AS in_preamble",
        "split(line_text, ',') AS fields",
    )
    parse_exprs = {
        "key": "fields[0]",
        "month": r"try_cast(regexp_extract(fields[0], r'\A[0-9]{6}\z', 0) AS int)",
        **{
            name: parse_number(f"get(fields, {i})") for i, name in enumerate(columns, 1)
        },
    }
    return (
        with_columns_evaluated_once(fields, parse_exprs)
        .selectExpr(
            "*",
            """CASE WHEN NOT in_preamble AND month > 100 AND month % 100 BETWEEN 1 AND 12
               THEN make_date(month div 100, month % 100, 1) END AS period""",
        )
        .selectExpr(
            "line_no",
            "key",
            "period",
            *columns,
            f"""CASE WHEN in_preamble THEN 'preamble'
                     WHEN month IS NULL THEN 'not_monthly'
                     WHEN period IS NULL THEN 'bad_month'
                     WHEN {" + ".join(columns)} IS NULL THEN 'bad_value' END AS fault""",
        )
    )


def parse_monthly_factors(
    lines: DataFrame, columns: Sequence[str] = FILE_COLUMNS
) -> DataFrame:
    """Return one row per month with the factors and the risk-free rate as fractions.

    Pass ``columns`` for a file with reordered or additional value columns. Duplicate months keep
    their last valid line, and an invalid month raises an error when the result is evaluated.
    Six-digit keys allow fewer than 120,000 rows, so the result is always safe to broadcast.
    """
    return _get_monthly_values(lines, columns).select("period", *FILE_COLUMNS)


def _get_monthly_values(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    period = F.expr("""CASE WHEN fault = 'bad_month'
        THEN raise_error(concat('Impossible month ', key, ' on line ', line_no, ' of the factors'))
        ELSE period END AS period""")
    return (
        parse_lines(lines, columns)
        .filter("fault IS NULL OR fault = 'bad_month'")
        .groupBy(period)
        .agg(*(F.expr(f"max_by({name}, line_no) / 100 AS {name}") for name in columns))
    )


def audit_lines(lines: DataFrame) -> DataFrame:
    """Assign each line a ``verdict``: its fault, 'superseded' by a later line, or 'kept'."""
    parsed = parse_lines(lines)
    last_valid_lines = (
        parsed.filter("fault IS NULL")
        .groupBy("period")
        .agg(F.max("line_no").alias("winner"))
    )
    verdict_sql = (
        "coalesce(fault, if(line_no = winner, 'kept', 'superseded')) AS verdict"
    )
    return lookup(parsed, last_valid_lines, ["period"], "left").selectExpr(
        "line_no", verdict_sql, "period"
    )


def get_first_and_last_months(factors: DataFrame, count: int = 5) -> DataFrame:
    """Return the first and last ``count`` months, with ``side`` set to 'head' or 'tail'."""
    head = factors.orderBy("period").limit(count).selectExpr("'head' AS side", "*")
    tail = (
        factors.orderBy(F.desc("period")).limit(count).selectExpr("'tail' AS side", "*")
    )
    return head.union(tail)


def compute_excess_returns(
    returns: DataFrame, return_col: str, factors: DataFrame
) -> DataFrame:
    """Inner-join the factors on ``period`` and replace ``return_col`` with ``excess_return``."""
    other_cols = [name for name in returns.columns if name != return_col]
    return returns.join(F.broadcast(factors), "period").selectExpr(
        *other_cols, f"{return_col} - rf AS excess_return", *FACTORS
    )
