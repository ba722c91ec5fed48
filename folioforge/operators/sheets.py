"""Parse, clean and validate spreadsheet rows into positions.

A *pull* is one fetch of one portfolio's sheet. Its first row is the header, and the portfolio's
column mapping assigns a header to each field. A pull is accepted or rejected as a whole.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioforge import schemas
from folioforge.functions import csv_text
from folioforge.functions.dates import utc_date, utc_midnight
from folioforge.functions.text import normalize_label, parse_number, strip
from folioforge.operators.columns import with_columns_evaluated_once
from folioforge.operators.skew import lookup
from folioforge.operators.validation import find_first_duplicates

PULL_KEYS = ["portfolio_id", "pulled_at"]
REQUIRED_FIELDS = ("ticker", "shares")
FIELDS = (*REQUIRED_FIELDS, "name", "sector")


@dataclass(frozen=True)
class ColumnMapping:
    """Field-to-header mapping for sheets that share the same layout."""

    ticker_header: str
    shares_header: str
    name_header: str | None = None
    sector_header: str | None = None
    include_as_of: bool = True

    def for_portfolios(self, rows: DataFrame) -> DataFrame:
        """Return this mapping as a DataFrame with one row per portfolio in ``rows``."""
        mapping_columns = {
            name: F.lit(value).cast("boolean" if isinstance(value, bool) else "string")
            for name, value in asdict(self).items()
        }
        return rows.select("portfolio_id").distinct().withColumns(mapping_columns)


def parse_exports(exports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse CSV exports as pulls timestamped at midnight UTC on their export date.

    Returns the sheet rows and the status of files that produce no rows: 'empty_sheet' for an
    empty file and 'bad_csv' for one with an unterminated or stray quote.
    """
    pulls = exports.select(
        "portfolio_id",
        utc_midnight("exported_on").alias("pulled_at"),
        csv_text.strip_bom("csv_text").alias("body"),
    ).withColumn("well_quoted", csv_text.is_well_quoted("body"))
    sheet_rows = (
        pulls.filter("well_quoted")
        .select(
            *PULL_KEYS,
            F.posexplode(csv_text.split_records("body")).alias("index", "record"),
        )
        # Each file is a single value split by one task. Rebalance to parse its records in parallel.
        .hint("rebalance", "portfolio_id", "index")
        .withColumn("cells", csv_text.split_cells("record"))
        .selectExpr(*PULL_KEYS, "index + 1L AS row_no", "cells")
    )
    parse_failures = pulls.filter("body = '' OR NOT well_quoted").selectExpr(
        *PULL_KEYS, "0L AS n_rows", "if(body = '', 'empty_sheet', 'bad_csv') AS status"
    )
    return sheet_rows, parse_failures


def extract_pull_headers(sheet_rows: DataFrame) -> DataFrame:
    """Return each pull's stripped ``headers``, ``header_row`` and data row count (``n_rows``)."""
    first_row = F.min_by("cells", "row_no")
    return sheet_rows.groupBy(*PULL_KEYS).agg(
        F.transform(first_row, lambda cell: strip(F.coalesce(cell, F.lit("")))).alias(
            "headers"
        ),
        F.expr("min(row_no) AS header_row"),
        F.expr("count(*) - 1 AS n_rows"),
    )


def resolve_pull_layouts(sheet_rows: DataFrame, mappings: DataFrame) -> DataFrame:
    """Resolve each pull's fields to a cell ``<field>_index`` or a ``<field>_problem`` error."""

    def error_sql(field: str) -> str:
        unmapped_error = "'unmapped'" if field in REQUIRED_FIELDS else "NULL"
        return f"""CASE
            WHEN {field}_header IS NULL THEN {unmapped_error}
            WHEN NOT array_contains(headers, {field}_header) THEN 'absent'
            WHEN size(headers) - size(array_remove(headers, {field}_header)) > 1 THEN 'repeated'
            END"""

    errors = {f"{field}_problem": error_sql(field) for field in FIELDS}
    indices = {
        f"{f}_index": f"int(array_position(headers, {f}_header)) - 1" for f in FIELDS
    }
    pulls = lookup(extract_pull_headers(sheet_rows), mappings, ["portfolio_id"], "left")
    return with_columns_evaluated_once(pulls, errors | indices)


def find_column_violations(sheet_rows: DataFrame, mappings: DataFrame) -> DataFrame:
    """Return each pull's fields that are 'unmapped' or whose header is 'absent' or 'repeated'."""
    stack_args = ", ".join(
        f"'{field}', {field}_problem, {field}_header" for field in FIELDS
    )
    return (
        resolve_pull_layouts(sheet_rows, mappings)
        .selectExpr(
            *PULL_KEYS, f"stack({len(FIELDS)}, {stack_args}) AS (field, rule, header)"
        )
        .filter("rule IS NOT NULL")
    )


def map_columns(sheet_rows: DataFrame, mappings: DataFrame) -> DataFrame:
    """Extract each field's raw cell value as ``<field>_text``, or null if it is not mapped.

    Rows also include their pull's ``n_rows`` and ``layout_fault``. The header is kept as a blank
    row flagged ``is_header``, so a pull without usable rows still gets a status from this result.
    If the layout is invalid, the header is the pull's only row and ``layout`` holds the details.
    """
    error_columns = ", ".join(f"{field}_problem" for field in FIELDS)
    field_structs = ", ".join(
        f"struct('{field}' AS field, {field}_problem AS problem, {field}_header AS header)"
        for field in FIELDS
    )
    layouts = resolve_pull_layouts(sheet_rows, mappings).selectExpr(
        *PULL_KEYS,
        "header_row",
        "n_rows",
        "coalesce(include_as_of, true) AS include_as_of",
        *(f"{field}_index" for field in FIELDS),
        f"""CASE WHEN n_rows = 0 THEN 'empty_sheet'
                 WHEN 'unmapped' IN ({error_columns}) THEN 'bad_mapping'
                 WHEN coalesce({error_columns}) IS NOT NULL THEN 'bad_columns' END AS layout_fault""",
        f"""CASE WHEN coalesce({error_columns}) IS NOT NULL
                 THEN struct(array({field_structs}) AS settings, headers) END AS layout""",
    )

    def cell_text_sql(field: str) -> str:
        return f"""CASE WHEN row_no = header_row THEN ''
            WHEN {field}_index IS NOT NULL THEN coalesce(get(cells, {field}_index), '')
            END AS {field}_text"""

    return (
        lookup(sheet_rows, layouts, PULL_KEYS, "left")
        .filter("layout_fault IS NULL OR row_no = header_row")
        .selectExpr(
            *PULL_KEYS,
            "n_rows",
            "layout_fault",
            "layout",
            "include_as_of",
            "row_no",
            "row_no = header_row AS is_header",
            *(cell_text_sql(field) for field in FIELDS),
        )
    )


def clean_rows(sheet_rows: DataFrame, mappings: DataFrame) -> DataFrame:
    """Apply ``map_columns``, normalise ``ticker`` and parse ``shares``, ignoring commas.

    Empty shares become null; any other non-numeric value sets ``bad_shares``.
    """
    shares_sql = "replace(shares_text, ',')"
    cleaned_columns = {
        "ticker": normalize_label("ticker_text"),
        "shares": parse_number(shares_sql),
    }
    return (
        with_columns_evaluated_once(map_columns(sheet_rows, mappings), cleaned_columns)
        .withColumns(
            {
                "bad_shares": F.isnull("shares") & (strip(F.expr(shares_sql)) != ""),
                "negative_shares": F.expr("ticker <> '' AND shares < 0"),
            }
        )
        .withColumnsRenamed({"name_text": "name", "sector_text": "sector"})
        .drop("ticker_text")
    )


def compute_pull_status(rows: DataFrame) -> DataFrame:
    """Compute each pull's status from ``clean_rows`` output: 'ok' or the first failed rule."""
    pull_columns = [*PULL_KEYS, "n_rows", "layout_fault"]
    ticker_stats = rows.groupBy(*pull_columns, "ticker").agg(
        F.expr("count(*) AS occurrences"),
        F.expr("bool_or(bad_shares) AS bad_shares"),
        F.expr("bool_or(negative_shares) AS negative_shares"),
    )
    row_status = F.expr("""CASE
        WHEN bool_or(bad_shares) THEN 'bad_shares'
        WHEN bool_and(ticker = '') THEN 'no_positions'
        WHEN bool_or(ticker <> '' AND occurrences > 1) THEN 'duplicate_ticker'
        WHEN bool_or(negative_shares) THEN 'negative_shares'
        ELSE 'ok' END""")
    return (
        ticker_stats.groupBy(*pull_columns)
        .agg(F.coalesce("layout_fault", row_status).alias("status"))
        .drop("layout_fault")
    )


def find_row_violations(rows: DataFrame) -> DataFrame:
    """Return the invalid rows in ``clean_rows`` output, each with the rule it violates."""
    invalid_shares = rows.filter("bad_shares OR negative_shares").selectExpr(
        "*", "if(bad_shares, 'bad_shares', 'negative_shares') AS rule"
    )
    duplicates = find_first_duplicates(rows, PULL_KEYS).selectExpr(
        "*", "'duplicate_ticker' AS rule"
    )
    return invalid_shares.unionByName(duplicates).select(
        *PULL_KEYS, "row_no", "rule", "ticker", "shares_text"
    )


def build_rejection_report(rows: DataFrame, status: DataFrame) -> DataFrame:
    """Return one row per violation that caused a pull's rejection, at least one per rejected pull.

    Layout violations set ``field``. For a missing or duplicate header, they also give the
    configured header in ``detail`` and the sheet's headers in ``available``. Row violations give
    ``row_no``, ``ticker`` and the raw shares text. Unused columns are empty strings, 0 or null.
    """
    has_bad_columns = "layout_fault = 'bad_columns'"
    layout_violations = (
        rows.filter("layout_fault IN ('bad_mapping', 'bad_columns')")
        .selectExpr("*", "inline(layout.settings)")
        .filter(f"problem = 'unmapped' OR (problem IS NOT NULL AND {has_bad_columns})")
        .selectExpr(
            *PULL_KEYS,
            "layout_fault AS status",
            "field",
            "header AS detail",
            f"if({has_bad_columns}, layout.headers, NULL) AS available",
        )
    )
    rejected = status.filter("status <> 'ok'").drop("n_rows")
    row_violations = find_row_violations(
        lookup(rows, rejected, PULL_KEYS, "left_semi")
    ).withColumnsRenamed({"rule": "status", "shares_text": "detail"})
    violations = layout_violations.unionByName(row_violations, allowMissingColumns=True)
    return (
        lookup(violations, rejected, rejected.columns, "left_semi")
        .unionByName(
            rejected.filter("status IN ('bad_csv', 'empty_sheet', 'no_positions')"),
            allowMissingColumns=True,
        )
        .fillna({"field": "", "row_no": 0})
        .withColumnRenamed("pulled_at", "received_at")
        .select(*schemas.columns(schemas.REJECTION_REPORT))
    )


def extract_dated_positions(rows: DataFrame) -> DataFrame:
    """Return the rows from ``clean_rows`` that have a ticker, dated by their pull's UTC day.

    ``as_of`` equals ``snapshot_date`` for portfolios with ``include_as_of`` enabled.
    """
    return (
        rows.filter("ticker <> ''")
        .withColumn("snapshot_date", utc_date("pulled_at"))
        .selectExpr("*", "if(include_as_of, snapshot_date, NULL) AS as_of")
        .select(*schemas.columns(schemas.SNAPSHOT_HISTORY))
    )


def build_daily_snapshots(rows: DataFrame, status: DataFrame) -> DataFrame:
    """Return the positions from the latest accepted pull per portfolio and UTC day."""
    accepted = status.filter("status = 'ok'").groupBy(
        "portfolio_id", utc_date("pulled_at")
    )
    latest_pulls = accepted.agg(F.max("pulled_at").alias("pulled_at")).select(
        *PULL_KEYS
    )
    return extract_dated_positions(lookup(rows, latest_pulls, PULL_KEYS, "left_semi"))


def get_latest_positions(rows: DataFrame, status: DataFrame) -> DataFrame:
    """Return the positions from each portfolio's latest accepted pull."""
    accepted = status.filter("status = 'ok'").groupBy("portfolio_id")
    latest_pulls = accepted.agg(F.max("pulled_at").alias("pulled_at"))
    return extract_dated_positions(lookup(rows, latest_pulls, PULL_KEYS, "left_semi"))
