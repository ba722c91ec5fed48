"""Operators on the position archive: current holdings, position changes and validation.

A *snapshot* lists everything that one portfolio held on one date.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioforge.functions.numbers import finite_or_null, total
from folioforge.functions.text import normalize_label
from folioforge.operators.columns import with_columns_evaluated_once
from folioforge.operators.ranking import with_running_aggregate
from folioforge.operators.skew import lookup, upsert_by_keys
from folioforge.operators.validation import find_first_duplicates

SNAPSHOT_KEYS = ["portfolio_id", "snapshot_date"]


def get_latest_snapshots(archive: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return the rows of each portfolio's latest snapshot, on or before ``as_of`` if given."""
    if as_of is not None:
        archive = archive.filter(f"snapshot_date <= DATE '{as_of}'")
    return lookup(archive, latest_dates(archive), SNAPSHOT_KEYS, "left_semi")


def latest_dates(archive: DataFrame) -> DataFrame:
    """Return each portfolio's latest ``snapshot_date``."""
    return archive.groupBy("portfolio_id").agg(
        F.max("snapshot_date").alias("snapshot_date")
    )


def get_date_range(archive: DataFrame) -> tuple[date, date]:
    """Return the first and last snapshot dates, which jobs use to prune price scans.

    An empty archive needs no prices, so an arbitrary one-day range is returned.
    """
    min_date, max_date = archive.selectExpr(
        "min(snapshot_date)", "max(snapshot_date)"
    ).first()
    return (min_date, max_date) if min_date else (date(1970, 1, 1), date(1970, 1, 1))


def to_history_schema(archive: DataFrame) -> DataFrame:
    """Convert archived rows to the snapshot history schema, with a null (unknown) ``pulled_at``."""
    return archive.select(
        *SNAPSHOT_KEYS,
        "row_no",
        "ticker",
        finite_or_null("shares").alias("shares"),
        "name",
        "sector",
        F.expr("snapshot_date AS as_of"),
        F.expr("timestamp(NULL) AS pulled_at"),
    )


def upsert_snapshots(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert whole snapshots, keeping any stored snapshot that comes from a later pull."""
    stored_pulls = stored.groupBy(*SNAPSHOT_KEYS).agg(
        F.max("pulled_at").alias("stored_pull")
    )
    updates = lookup(incoming, stored_pulls, SNAPSHOT_KEYS, "left").filter(
        "stored_pull IS NULL OR pulled_at >= stored_pull"
    )
    return upsert_by_keys(stored, updates, SNAPSHOT_KEYS, updates)


def clean_positions(positions: DataFrame) -> DataFrame:
    """Normalise stored tickers, which may have been edited by hand, and null non-finite shares."""
    normalized = with_columns_evaluated_once(
        positions, {"ticker": normalize_label("ticker")}
    )
    return normalized.withColumn("shares", finite_or_null("shares"))


def find_archive_violations(archive: DataFrame) -> DataFrame:
    """Return the archive's 'blank_ticker', 'negative_shares' and 'duplicate_ticker' violations."""
    rows = clean_positions(archive).selectExpr(
        *SNAPSHOT_KEYS, "row_no", "nullif(ticker, '') AS ticker", "shares"
    )
    row_violations = rows.filter("ticker IS NULL OR shares < 0").selectExpr(
        "*",
        """explode(array_compact(array(
            if(ticker IS NULL, 'blank_ticker', NULL), if(shares < 0, 'negative_shares', NULL)
        ))) AS rule""",
    )
    duplicates = find_first_duplicates(rows, SNAPSHOT_KEYS).selectExpr(
        "*", "'duplicate_ticker' AS rule"
    )
    return row_violations.unionByName(duplicates).select(
        *SNAPSHOT_KEYS, "row_no", "rule", "ticker"
    )


def current_tickers(archive: DataFrame, as_of: date) -> DataFrame:
    """Return distinct non-blank tickers in each portfolio's latest snapshot, ignoring shares."""
    positions = clean_positions(get_latest_snapshots(archive, as_of))
    return positions.filter("ticker <> ''").select("portfolio_id", "ticker").distinct()


def build_ticker_list(holdings: DataFrame) -> DataFrame:
    """Aggregate ``current_tickers`` to one row per ticker, with its holder count and sort order."""
    tickers = holdings.groupBy("ticker").agg(
        F.count("*").alias("n_portfolios"), F.expr("1L AS one")
    )
    return with_running_aggregate(
        tickers, "sum", "one", "sort_order", order="ticker"
    ).drop("one")


def estimate_holder_counts(archive: DataFrame) -> DataFrame:
    """Estimate the number of distinct portfolios listing each ticker, per quarter and to date.

    HyperLogLog sketches are accurate to about 1% and can be merged across quarters, so neither
    count needs to shuffle portfolio IDs.
    """
    window = "OVER (PARTITION BY ticker ORDER BY quarter)"
    return (
        clean_positions(archive)
        .filter("ticker <> ''")
        .groupBy("ticker", F.expr("trunc(snapshot_date, 'quarter') AS quarter"))
        .agg(F.expr("hll_sketch_agg(portfolio_id, 13) AS sketch"))
        .selectExpr("*", f"hll_union_agg(sketch) {window} AS ever")
        .selectExpr(
            "ticker",
            "quarter",
            "hll_sketch_estimate(sketch) AS holders",
            "greatest(hll_sketch_estimate(ever), hll_sketch_estimate(sketch)) AS holders_to_date",
        )
    )


def compute_net_positions(archive: DataFrame) -> DataFrame:
    """Sum ``shares`` per snapshot and ticker, rounded to six decimals; missing shares count as 0.

    Rows without a ticker collapse to one zero-share row, so every snapshot keeps at least one row.
    """
    # Filtering null keys up front gives all consumers the same plan, so they reuse its shuffle.
    return (
        clean_positions(
            archive.filter("portfolio_id IS NOT NULL AND snapshot_date IS NOT NULL")
        )
        .groupBy(*SNAPSHOT_KEYS, F.expr("coalesce(ticker, '') AS ticker"))
        .agg(total("shares").alias("shares"))
        .selectExpr(
            *SNAPSHOT_KEYS, "ticker", "if(ticker = '', 0d, round(shares, 6)) AS shares"
        )
    )


def _get_positions_with_adjacent_dates(archive: DataFrame) -> DataFrame:
    """Return non-zero net positions with their portfolio's previous and next snapshot dates."""
    window = "OVER (PARTITION BY portfolio_id ORDER BY snapshot_date)"
    adjacent_dates = (
        archive.select(*SNAPSHOT_KEYS)
        .distinct()
        .selectExpr(
            *SNAPSHOT_KEYS,
            f"lag(snapshot_date) {window} AS prev_date",
            f"lead(snapshot_date) {window} AS next_date",
        )
    )
    return lookup(
        compute_net_positions(archive).filter("shares <> 0"),
        adjacent_dates,
        SNAPSHOT_KEYS,
    )


def compute_share_deltas(archive: DataFrame) -> DataFrame:
    """Return net position changes since ``prev_date``, starting from zero for the first snapshot.

    Each position is emitted as the new value for its snapshot and the old value for the next.
    A single aggregation then pairs them, avoiding a full outer join that cannot be split on skew.
    """
    stacked = _get_positions_with_adjacent_dates(archive).selectExpr(
        "portfolio_id",
        "ticker",
        """stack(2, prev_date, snapshot_date, 0d, shares,
                    snapshot_date, next_date, shares, 0d) AS (since, until, old, new)""",
    )
    return (
        stacked.filter("until IS NOT NULL")
        .groupBy("portfolio_id", "until", "ticker", "since")
        .agg(F.sum("old").alias("old_shares"), F.sum("new").alias("new_shares"))
        .filter("old_shares <> new_shares")
        .withColumnsRenamed({"until": "snapshot_date", "since": "prev_date"})
    )


def position_changes(archive: DataFrame) -> DataFrame:
    """Return the trades implied by each portfolio's consecutive snapshots."""
    return (
        compute_share_deltas(archive)
        .filter("prev_date IS NOT NULL")
        .selectExpr(
            "*",
            """CASE WHEN old_shares = 0 THEN 'opened' WHEN new_shares = 0 THEN 'closed'
                    WHEN new_shares > old_shares THEN 'increased' ELSE 'reduced' END AS change""",
        )
    )


def position_intervals(archive: DataFrame) -> DataFrame:
    """Collapse runs of unchanged shares into SCD Type 2 intervals; ``valid_to`` is exclusive."""
    window = "OVER (PARTITION BY portfolio_id, ticker ORDER BY snapshot_date)"
    return (
        _get_positions_with_adjacent_dates(archive)
        .selectExpr(
            "*",
            f"lag(next_date) {window} = snapshot_date AND lag(shares) {window} = shares"
            " AS continues",
        )
        .selectExpr(
            "*", f"max(if(continues, NULL, snapshot_date)) {window} AS valid_from"
        )
        .groupBy("portfolio_id", "ticker", "valid_from")
        .agg(
            F.expr("max_by(next_date, snapshot_date) AS valid_to"),
            F.expr("max(shares) AS shares"),
        )
    )
