"""Price feed monitoring: freshness metrics per fetch date and alerts for revised closes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from folioforge import schemas
from folioforge.functions.dates import utc_date
from folioforge.functions.numbers import finite_or_null
from folioforge.operators import prices
from folioforge.sources import outputs
from folioforge.sources.keyed import KeyedTable
from folioforge.streaming.runner import Feed, start

_CLOSE_KEY = ["ticker", "trade_date"]
_BAR_KEY = [*_CLOSE_KEY, "fetched_at"]
_SEEN_BARS_SCHEMA = """ticker string, trade_date date, fetched_at timestamp, fetch_date date,
    batch_id bigint"""
_CLOSE_REVISIONS_SCHEMA = f"{schemas.REVISION_ALERTS}, first_fetched_at timestamp"


def start_freshness(
    spark: SparkSession, source: Feed, output_dir: str
) -> StreamingQuery:
    """Start a stream that counts total, empty and earlier-dated bars per UTC fetch date.

    Each new bar is logged with its batch ID to deduplicate it across batches. Each date's counts
    record the last batch that contributed to them, so a replayed batch is not counted twice.
    """
    path = f"{output_dir}/seen_bars"
    seen_table = outputs.open_monthly_table(
        spark, path, _SEEN_BARS_SCHEMA, "fetch_date", sorted_by="fetch_date"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = batch_df.select(
            *_BAR_KEY,
            utc_date("fetched_at").alias("fetch_date"),
            finite_or_null("adj_close").isNull().alias("is_empty"),
            F.expr(f"{batch_id}L AS batch_id"),
        )
        seen_table.consolidate()
        seen_df = seen_table.read_near(incoming_df).selectExpr(
            *_BAR_KEY, "batch_id AS seen_in"
        )
        new_bars_df = incoming_df.distinct().join(seen_df, _BAR_KEY, "left")
        new_bars_df = seen_table.stage(
            new_bars_df.filter("seen_in IS NULL OR seen_in = batch_id"), "new"
        )
        seen_table.append(new_bars_df.filter("seen_in IS NULL"))
        counts_df = new_bars_df.groupBy("fetch_date", "batch_id").agg(
            F.expr("count(*) AS n_bars"),
            F.expr("count_if(is_empty) AS n_empty"),
            F.expr("count_if(trade_date < fetch_date) AS n_old"),
            F.expr("bigint(max(datediff(fetch_date, trade_date))) AS max_lag_days"),
        )
        _open_freshness_table(spark, output_dir).merge(counts_df, _sum_batch_counts)

    return start(
        spark, source, schemas.PRICE_BARS, output_dir, "feed_freshness", process_batch
    )


def read_freshness(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current freshness metrics per fetch date."""
    return _open_freshness_table(spark, output_dir).read().drop("batch_id")


def start_revision_alerts(
    spark: SparkSession, source: Feed, output_dir: str, tolerance: float = 0.01
) -> StreamingQuery:
    """Start a stream that alerts on closes revised by more than the relative ``tolerance``.

    A state table holds the first and last fetched value of each close. Each batch upserts into it
    and recomputes the alerts for the affected closes, removing any that no longer apply.
    """
    path = f"{output_dir}/download_spans"
    revisions_table = outputs.open_ticker_date_table(
        spark, path, _CLOSE_REVISIONS_SCHEMA, "trade_date"
    )
    exceeds_tolerance = f"""first_close <> last_close AND
        round(abs(last_close - first_close), 9) > round({tolerance}d * abs(first_close), 9)"""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        closes_df = prices.filter_priced_bars(batch_df).selectExpr(
            *_CLOSE_KEY,
            "close AS first_close",
            "close AS last_close",
            "fetched_at AS revised_at",
            "fetched_at AS first_fetched_at",
        )
        merged_df = revisions_table.merge(
            _aggregate_first_and_last_closes(closes_df),
            _aggregate_first_and_last_closes,
        )
        _open_alerts_table(spark, output_dir).replace(
            merged_df, merged_df.filter(exceeds_tolerance)
        )

    return start(
        spark, source, schemas.PRICE_BARS, output_dir, "revision_alerts", process_batch
    )


def read_revision_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the active revision alerts."""
    return _open_alerts_table(spark, output_dir).read()


def _aggregate_first_and_last_closes(spans: DataFrame) -> DataFrame:
    return spans.groupBy(*_CLOSE_KEY).agg(
        F.expr("min_by(first_close, first_fetched_at) AS first_close"),
        F.expr("max_by(last_close, revised_at) AS last_close"),
        F.expr("max(revised_at) AS revised_at"),
        F.expr("min(first_fetched_at) AS first_fetched_at"),
    )


def _sum_batch_counts(counts: DataFrame) -> DataFrame:
    return (
        counts.groupBy("fetch_date", "batch_id")
        .agg(F.expr("max(struct(n_bars, n_empty, n_old, max_lag_days)) AS fullest"))
        .groupBy("fetch_date")
        .agg(
            *(
                F.sum(f"fullest.{name}").alias(name)
                for name in ("n_bars", "n_empty", "n_old")
            ),
            F.expr("max(fullest.max_lag_days) AS max_lag_days"),
            F.expr("max(batch_id) AS batch_id"),
        )
    )


def _open_freshness_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    path = f"{output_dir}/feed_freshness"
    schema = f"{schemas.FEED_FRESHNESS}, batch_id bigint"
    base_table = outputs.open_monthly_table(
        spark, path, schema, "fetch_date", sorted_by="fetch_date"
    )
    return KeyedTable(base_table, ("fetch_date",))


def _open_alerts_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    path = f"{output_dir}/revision_alerts"
    return outputs.open_ticker_date_table(
        spark, path, schemas.REVISION_ALERTS, "trade_date"
    )
