"""Streaming jobs that update daily prices, monthly closes and portfolio values from price bars."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from folioforge import schemas
from folioforge.functions.numbers import total
from folioforge.operators import prices, returns, snapshots
from folioforge.operators.skew import lookup
from folioforge.sources import inputs, outputs
from folioforge.sources.keyed import KeyedTable
from folioforge.sources.lease import exclusive
from folioforge.streaming.runner import Feed, start

# Maximum on-disk size of the marks table for a broadcast join.
BROADCAST_MARKS_BYTES = 1 << 20


def start_daily_prices(
    spark: SparkSession, bars: Feed, output_dir: str
) -> StreamingQuery:
    """Upsert each micro-batch's closes into ``prices_daily``, which the batch jobs also write."""
    table = outputs.prices_daily(spark, f"{output_dir}/prices_daily")

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        closes = prices.get_daily_closes(
            table.arrange(batch_df), [table.base.partition]
        )
        table.merge(closes, prices.last_downloads)

    return start(
        spark, bars, schemas.PRICE_BARS, output_dir, "prices_daily", upsert_batch
    )


def read_daily_prices(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current daily closes."""
    return outputs.prices_daily(spark, f"{output_dir}/prices_daily").read()


def start_monthly_closes(
    spark: SparkSession, bars: Feed, output_dir: str, window_end: date | None = None
) -> StreamingQuery:
    """Upsert each ticker's last close per month, for the five years before ``window_end`` if set."""
    table = outputs.monthly_closes(spark, f"{output_dir}/monthly_closes")

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        window_bars = (
            batch_df
            if window_end is None
            else prices.filter_trailing_window(batch_df, window_end)
        )
        table.merge(
            prices.month_ends(prices.filter_priced_bars(window_bars)), prices.month_ends
        )

    return start(
        spark, bars, schemas.PRICE_BARS, output_dir, "monthly_closes", upsert_batch
    )


def read_monthly_returns(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the stored monthly closes and add their returns.

    Returns are computed on read, so a correction immediately restates its own month and the next.
    """
    closes = outputs.monthly_closes(spark, f"{output_dir}/monthly_closes").read()
    return returns.with_returns(closes).drop("fetched_at", "prev_period")


def start_portfolio_values(
    spark: SparkSession, bars: Feed, snapshots_path: str, output_dir: str, as_of: date
) -> StreamingQuery:
    """Mark the positions held at ``as_of`` to each ticker's latest close as bars arrive.

    A micro-batch revalues only the portfolios holding a ticker whose mark it sets. All values are
    recomputed at startup, so they reflect new positions before any bar arrives. Holders, and marks
    above the broadcast threshold, use shuffle joins: their files are small enough that Spark would
    otherwise broadcast millions of rows.
    """
    latest_snapshots = snapshots.get_latest_snapshots(
        inputs.read_snapshots(spark, snapshots_path), as_of
    )
    holders_schema = "portfolio_id bigint, ticker string"
    positions_schema = f"{holders_schema}, shares double"
    positions = outputs.open_hashed_table(
        spark,
        f"{output_dir}/marked_positions",
        positions_schema,
        "portfolio_id",
        snapshots_path,
    )
    holders = outputs.open_keyed_table(
        spark, f"{output_dir}/holders", holders_schema, "ticker", snapshots_path
    )
    marks = outputs.open_keyed_table(
        spark, f"{output_dir}/marks", schemas.MARKS, "ticker"
    )
    values = _open_portfolio_values_table(spark, output_dir)
    mark_struct = F.struct(*schemas.columns(schemas.MARKS)).alias("mark")

    def compute_values(positions_df: DataFrame, marks_df: DataFrame) -> DataFrame:
        can_broadcast = marks.base.size() <= BROADCAST_MARKS_BYTES
        return _compute_portfolio_values(
            positions_df, marks_df.hint("broadcast" if can_broadcast else "merge")
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        incoming_marks = marks.base.stage(
            prices.last_closes(prices.filter_priced_bars(batch_df)), "offered"
        )
        # A replayed batch still matches the marks it already wrote, so it completes the revaluation.
        merged_marks = marks.merge(incoming_marks, prices.last_closes).withColumn(
            "mark", mark_struct
        )
        matched_marks = merged_marks.join(
            incoming_marks.select(mark_struct).hint("merge"), "mark", "left_semi"
        )
        applied_marks = marks.base.stage(matched_marks.drop("mark"), "in_force")
        affected_ids = values.base.stage(
            holders.matching(applied_marks).drop("ticker").distinct(), "touched"
        )
        affected_positions = lookup(
            positions.read_near(affected_ids),
            affected_ids.hint("merge"),
            ["portfolio_id"],
        )
        affected_positions = values.base.stage(affected_positions, "held")
        values.replace(
            affected_ids,
            compute_values(affected_positions, marks.matching(affected_positions)),
        )

    with exclusive(spark, output_dir):
        positions.overwrite(snapshots.compute_net_positions(latest_snapshots))
        current_positions = positions.read()
        holders.base.overwrite(current_positions)
        marks.base.recover()
        values.base.recover()
        all_ids = current_positions.select("portfolio_id").union(
            values.read().select("portfolio_id")
        )
        values.replace(all_ids, compute_values(current_positions, marks.read()))
    return start(
        spark, bars, schemas.PRICE_BARS, output_dir, "portfolio_values", process_batch
    )


def read_portfolio_values(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read each portfolio's value at the current marks."""
    return _open_portfolio_values_table(spark, output_dir).read()


def _compute_portfolio_values(positions: DataFrame, marks: DataFrame) -> DataFrame:
    marked_positions = lookup(positions, marks, ["ticker"], "left")
    return marked_positions.groupBy("portfolio_id").agg(
        F.expr("count_if(shares <> 0) AS n_positions"),
        F.expr("count_if(shares <> 0 AND close IS NULL) AS n_unpriced"),
        total("shares * close").alias("total_value"),
        F.expr("min(trade_date) FILTER (WHERE shares <> 0) AS oldest_mark"),
        F.expr("max(trade_date) FILTER (WHERE shares <> 0) AS newest_mark"),
    )


def _open_portfolio_values_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    path = f"{output_dir}/portfolio_values"
    return outputs.open_keyed_table(
        spark, path, schemas.PORTFOLIO_VALUES, "portfolio_id"
    )
