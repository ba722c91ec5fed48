"""Tests for pushdown in query plans and for spreading skewed keys across tasks."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from folioforge.operators import ranking, skew
from folioforge.plans.catalog import QUERIES
from tests.compare import assert_same_table, run_sql


@pytest.fixture
def plan(capsys, configure):
    """Return a helper that captures a DataFrame's physical plan (the final plan once executed)."""
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_model_pushes_down_date_filters_prunes_columns_and_stays_in_jvm(
    spark, sample_dir, plan
):
    plan_text = plan(QUERIES["factor_model"](spark, sample_dir))
    (scan,) = (
        line
        for line in plan_text.splitlines()
        if "FileScan" in line and "price_bars" in line
    )
    assert "GreaterThanOrEqual(trade_date,2020-06-30)" in scan
    assert "LessThan(trade_date,2025-06-30)" in scan
    assert (
        "struct<ticker:string,trade_date:date,adj_close:double,fetched_at:timestamp>"
        in scan
    )
    for operator in ("Python", "Arrow", "CartesianProduct", "NestedLoop"):
        assert operator not in plan_text


@pytest.mark.parametrize("name", ["top_holdings", "stored_position_violations"])
def test_unbounded_groups_apply_window_group_limit_before_shuffle(
    spark, sample_dir, plan, name
):
    plan_lines = plan(QUERIES[name](spark, sample_dir)).splitlines()
    assert any("WindowGroupLimit" in line and "Partial" in line for line in plan_lines)


def test_lookup_splits_skewed_partition_unlike_plain_join(spark, configure, plan):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, -1, id div 30) AS key", "id"
    )
    totals_df = skewed_df.groupBy("key").agg(F.sum("id").alias("total"))
    plain_join_df, skew_join_df = (
        joined_df.groupBy("key").agg(F.expr("max(id / total) AS largest"))
        for joined_df in (
            skewed_df.join(totals_df, "key"),
            skew.lookup(skewed_df, totals_df, ["key"]),
        )
    )
    assert sorted(skew_join_df.collect()) == sorted(plain_join_df.collect())
    assert "skew=true" not in plan(plain_join_df)
    assert "skew=true" in plan(skew_join_df)


@pytest.mark.parametrize(
    "name", ["portfolio_returns", "daily_portfolio_value", "value_at_risk"]
)
def test_salted_portfolio_aggregates_match_reference_sql(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(skew, "LANE_SIZE", 1)
    monkeypatch.setattr(skew, "MAX_LANES", 3)
    assert_same_table(QUERIES[name](spark, awkward_dir), run_sql(name, awkward_dir))


def test_tiled_join_distributes_key_skewed_on_both_sides(spark):
    left_df = spark.range(300).selectExpr("if(id < 200, 0, id) AS key", "id AS a")
    right_df = spark.range(50, 400).selectExpr("if(id < 150, 0, id) AS key", "id AS b")
    joined_df = skew.tiled_join(left_df, right_df, "key", ("a", "b"), tile_size=20)
    assert_same_table(joined_df, left_df.join(right_df, "key"))
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)


@pytest.mark.parametrize("by", [[], ["team"]])
def test_distributed_ranks_match_window_ranks(frame, configure, by):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    edge_values = [None, 0.0, -0.0, 1.0, float("inf"), float("nan")]
    scores_df = frame(
        "id bigint, team bigint, score double",
        [
            (
                id_,
                rng.choice([7, rng.randrange(15)]),
                rng.choice([rng.choice(edge_values), rng.random()]),
            )
            for id_ in range(1_000)
        ],
    )
    window_rank = (
        F.rank().over(Window.partitionBy(*by).orderBy(F.desc("score"))).cast("bigint")
    )
    expected_df = scores_df.withColumn(
        "rank", F.when(F.col("score").isNotNull(), window_rank)
    )
    ranked_df = ranking.rank_descending(scores_df, "score", "rank", by)
    assert_same_table(ranked_df.select(*expected_df.columns), expected_df)
