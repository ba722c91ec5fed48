"""Helpers for reading scan, shuffle and broadcast metrics from a query's executed plan."""

from __future__ import annotations

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame


def count_scanned_rows(rows: DataFrame, directory: str) -> int:
    """Run a query and count the rows scanned from files under a directory."""

    def sum_scan_rows(node: JavaObject) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_scan_rows(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_scan_rows(node.plan())
        if node_type == "FileSourceScanExec":
            path_matches = (
                directory in node.relation().location().rootPaths().toString()
            )
            return node.metrics().apply("numOutputRows").value() if path_matches else 0
        children = node.children()
        return sum(
            sum_scan_rows(children.apply(index)) for index in range(children.size())
        )

    rows.collect()
    return sum_scan_rows(rows._jdf.queryExecution().executedPlan())


def collect_plan_metrics(rows: DataFrame, operator: str, metric: str) -> list[int]:
    """Run a query and return the metric value of each matching operator in its final plan."""

    def iter_metrics(node: JavaObject) -> Iterator[int]:
        node_type = node.getClass().getSimpleName()
        if node_type == operator:
            yield node.metrics().apply(metric).value()
        elif node_type == "AdaptiveSparkPlanExec":
            yield from iter_metrics(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            yield from iter_metrics(node.plan())
        children = node.children()
        for index in range(children.size()):
            yield from iter_metrics(children.apply(index))

    rows.collect()
    return list(iter_metrics(rows._jdf.queryExecution().executedPlan()))


def rows_shuffled(rows: DataFrame) -> list[int]:
    """Run a query and return the row count of each shuffle."""
    return collect_plan_metrics(rows, "ShuffleExchangeExec", "shuffleRecordsWritten")


def rows_broadcast(rows: DataFrame) -> list[int]:
    """Run a query and return the row count of each broadcast."""
    return collect_plan_metrics(rows, "BroadcastExchangeExec", "numOutputRows")
