"""Connected components by randomised contraction (Bögeholz, Brand and Todor 2020)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioforge.operators.skew import lookup
from folioforge.sources.scratch import materialize, release, replace_materialized


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of an edge list with its component's ``lowest`` node and ``size``.

    Each iteration assigns random priorities and merges every node into the lowest-priority node
    reachable within one batch of edges. That removes a constant fraction of the nodes of any graph,
    so even a long chain takes a logarithmic number of iterations, each on fewer edges than the last.
    """
    edges = materialize(edges.toDF("a", "b"))
    root_mappings: list[DataFrame] = []
    while not (root_mappings and edges.isEmpty()):
        seed = len(root_mappings)
        batch_roots = edges.selectExpr(
            "a",
            "b",
            f"xxhash64(a, {seed}) AS priority_a",
            f"xxhash64(b, {seed}) AS priority_b",
        ).mapInArrow(_find_batch_representatives, "node bigint, root bigint")
        root_mapping = materialize(
            batch_roots.groupBy("node").agg(
                F.expr(f"min_by(root, xxhash64(root, {seed})) AS root")
            )
        )
        root_mappings.append(root_mapping)
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "a", root_mapping), "b", root_mapping
        ).filter("a <> b")
        normalized = contracted.selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        edges = replace_materialized(edges, normalized.distinct())
    release(edges)

    roots = root_mappings.pop()
    while root_mappings:
        roots = _relabel_nodes(root_mappings.pop(), "root", roots)
    component_stats = roots.groupBy("root").agg(
        F.expr("min(node) AS lowest"), F.expr("count(*) AS size")
    )
    return lookup(roots, component_stats, ["root"]).drop("root")


def label_local_components(
    src: np.ndarray, dst: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Label each zero-based node of an in-memory graph with the lowest node in its component."""
    root = np.arange(n_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return root


def _relabel_nodes(df: DataFrame, column: str, root_mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root, leaving unmapped nodes unchanged."""
    targets = root_mapping.selectExpr(f"node AS {column}", "root AS target")
    joined = lookup(df, targets, [column], "left")
    return joined.withColumn(column, F.coalesce("target", column)).select(*df.columns)


def _find_batch_representatives(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-priority node connected to it within each batch of edges."""
    for batch in batches:
        endpoints = np.concatenate([batch["a"], batch["b"]])
        priorities = np.concatenate([batch["priority_a"], batch["priority_b"]])
        ranked, indices = np.unique(
            np.column_stack([priorities, endpoints]), axis=0, return_inverse=True
        )
        nodes, (src, dst) = ranked[:, 1], indices.reshape(2, -1)
        yield pa.record_batch(
            {"node": nodes, "root": nodes[label_local_components(src, dst, len(nodes))]}
        )
