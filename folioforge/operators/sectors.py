"""Ticker sectors: labels chosen by portfolio vote, and predictions based on returns."""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folioforge.functions.arrow import to_ragged
from folioforge.functions.text import normalize_label
from folioforge.operators.columns import with_columns_evaluated_once
from folioforge.sources.scratch import materialize

# Sectors are free text with potentially high cardinality, so centroids are sent to tasks in blocks.
SECTORS_PER_BLOCK = 1_000


def known_sectors(archive: DataFrame) -> DataFrame:
    """Return each ticker's ``known_sector`` by portfolio vote, breaking ties alphabetically."""
    return (
        with_columns_evaluated_once(
            archive,
            {"ticker": normalize_label("ticker"), "sector": normalize_label("sector")},
        )
        .where("ticker <> '' AND sector <> ''")
        .groupBy("ticker", "sector")
        .agg(F.expr("count(DISTINCT portfolio_id) AS votes"))
        .groupBy("ticker")
        .agg(F.expr("min(struct(-votes, sector)).sector AS known_sector"))
    )


def predict_sectors(
    returns: DataFrame, sector_labels: DataFrame, min_months: int = 24
) -> DataFrame:
    """Predict each ticker's sector from the similarity of market-adjusted returns.

    This is a nearest-centroid classifier on the output of ``one_month_returns``. Returns
    are ranked within each ticker, so a bad tick has no more weight than any best or worst month.
    A labelled ticker is subtracted from its own sector's centroid (leave-one-out), so every
    prediction is out of sample and an incorrect label cannot leak into its own prediction.
    """
    return_window = "OVER (PARTITION BY ticker ORDER BY asset_return)"
    ranked = materialize(
        returns.selectExpr("*", "count(*) OVER (PARTITION BY ticker) AS n_months")
        .where(f"n_months >= {min_months}")
        .selectExpr(
            "ticker",
            "period",
            f"(rank() {return_window} + count(*) {return_window} - 1) / (2 * n_months) AS standing",
        )
        .join(sector_labels, "ticker", "left")
    )
    tickers = ranked.select("ticker", "known_sector").distinct()
    return (
        _with_most_frequent_sector(tickers)
        .join(_find_nearest_sectors(_build_feature_vectors(ranked)), "ticker", "left")
        .selectExpr(
            *tickers.columns, "coalesce(nearest, commonest) AS predicted_sector"
        )
    )


def _build_feature_vectors(ranked: DataFrame) -> DataFrame:
    """Build each ticker's ``moves``: monthly rank minus the market mean, scaled to unit RMS."""
    market = ranked.groupBy("period").agg(F.expr("avg(standing) AS market"))
    rms_sql = "sqrt(avg(pow(standing - market, 2)) OVER (PARTITION BY ticker))"
    return materialize(
        ranked.join(F.broadcast(market), "period")
        .selectExpr("*", f"try_divide(standing - market, {rms_sql}) AS move")
        .where("move IS NOT NULL")
        .groupBy("ticker", "known_sector")
        .agg(F.expr("collect_list(struct(unix_date(period) AS month, move)) AS moves"))
    )


def _find_nearest_sectors(features: DataFrame) -> DataFrame:
    """Find each ticker's nearest leave-one-out sector centroid by cosine similarity."""
    centroids = materialize(
        features.where("known_sector IS NOT NULL")
        .selectExpr("known_sector AS sector", "inline(moves)")
        .groupBy("sector", "month")
        .agg(F.expr("sum(move) AS move"))
    )
    n_blocks = math.ceil(
        centroids.select("sector").distinct().count() / SECTORS_PER_BLOCK
    )
    scores = [
        features.selectExpr("ticker", "double(NULL) AS score", "'' AS sector").limit(0)
    ]
    for block_index in range(n_blocks):
        block = centroids.where(
            f"pmod(xxhash64(sector), {n_blocks}) = {block_index}"
        ).toPandas()
        if len(block):
            matrix = block.pivot(index="sector", columns="month", values="move").fillna(
                0
            )
            best = features.select("ticker", _best_sector(matrix).alias("best"))
            scores.append(best.select("ticker", "best.*"))
    return (
        reduce(DataFrame.union, scores)
        .groupBy("ticker")
        .agg(
            F.expr(
                "min(if(score > double('-inf'), struct(-score, sector), NULL)) AS best"
            )
        )
        .selectExpr("ticker", "best.sector AS nearest")
    )


def _best_sector(centroids: pd.DataFrame) -> Column:
    """Return the top ``score`` and ``sector`` in ``centroids``, using only the ticker's months."""

    def score_sectors(sector_labels: pa.Array, moves: pa.Array) -> pa.Array:
        values, lengths = to_ragged(moves, ("month", "move"))
        row_idx = np.repeat(np.arange(len(lengths)), lengths)
        # Months missing from all centroids map to an extra last column, which is dropped.
        features, mask = np.zeros((2, len(lengths), len(centroids.columns) + 1))
        month_idx = centroids.columns.get_indexer(values[:, 0])
        features[row_idx, month_idx], mask[row_idx, month_idx] = values[:, 1], 1
        features = features[:, :-1]
        mask = mask[:, :-1]
        sector_sums = centroids.to_numpy()
        dot_products = features @ sector_sums.T
        squared_norms = mask @ (sector_sums**2).T

        sector_idx = centroids.index.get_indexer(sector_labels.to_pylist())
        members = np.flatnonzero(sector_idx >= 0)
        peer_sums = (sector_sums[sector_idx[members]] - features[members]) * mask[
            members
        ]
        dot_products[members, sector_idx[members]] = np.vecdot(
            features[members], peer_sums
        )
        squared_norms[members, sector_idx[members]] = np.vecdot(peer_sums, peer_sums)

        scores = np.full_like(dot_products, -np.inf)
        np.divide(
            dot_products, np.sqrt(squared_norms), out=scores, where=squared_norms > 0
        )
        best_sectors = pa.array(centroids.index[scores.argmax(axis=1)], pa.string())
        return pa.StructArray.from_arrays(
            [scores.max(axis=1), best_sectors], ["score", "sector"]
        )

    return F.arrow_udf(score_sectors, "score double, sector string")(
        "known_sector", "moves"
    )


def _with_most_frequent_sector(tickers: DataFrame) -> DataFrame:
    """Add ``commonest``, the most frequent sector among all other tickers.

    This is the fallback for a ticker that shares no months with any other labelled ticker. Only
    the top two sectors are needed, since excluding one ticker can at most swap them.
    """
    top_sectors = (
        tickers.where("known_sector IS NOT NULL")
        .groupBy(F.expr("known_sector AS sector"))
        .agg(F.expr("count(*) AS n"))
        .orderBy(F.desc("n"), "sector")
        .limit(2)
        .selectExpr("collect_list(struct(sector, n))")
    )
    n_peers = "x.n - int(x.sector <=> known_sector)"
    sort_keys = f"transform(filter(top_two, x -> {n_peers} > 0), x -> struct(-({n_peers}), x.sector))"
    return tickers.withColumn("top_two", top_sectors.scalar()).selectExpr(
        *tickers.columns, f"array_min({sort_keys}).sector AS commonest"
    )
