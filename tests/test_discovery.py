"""Test similarity search, clustering and classification against brute force and synthetic data."""

from __future__ import annotations

import random
from datetime import date
from itertools import combinations

import numpy as np
import pytest

from folioforge import schemas
from folioforge.functions.dates import return_periods
from folioforge.operators import comovement, overlap, returns, sectors, styles
from folioforge.operators.components import connected_components
from folioforge.operators.least_squares import BETAS
from folioforge.plans.catalog import QUERIES
from tests.compare import assert_same_table, run_sql
from tests.tables import write_dataset

PERIODS = return_periods(date(2025, 6, 30), 5)
RETURNS_SCHEMA = "ticker string, period date, asset_return double"
POINTS_SCHEMA = "ticker string, beta_mkt double, beta_smb double, beta_hml double"


def _make_return_rows(series):
    return [
        (f"T{index:04}", period, value)
        for index, values in enumerate(series.tolist())
        for period, value in zip(PERIODS, values)
    ]


@pytest.fixture(scope="module")
def market(frame):
    """Build correlated and duplicate return series and their unit vectors.

    The vector input also includes two ineligible tickers: one constant and one incomplete.
    """
    rng = np.random.default_rng(1)
    systematic = rng.uniform(0.5, 1.5, (300, 1)) * rng.normal(0, 0.04, 60)
    base = systematic + rng.normal(0, 0.05, (300, 60))
    correlated = 2 * base[:200] + 0.01 + rng.normal(0, 0.04, (200, 60))
    series = np.vstack([base, correlated, base[[7] * 5], -base[:5]])
    ineligible_rows = [("FLAT", period, 0.1) for period in PERIODS]
    ineligible_rows += [
        ("SHORT", *row) for row in zip(PERIODS[1:], base[0, 1:].tolist())
    ]
    return series, returns.build_unit_vectors(
        frame(RETURNS_SCHEMA, _make_return_rows(series) + ineligible_rows), PERIODS
    )


def test_overlap_search_is_exact_with_many_duplicates_and_near_duplicates(
    frame, tmp_path
):
    rng = random.Random(1)
    rows = []
    for portfolio_id in range(150):
        if portfolio_id % 3 == 0:
            allocation = {"FUND": 0.5, "A": 0.3, "B": 0.2}
        else:
            fund_weight = rng.choice([0.5, 0.6, 0.7, 0.79, 0.8, 0.9])
            tickers = rng.sample(["A", "B", *(f"R{n}" for n in range(25))], 2)
            allocation = {
                "FUND": fund_weight,
                tickers[0]: (1 - fund_weight) * 0.7,
                tickers[1]: (1 - fund_weight) * 0.3,
            }
        rows += [(portfolio_id, *holding) for holding in allocation.items()]
    rows += [
        (200 + offset, f"W{n + offset}", 1 / 2000)
        for offset in (0, 400, 401)
        for n in range(2000)
    ]
    data_dir = write_dataset(tmp_path, portfolio_weights=rows)
    weights = frame(schemas.PORTFOLIO_WEIGHTS, rows)

    pairs = overlap.find_overlapping_pairs(weights, 0.8, tile_size=4).drop("n_either")
    assert_same_table(pairs, run_sql("portfolio_overlap", data_dir))
    assert_same_table(
        overlap.cluster_by_overlap(weights, 0.8, tile_size=4),
        run_sql("portfolio_families", data_dir),
    )


def test_connected_components_handles_chain_and_star_across_batches(frame, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "40"})
    rng = random.Random(2)
    nodes = rng.sample(range(-5_000, 5_000), 1_300)
    chain = nodes[:1_000]
    star = nodes[1_000:1_298]
    pair = nodes[1_298:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        tuple(pair),
        tuple(pair),
    ]
    rng.shuffle(edges)
    result = connected_components(frame("a bigint, b bigint", edges)).collect()
    expected = [
        (node, min(component), len(component))
        for component in (chain, star, pair)
        for node in component
    ]
    assert sorted(result) == sorted(expected)


def test_correlated_pairs_have_no_false_positives_and_high_recall(market):
    series, vectors = market
    corr_matrix = np.corrcoef(series)
    expected = {
        (f"T{a:04}", f"T{b:04}"): corr_matrix[a, b]
        for a, b in combinations(range(len(series)), 2)
        if corr_matrix[a, b] >= 0.95
    }
    actual = comovement.find_correlated_pairs(vectors, 0.95).collect()
    assert 100 < 0.97 * len(expected) <= len(actual) == len(set(actual))
    assert [row.correlation for row in actual] == pytest.approx(
        [expected[row[:2]] for row in actual]
    )


def test_principal_components_match_svd(market):
    series, vectors = market
    standardized = (series - series.mean(axis=1, keepdims=True)) / series.std(
        axis=1, keepdims=True
    )
    _, singular_values, directions = np.linalg.svd(standardized, full_matrices=False)
    result = comovement.compute_principal_components(vectors, PERIODS).toPandas()
    assert set(result.component) == {1, 2, 3}
    for component, rows in result.sort_values("period").groupby("component"):
        direction = directions[component - 1]
        expected_scores = direction * np.sign(direction[np.abs(direction).argmax()])
        np.testing.assert_allclose(rows.score, expected_scores, atol=1e-10)
        np.testing.assert_allclose(
            rows.variance_share, singular_values[component - 1] ** 2 / series.size
        )


def test_comovement_queries_on_sample_data(spark, sample_dir):
    monthly_returns = run_sql("one_month_returns", sample_dir).to_pandas()
    pivoted = monthly_returns.pivot(
        index="period", columns="ticker", values="asset_return"
    )
    corr_matrix = pivoted.dropna(axis=1).corr()
    actual_pairs = QUERIES["approx_correlated_tickers"](spark, sample_dir).collect()
    assert {row[:2] for row in actual_pairs} == {
        pair
        for pair in combinations(sorted(corr_matrix), 2)
        if corr_matrix.loc[pair] >= 0.95
    }
    variance_ratios = {
        row.variance_share
        for row in QUERIES["statistical_factors"](spark, sample_dir).collect()
    }
    assert sorted(variance_ratios) == pytest.approx(
        np.linalg.eigvalsh(corr_matrix)[-3:] / len(corr_matrix)
    )


def _best_k_means_inertia(points, n_restarts=300):
    rng = np.random.default_rng(0)
    best_inertia = np.inf
    for _ in range(n_restarts):
        centroids = rng.choice(points, 1)
        while len(centroids) < 5:
            min_sq_distances = (
                ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
            )
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, p=min_sq_distances / min_sq_distances.sum()),
                ]
            )
        for _ in range(15):
            sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = sq_distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == k].mean(axis=0) for k in set(labels)]
            )
        best_inertia = min(best_inertia, sq_distances.min(axis=1).sum())
    return best_inertia


def _assert_near_optimal_clusters(result):
    points = result[list(BETAS)]
    centroids = points.groupby(result.cluster).transform("mean")
    assert set(result.cluster) == set(range(5))
    np.testing.assert_allclose(
        result.distance, np.linalg.norm(points - centroids, axis=1), atol=1e-9
    )
    assert (result.distance**2).sum() <= 1.05 * _best_k_means_inertia(points.to_numpy())


def test_style_clusters_on_sample_data(spark, sample_dir):
    _assert_near_optimal_clusters(
        QUERIES["style_clusters"](spark, sample_dir).toPandas()
    )


def test_style_clustering_handles_heavy_tails_and_duplicates(frame):
    points = np.random.default_rng(4).standard_t(1.5, (400, 3))
    rows = [
        (str(i), *point)
        for i, point in enumerate(np.vstack([points, points[[0] * 200]]).tolist())
    ]
    _assert_near_optimal_clusters(
        styles.style_clusters(frame(POINTS_SCHEMA, rows)).toPandas()
    )


def test_style_clustering_isolates_outliers_and_keeps_all_tickers(frame):
    points = np.random.default_rng(6).normal([1, 0, 0], 0.3, (3_000, 3)).tolist()
    outliers = [
        [600, -900, 500],
        [1_200, -1_800, 1_000],
        [1e200, 0, 0],
        [float("nan"), 0, 0],
    ]
    rows = [(f"{i:04}", *point) for i, point in enumerate([*points, *outliers])]
    result = (
        styles.style_clusters(frame(POINTS_SCHEMA, rows))
        .toPandas()
        .sort_values("ticker")
    )
    assert len(result) == len(rows) and result.cluster.nunique() == 5
    assert result.distance.tolist()[-4:] == pytest.approx(
        [0, 0, 0, np.nan], nan_ok=True
    )
    assert (result.distance**2).sum() < 0.8 * 3_000 * 3 * 0.3**2


def test_unit_vectors_keep_ticker_when_squared_return_overflows(frame):
    monthly_returns = frame(
        RETURNS_SCHEMA, _make_return_rows(np.eye(60)[:2] * [[1], [1e200]])
    )
    first, second = sorted(
        returns.build_unit_vectors(monthly_returns, PERIODS).collect()
    )
    assert second.vector == pytest.approx(np.roll(first.vector, 1))


@pytest.mark.parametrize(
    ("values", "n_clusters"),
    [
        ([0.1] * 7, 1),
        ([0.1, 0.1, 0.1, 0.7, 3.0], 3),
        ([0, 1e-7, 2e-7, 3e-7, 9, 9, 9, 9], 5),
    ],
)
def test_cluster_count_is_capped_by_distinct_points(frame, values, n_clusters):
    points = frame(
        POINTS_SCHEMA, [(str(i), value, 0.3, -value) for i, value in enumerate(values)]
    )
    result = styles.style_clusters(points).toPandas()
    assert set(result.cluster) == set(range(n_clusters))
    np.testing.assert_allclose(result.distance, 0, atol=1e-12)


def test_sector_predictions_are_accurate_out_of_sample(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(sectors, "SECTORS_PER_BLOCK", 4)
    result = QUERIES["predict_missing_sectors"](spark, sample_dir).toPandas()
    month_counts = (
        run_sql("one_month_returns", sample_dir).to_pandas().ticker.value_counts()
    )
    assert sorted(result.ticker) == sorted(month_counts[month_counts >= 24].index)
    labeled = result.dropna(subset="known_sector")
    assert result.predicted_sector.isin(labeled.known_sector).all()
    assert (labeled.predicted_sector == labeled.known_sector).mean() > 0.8


def test_sector_prediction_has_no_label_leakage(frame):
    # The returns are pure noise, so a leaked label would determine the prediction.
    rows = _make_return_rows(np.random.default_rng(5).normal(0, 0.05, (12, 30)))
    monthly_returns = frame(
        RETURNS_SCHEMA, rows + [("APART", period, 0.01) for period in PERIODS[30:]]
    )
    other_labels = [(f"T{index:04}", "AB"[index % 2]) for index in range(2, 12)]

    def predict_sector(ticker, label):
        labels_df = frame(
            "ticker string, known_sector string", [*other_labels, (ticker, label)]
        )
        return (
            sectors.predict_sectors(monthly_returns, labels_df)
            .where(f"ticker = '{ticker}'")
            .first()[2]
        )

    assert {predict_sector("T0000", label) for label in ("A", "B", "OWN")} in (
        {"A"},
        {"B"},
    )
    assert predict_sector("APART", "B") == "A"


def test_known_sector_is_most_common_label_across_portfolios(frame):
    labels = [
        (1, " a", "tech"),
        (1, "A", "TECH"),
        (1, "A", "Tech"),
        (2, "A", "oil\t"),
        (3, "a", "Oil"),
    ]
    labels += [
        (1, "B", "Z"),
        (2, "B", "Y"),
        (3, "B", " "),
        (4, "B", ""),
        (1, "C", None),
        (1, "", "X"),
    ]
    result = sectors.known_sectors(
        frame("portfolio_id bigint, ticker string, sector string", labels)
    )
    assert dict(result.collect()) == {"A": "OIL", "B": "Y"}
