"""Test any-rank regression against NumPy and sector attribution against hand-computed values."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
import pytest

from folioforge.operators import any_rank
from folioforge.plans.catalog import QUERIES
from tests.compare import assert_rows, run_sql
from tests.tables import make_bar, write_dataset


def fit_min_norm_least_squares(design, response):
    coefs, _, rank, _ = np.linalg.lstsq(design, response, rcond=1e-11)
    if rank == len(design):
        return rank, coefs, [None] * len(coefs)
    variance = np.square(response - design @ coefs).sum() / (len(design) - rank)
    pseudoinverse = np.linalg.pinv(design, rcond=1e-11)
    return rank, coefs, np.sqrt(variance * np.diag(pseudoinverse @ pseudoinverse.T))


def test_fits_full_rank_collinear_and_underdetermined_groups_across_partitions(
    frame, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rng = np.random.default_rng(1)
    designs = [
        np.insert(rng.normal(size=(n, 5)), 0, 1, axis=1) for n in (60, 900, 40, 3, 1)
    ]
    designs[1][:, 5] = designs[1][:, 4]
    designs[2][:, 1:3] = [0, 0.5]
    responses = [rng.normal(size=len(design)) for design in designs]
    rows = [
        (n, *row)
        for n, group in enumerate(zip(designs, responses))
        for row in zip(*group)
    ]
    rows += [(8, [1, 2, 3, 4, 5, None], 1.0), (9, [1] * 6, math.inf)] * 20
    df = frame(
        "id bigint, regressors array<double>, response double", rows
    ).repartition(3)
    *fits, bad_design, bad_response = sorted(
        any_rank.fit_groups(df, "id", 1e-13).collect()
    )

    assert [fit.rank for fit in fits] == [6, 5, 4, 3, 1]
    for fit, design, response in zip(fits, designs, responses):
        _, coefs, std_errs = fit_min_norm_least_squares(design, response)
        assert fit.n_obs == len(design)
        assert fit.coefs == pytest.approx(coefs) and fit.std_errs == pytest.approx(
            std_errs
        )
    assert bad_design[1:4] == (20, None, [None] * 6) and bad_response[1:4] == (
        20,
        1,
        [None] * 6,
    )


@pytest.mark.parametrize("data", ["awkward_dir", "sample_dir"])
def test_multi_factor_model_matches_min_norm_fit_for_each_portfolio(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)

    def pivot_query(name, columns, values):
        return (
            run_sql(name, data_dir)
            .to_pandas()
            .pivot(index="period", columns=columns)[values]
        )

    file_factors = pivot_query("load_factors_by_header", "factor", "value")
    sector_factors = pivot_query(
        "sector_factors", "sector", "sector_factor"
    ).add_prefix("sector:")
    terms = file_factors.drop(columns="RF").add_prefix("file:").assign(const=1.0)
    terms = terms.join(sector_factors).fillna(0).sort_index(axis=1)
    expected = []
    for id_, returns in (
        run_sql("portfolio_returns", data_dir).to_pandas().groupby("portfolio_id")
    ):
        excess = (
            returns.set_index("period").portfolio_return - file_factors.RF
        ).dropna()
        if len(excess):
            rank, *estimates = fit_min_norm_least_squares(
                terms.loc[excess.index].to_numpy(), excess.to_numpy()
            )
            expected += [
                (id_, x, len(excess), rank, *fit) for x, *fit in zip(terms, *estimates)
            ]
    actual = sorted(QUERIES["multi_factor_model"](spark, data_dir).collect())
    assert [row[:4] for row in actual] == [row[:4] for row in expected] != []
    estimates = [x for row in actual for x in row[4:]]
    assert estimates == [
        x and pytest.approx(x, 1e-6, 1e-9) for row in expected for x in row[4:]
    ]


def test_attribution_splits_active_return_into_allocation_and_selection(
    spark, tmp_path
):
    may, june = date(2025, 5, 30), date(2025, 6, 30)
    positions = [
        (1, "A", 10, "tech"),
        (2, "B", 10, "TECH"),
        (2, "C", 20, None),
        (2, "A", -5, None),
    ]
    data_dir = write_dataset(
        tmp_path,
        position_snapshots=[
            (p, may, n, t, x, None, s) for n, (p, t, x, s) in enumerate(positions)
        ],
        price_bars=[
            *(
                make_bar("A", may, 10),
                make_bar("A", june, 13),
                make_bar("B", may, 10),
                make_bar("B", june, 11),
            ),
            *(make_bar("C", date(2025, 3, 3), 10), make_bar("C", date(2025, 7, 1), 99)),
        ],
    )
    # Half of the pooled benchmark is in TECH, which returns 20%; the other half returns 0%.
    assert_rows(
        QUERIES["sector_attribution"](spark, data_dir),
        [
            (1, date(2025, 6, 1), "TECH", 1, 0.3, 0.5, 0.2, 0.05, 0.1),
            (1, date(2025, 6, 1), "UNKNOWN", 0, None, 0.5, 0, 0.05, 0),
            (2, date(2025, 6, 1), "TECH", 1 / 3, 0.1, 0.5, 0.2, -1 / 60, -1 / 30),
            (2, date(2025, 6, 1), "UNKNOWN", 2 / 3, 0, 0.5, 0, -1 / 60, 0),
        ],
    )
