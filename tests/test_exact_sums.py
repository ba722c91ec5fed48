"""Test that totals and lot sizes are exact regardless of input order or magnitude."""

from __future__ import annotations

import math
import random
import sys
from datetime import date
from fractions import Fraction
from itertools import permutations

from folioforge import schemas
from folioforge.functions.exact_sum import ExactSum
from folioforge.operators import lots, mixes, valuation
from tests.tables import make_bar, utc

NUMBERS_SCHEMA = "case bigint, x double"
LARGEST = sys.float_info.max
DAY = date(2025, 6, 30)


def test_exact_sum_matches_correctly_rounded_rational_sum(frame):
    rng = random.Random(1)
    cases = [[1.0, 2**-53, tiebreaker] for tiebreaker in (0.0, 5e-324, -5e-324)]
    cases += [
        [LARGEST, LARGEST, -LARGEST],
        [1e308, 5e-324, -1e308],
        [-0.1] * 10,
        [0.0, -0.0, 0.0],
    ]
    for exponent_bound in (3, 40, 1000) * 40:
        exponents = rng.choices(range(-exponent_bound, exponent_bound), k=20)
        values = [math.ldexp(rng.uniform(-1, 1), exponent) for exponent in exponents]
        cases.append(
            values + [-x for x in sorted(values, key=abs)[rng.randrange(20) :]]
        )
    expected = [float(sum(map(Fraction, case))) for case in cases]
    cases += [
        [None],
        [LARGEST] * 3,
        [-math.inf, LARGEST, LARGEST],
        [None, 1.0, 2.0, 4.0],
    ]
    expected += [0, math.inf, -math.inf, 7]

    df = frame(
        NUMBERS_SCHEMA, [(n, x) for n, case in enumerate(cases) for x in case]
    ).repartition(3)
    exact_sum = ExactSum.for_column(df, "x")
    assert dict(df.groupBy("case").agg(exact_sum.total("x")).collect()) == dict(
        enumerate(expected)
    )


def test_exact_sum_uses_few_exponents_for_typical_amounts(frame):
    df = frame(
        NUMBERS_SCHEMA, [(0, x) for x in (0.01, -1e9, 0.0, math.nan, math.inf, None)]
    )
    exact_sum = ExactSum.for_column(df, "x")
    assert len(exact_sum.exponents) <= 5
    assert math.isnan(df.agg(exact_sum.total("x")).first()[0])


def test_catastrophic_cancellation_does_not_affect_validation(frame):
    orderings = list(enumerate(permutations([1e16, 1.0, -1e16])))
    position_rows = [
        (id_, row_no, "A", x)
        for id_, values in orderings
        for row_no, x in enumerate(values)
    ]
    positions = frame(
        "portfolio_id bigint, row_no bigint, ticker string, shares double",
        position_rows,
    )
    bars = frame(schemas.PRICE_BARS, [make_bar("A", DAY, 1)])
    priced_positions = valuation.price_positions(positions, bars, DAY)
    assert (
        valuation.compute_portfolio_totals(priced_positions)[
            "total_value", "rule"
        ].collect()
        == [(1, None)] * 6
    )

    weights = [(id_, t, x) for id_, values in orderings for t, x in zip("AAB", values)]
    weights = frame(
        schemas.PORTFOLIO_WEIGHTS, [*weights, *((9, "A", x) for x in orderings[0][1])]
    )
    assert (
        mixes.check_weight_sums(weights)["weight_sum", "passed"].collect()
        == [(1, True)] * 7
    )
    assert mixes.get_valid_allocations(weights).filter(
        "portfolio_id = 9"
    ).collect() == [(9, "A", 1, 1)]


def test_original_and_restated_values_are_exact(frame):
    orderings = enumerate(permutations([1e16, 1.0, -1e16]))
    position_rows = [
        (id_, DAY, row_no, "A", x)
        for id_, values in orderings
        for row_no, x in enumerate(values)
    ]
    schema = "portfolio_id bigint, snapshot_date date, row_no bigint, ticker string, shares double"
    bars = [
        make_bar("A", DAY, 1.0, utc(DAY)),
        make_bar("A", DAY, 2.0, utc(date(2025, 7, 9))),
    ]
    restatements = valuation.find_restatements(
        frame(schema, position_rows), frame(schemas.PRICE_BARS, bars)
    )
    assert restatements["known_value", "final_value"].collect() == [(1, 2)] * 6


def test_outlier_quantity_does_not_corrupt_later_lots(frame):
    days = [date(2025, 6, day) for day in (2, 3, 4)]
    histories = [[outlier, 0.0, 12.345678] for outlier in (9e8, 1e12, 1e18, 1e300)]
    histories.append([12.345678, 1e12, 1e12 - 2])
    position_rows = [
        (n, day, "A", x)
        for n, history in enumerate(histories)
        for day, x in zip(days, history)
    ]
    archive = frame(
        "portfolio_id bigint, snapshot_date date, ticker string, shares double",
        position_rows,
    )
    gains = lots.lot_gains(archive, frame(schemas.PRICE_BARS, []), DAY).filter(
        "shares < 100"
    )
    assert sorted(
        gains.select("portfolio_id", "bought_on", "end_date", "shares").collect()
    ) == [
        *((n, days[2], DAY, 12.345678) for n in range(4)),
        (4, days[0], days[2], 2),
        (4, days[0], DAY, 10.345678),
    ]
