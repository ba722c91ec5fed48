"""Macroeconomic series whose observations are published with a lag and later revised."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioforge.functions.dates import month_range_sql
from folioforge.functions.text import parse_number
from folioforge.operators.columns import with_columns_evaluated_once
from folioforge.operators.factors import FACTORS

_MIN_DEVIATION = 1e-9


def get_latest_observations(releases: DataFrame, as_of: date) -> DataFrame:
    """Return each observation's latest release through ``as_of``; non-numeric values are null."""
    return (
        releases.filter(f"released_on <= DATE '{as_of}'")
        .withColumn("value", parse_number("obs_value"))
        .groupBy("series_code", "obs_date")
        .agg(
            F.expr("max_by(value, released_on) AS value"),
            F.expr("max(released_on) AS released_on"),
            F.expr("count(DISTINCT released_on) AS n_releases"),
        )
    )


def get_point_in_time_observations(
    releases: DataFrame, factors: DataFrame
) -> DataFrame:
    """Return each series' latest observation known at the end of each month in ``factors``.

    Releases are first reduced to the latest observation per release month. The latest to date is
    then forward-filled until the next release month, avoiding a cross join of series and months.
    """
    series_window = "OVER (PARTITION BY series_code ORDER BY known_from)"
    last_period = factors.selectExpr("max(period)").scalar()
    return (
        with_columns_evaluated_once(releases, {"value": parse_number("obs_value")})
        .filter("value IS NOT NULL")
        .groupBy("series_code", F.expr("trunc(released_on, 'month') AS known_from"))
        .agg(F.expr("max(struct(obs_date, released_on, value)) AS figure"))
        .select(
            "series_code",
            "known_from",
            F.expr(f"max(figure) {series_window} AS figure"),
            F.expr(f"add_months(lead(known_from) {series_window}, -1) AS known_until"),
        )
        .withColumn("known_until", F.least("known_until", last_period))
        .filter("known_from <= known_until")
        .selectExpr(
            "*", f"explode({month_range_sql('known_from', 'known_until')}) AS period"
        )
        .join(F.broadcast(factors), "period", "left_semi")
        .select("series_code", "period", "figure.*")
    )


def compute_factor_correlations(
    observations: DataFrame, factors: DataFrame, min_months: int = 24
) -> DataFrame:
    """Compute the correlation of each series' month-on-month change with each factor."""
    series_window = "OVER (PARTITION BY series_code ORDER BY period)"
    changes = (
        observations.filter("value IS NOT NULL")
        .groupBy("series_code", F.expr("trunc(obs_date, 'month') AS period"))
        .agg(F.expr("max_by(value, obs_date) AS level"))
        .selectExpr(
            "*",
            f"level - lag(level) {series_window} AS change",
            f"lag(period) {series_window} AS previous",
        )
        .filter("add_months(previous, 1) = period")
    )
    correlations = (
        F.expr(f"""CASE WHEN least(stddev(change), stddev({factor})) >= {_MIN_DEVIATION}
            THEN try_divide(covar_samp(change, {factor}), stddev(change) * stddev({factor}))
            END AS corr_{factor.removesuffix("_rf")}""") for factor in FACTORS
    )
    return (
        changes.join(F.broadcast(factors), "period")
        .groupBy("series_code")
        .agg(F.count("*").alias("n_months"), *correlations)
        .filter(f"n_months >= {min_months}")
    )
