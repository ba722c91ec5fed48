"""Rebalance portfolio holdings toward their target allocations."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioforge.functions.numbers import total
from folioforge.operators.least_squares import BETAS
from folioforge.operators.skew import LANE_SIZE, repartition_by_size, lookup
from folioforge.operators.valuation import compute_portfolio_totals
from folioforge.session import configured
from folioforge.sources.scratch import materialize, release, replace_materialized

_TRIAL_KEYS = ["portfolio_id", "pace"]
# Avoids a shuffle when DataFrames co-partitioned by portfolio are joined on additional keys.
_COPARTITION_JOIN_CONF = ("spark.sql.requireAllClusterKeysForCoPartition", "false")


@dataclass(frozen=True)
class TradingLimits:
    """Constraints on a single rebalance, expressed as fractions of portfolio value or as betas."""

    max_turnover: float = 0.20
    """Bounds what is sold, and with it what is bought: purchases are paid for by the sales."""

    max_sector_weight: float = 0.35
    """No sector is bought above this, and one that is already above it does not grow."""

    max_beta_shift: float = 0.10
    """Bounds the change in each of the portfolio's three factor exposures."""

    max_idle_cash: float = 0.01
    """Bounds the proceeds that stay unspent once all trades are rounded to whole shares."""

    def unless_set(
        self, portfolios: DataFrame, limit_overrides: DataFrame
    ) -> DataFrame:
        """Add each portfolio's ``limit_overrides``, using these defaults where missing or invalid.

        Overrides above 1 are interpreted as percentages, except for ``max_beta_shift``.
        """

        def limit_sql(name: str, default: float) -> str:
            normalized_sql = (
                name
                if name == "max_beta_shift"
                else f"if({name} > 1, {name} / 100, {name})"
            )
            return f"if({name} >= 0 AND NOT isnan({name}), {normalized_sql}, {default}d) AS {name}"

        limit_exprs = (
            limit_sql(name, default) for name, default in asdict(self).items()
        )
        joined = portfolios.join(limit_overrides, "portfolio_id", "left")
        return joined.selectExpr(*portfolios.columns, *limit_exprs)


def compute_target_positions(
    priced_holdings: DataFrame, allocations: DataFrame, closes: DataFrame
) -> DataFrame:
    """Compute current and target shares and weights for each held or targeted ticker.

    Covers portfolios that can be valued and have a valid allocation. Rows include the portfolio's
    ``total_value`` and the ticker's ``price`` on the price date. ``target_shares`` is null if that
    price is missing.
    """
    combined = priced_holdings.select(
        "portfolio_id", "ticker", "shares", "value"
    ).unionByName(
        allocations.select("portfolio_id", "ticker", "weight"), allowMissingColumns=True
    )
    positions = combined.groupBy("portfolio_id", "ticker").agg(
        total("shares").alias("current_shares"),
        total("value").alias("value"),
        total("weight").alias("target_weight"),
    )
    eligible_portfolios = (
        compute_portfolio_totals(priced_holdings)
        .filter("rule IS NULL")
        .join(allocations.select("portfolio_id").distinct(), "portfolio_id")
        .select("portfolio_id", "price_date", "total_value")
    )
    quotes = closes.selectExpr("ticker", "trade_date AS price_date", "close AS price")
    eligible_positions = lookup(positions, eligible_portfolios, ["portfolio_id"])
    return lookup(
        eligible_positions, quotes, ["ticker", "price_date"], "left"
    ).selectExpr(
        "portfolio_id",
        "ticker",
        "current_shares",
        "value / total_value AS current_weight",
        "target_weight",
        "try_divide(target_weight * total_value, price) AS target_shares",
        "price",
        "total_value",
    )


def compute_constrained_trades(
    targets: DataFrame,
    sectors: DataFrame,
    betas: DataFrame,
    limit_overrides: DataFrame,
    default_limits: TradingLimits = TradingLimits(),
    *,
    paces_per_pass: int = 16,
    pace_tolerance: float = 1e-3,
) -> DataFrame:
    """Compute whole-share trades toward the ``compute_target_positions`` targets, within limits.

    Every overweight position sells the same fraction of its excess, called the ``pace``. Proceeds
    are allocated to underweight positions up to their sector limits, and no position overshoots
    its target. Each portfolio uses the highest pace found whose rounded trades meet all its limits.
    The search evaluates ``paces_per_pass`` candidates at once and converges to ``pace_tolerance``;
    if one share costs more than the idle cash limit, an isolated higher pace can be missed.
    Tickers without a positive price are never traded, those without a sector have no sector limit,
    and missing betas are treated as zero.

    ``limited_by`` names the binding constraint: 'turnover', 'beta_shift', 'sector_weight' (no
    capacity to reinvest) or 'idle_cash' (too little can be bought in whole shares). If none binds,
    it is 'target', or 'whole_shares' when no position is overweight by a whole share.
    """
    targets_with_sectors = lookup(targets, sectors, ["ticker"], "left")
    positions = materialize(
        lookup(
            targets_with_sectors, betas.select("ticker", *BETAS), ["ticker"], "left"
        ).selectExpr(
            "*",
            "coalesce(known_sector, '') AS sector",
            "if(price > 0, target_weight - current_weight, 0) AS gap",
        )
    )
    portfolio_stats = positions.groupBy("portfolio_id").agg(
        F.expr("count(*) AS n_positions"),
        F.expr("sum(greatest(-gap, 0)) AS excess"),
        F.expr(f"max({_whole_shares_sql('-gap')}) > 0 AS can_sell"),
    )
    limits = default_limits.unless_set(portfolio_stats, limit_overrides)
    sell_fractions = _search_sell_fractions(
        positions, limits, paces_per_pass, pace_tolerance
    )
    sales = _with_sales(lookup(positions, sell_fractions, ["portfolio_id"]), "low")
    return _with_purchases(
        sales, materialize(_compute_purchase_budgets(sales))
    ).selectExpr(
        "portfolio_id",
        "ticker",
        "known_sector AS sector",
        "price",
        "current_shares",
        "trade_shares",
        "current_shares + trade_shares AS new_shares",
        "coalesce(trade_shares * price, 0) AS trade_value",
        "current_weight",
        "current_weight + shift AS new_weight",
        "target_weight",
        "pace",
        "limited_by",
    )


def _search_sell_fractions(
    positions: DataFrame, portfolios: DataFrame, n_candidates: int, tolerance: float
) -> DataFrame:
    """Narrow each portfolio's sell fraction bracket: ``low`` is feasible, ``high`` an upper bound.

    A small portfolio evaluates all candidates in one task, so the exploded position-candidate rows
    are not shuffled. Only portfolios with over ``LANE_SIZE`` positions are split across tasks.
    """
    brackets = materialize(
        portfolios.selectExpr(
            "*",
            "0d AS low",
            "if(can_sell, least(1, max_turnover / excess), 0) AS high",
            """CASE WHEN NOT can_sell THEN 'whole_shares' WHEN excess > max_turnover THEN 'turnover'
               ELSE 'target' END AS limited_by""",
        )
    )
    steps_sql = f"sequence(0, {n_candidates - 1})"
    candidates_sql = f"explode(transform({steps_sql}, i -> high - (high - low) * i / {n_candidates}))"
    is_unconverged = "high > low"
    is_large = F.col("n_positions") > LANE_SIZE
    while position_counts := dict(
        brackets.filter(is_unconverged).groupBy(is_large).sum("n_positions").collect()
    ):
        active_brackets, results, intermediates = (
            brackets.filter(is_unconverged),
            [],
            [],
        )
        if n_small_positions := position_counts.get(False):
            batch_positions, small_brackets = (
                repartition_by_size(
                    df, n_small_positions * n_candidates, "portfolio_id"
                )
                for df in (positions, active_brackets.filter(~is_large))
            )
            sales = _with_sales(
                _join_copartitioned(batch_positions, small_brackets, ["portfolio_id"]),
                candidates_sql,
            )
            budgets = _compute_purchase_budgets(sales, _join_copartitioned)
            results.append(
                _evaluate_trials(_with_purchases(sales, budgets, _join_copartitioned))
            )
        if position_counts.get(True):
            batch_positions = materialize(
                lookup(positions, active_brackets.filter(is_large), ["portfolio_id"])
            )
            sales = _with_sales(
                repartition_by_size(
                    batch_positions,
                    position_counts[True] * n_candidates,
                    "portfolio_id",
                    "ticker",
                ),
                candidates_sql,
            )
            budgets = materialize(_compute_purchase_budgets(sales))
            results.append(_evaluate_trials(_with_purchases(sales, budgets)))
            intermediates = [batch_positions, budgets]
        combined_results = reduce(DataFrame.union, results)
        updated_brackets = lookup(
            brackets, combined_results, ["portfolio_id"], "left"
        ).withColumns(
            {
                "low": F.coalesce("allowed", "low"),
                "high": F.coalesce("refused.pace", "allowed", "high"),
                "limited_by": F.coalesce("refused.fault", "limited_by"),
            }
        )
        with configured(positions.sparkSession, *_COPARTITION_JOIN_CONF):
            brackets = replace_materialized(
                brackets, updated_brackets.select(*brackets.columns)
            )
        release(*intermediates)
        is_unconverged = f"high - low > {tolerance}"
    return brackets


def _evaluate_trials(trades: DataFrame) -> DataFrame:
    """Find each portfolio's highest ``allowed`` pace and the lowest ``refused`` trial above it."""
    beta_shift_sql = (
        f"greatest(0, {', '.join(f'abs(sum(shift * {beta}))' for beta in BETAS)})"
    )
    violation = F.expr(f"""CASE WHEN {beta_shift_sql} > max_beta_shift THEN 'beta_shift'
        WHEN -sum(shift) <= max_idle_cash THEN NULL
        WHEN bool_or(lacks_room) THEN 'sector_weight' ELSE 'idle_cash' END AS fault""")
    return (
        trades.groupBy(*_TRIAL_KEYS, "low", "max_beta_shift", "max_idle_cash")
        .agg(violation)
        .groupBy("portfolio_id")
        .agg(
            F.expr("max(if(fault IS NULL, pace, low)) AS allowed"),
            F.expr("collect_list(struct(pace, fault)) AS trials"),
        )
        .selectExpr(
            "*", "array_min(filter(trials, trial -> trial.pace > allowed)) AS refused"
        )
    )


def _join_copartitioned(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Hash join co-partitioned DataFrames with bounded partition sizes, in place of ``lookup``."""
    return rows.join(table.hint("shuffle_hash"), list(keys), how)


def _with_sales(positions: DataFrame, pace_sql: str) -> DataFrame:
    """Add ``pace`` from a scalar or generator SQL expression, and the shares ``sold`` at it."""
    with_pace = positions.selectExpr("*", f"{pace_sql} AS pace")
    return with_pace.selectExpr("*", f"{_whole_shares_sql('-gap * pace')} AS sold")


def _compute_purchase_budgets(
    sales: DataFrame, join_fn: Callable[..., DataFrame] = lookup
) -> DataFrame:
    """Compute the shortfall ``fill`` ratio that cash and sector limits allow, per pace and sector.

    ``lacks_room`` is true if the sector limit prevents some of the proceeds from being reinvested.
    """
    proceeds_sql = "coalesce(sum(sold * price / total_value), 0)"
    capacity_sql = (
        f"greatest(max_sector_weight - sum(current_weight), 0) + {proceeds_sql}"
    )
    sector_totals = sales.groupBy(*_TRIAL_KEYS, "sector", "max_sector_weight").agg(
        F.expr(f"{proceeds_sql} AS raised"),
        F.expr("sum(greatest(gap, 0)) AS wanted"),
        F.expr(
            f"least(sum(greatest(gap, 0)), if(sector = '', NULL, {capacity_sql})) AS allowed"
        ),
    )
    funding = sector_totals.groupBy(*_TRIAL_KEYS).agg(
        F.expr("least(1, try_divide(sum(raised), sum(allowed))) AS funded"),
        F.expr("sum(allowed) < least(sum(raised), sum(wanted)) AS lacks_room"),
    )
    return join_fn(sector_totals, funding, _TRIAL_KEYS).selectExpr(
        *_TRIAL_KEYS,
        "sector",
        "lacks_room",
        "funded * try_divide(allowed, wanted) AS fill",
    )


def _with_purchases(
    sales: DataFrame, budgets: DataFrame, join_fn: Callable[..., DataFrame] = lookup
) -> DataFrame:
    """Add the net ``trade_shares`` and the resulting ``shift`` in weight."""
    return (
        join_fn(sales, budgets, [*_TRIAL_KEYS, "sector"], "left")
        .selectExpr("*", f"{_whole_shares_sql('gap * fill')} - sold AS trade_shares")
        .selectExpr("*", "coalesce(trade_shares * price / total_value, 0) AS shift")
    )


def _whole_shares_sql(weight_sql: str) -> str:
    """Build SQL to round a weight down to whole shares, avoiding ``floor``'s bigint overflow."""
    shares_sql = f"if({weight_sql} > 0, {weight_sql} * total_value / price + 1e-9, 0)"
    return f"({shares_sql} - {shares_sql} % 1)"
