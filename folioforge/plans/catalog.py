"""Registry of predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from folioforge.plans.discovery import queries as discovery
from folioforge.plans.holdings import queries as holdings
from folioforge.plans.market_data import queries as market_data
from folioforge.plans.models import queries as models
from folioforge.plans.performance import queries as performance
from folioforge.plans.positions import queries as positions
from folioforge.plans.prices import queries as prices
from folioforge.plans.stages import queries as stages
from folioforge.plans.streams import queries as streams

_QUERY_MODULES = (
    positions,
    prices,
    market_data,
    holdings,
    performance,
    models,
    discovery,
    streams,
    stages,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def run(name: str, spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    """Run the named query, passing ``as_of`` if the query accepts it."""
    query = QUERIES[name]
    kwargs = {"as_of": as_of} if "as_of" in inspect.signature(query).parameters else {}
    return query(spark, data_dir, **kwargs)
