"""Look up predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from curbcast.queries import (
    backtests,
    demand,
    features,
    layers,
    lifecycle,
    loading,
    results,
    streams,
    studies,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: member
        for module in (
            loading,
            layers,
            features,
            backtests,
            lifecycle,
            studies,
            results,
            demand,
            streams,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
