"""Registry of the built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from graphgauge.queries import (
    accuracy,
    building,
    clustering,
    correlation,
    degrees,
    loading,
    models,
    paths,
    samples,
    stores,
    streams,
    workflows,
)

_MODULES = (
    loading,
    building,
    stores,
    samples,
    degrees,
    correlation,
    clustering,
    paths,
    accuracy,
    workflows,
    models,
    streams,
)


@dataclass(frozen=True)
class Query:
    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None

    @property
    def purpose(self) -> str:
        return inspect.getdoc(self.run).splitlines()[0]


def all_queries() -> dict[str, Query]:
    """Return every public function of the query modules, with its ``<NAME>_SQL`` if defined."""
    return {
        name: Query(function, getattr(module, f"{name.upper()}_SQL", None))
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
