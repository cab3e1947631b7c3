"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillwatch.queries import (
    failures,
    feed,
    inputs,
    models,
    quality,
    runs,
    sales,
    spikes,
    streams,
)

MODULES = (runs, inputs, quality, sales, failures, spikes, feed, streams, models)


class Query(NamedTuple):
    """A query function and its DuckDB reference SQL, if any."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None

    @property
    def summary(self) -> str:
        """The first line of the query function's docstring."""
        return inspect.getdoc(self.run).splitlines()[0]


CATALOG = {
    name: Query(function, getattr(module, f"{name.upper()}_SQL", None))
    for module in MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
