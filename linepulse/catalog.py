"""Registry of the named queries that the CLI can list and run."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

_PACKAGES = ("linepulse.streaming", "linepulse.plans", "linepulse.models")
_QUERIES: dict[str, Query] = {}


def query(function: Query) -> Query:
    """Register a function of `(spark, data_dir)` under its own name and return it unwrapped.

    A query that writes tables or models takes their directory as an optional third argument,
    `output`.
    """
    _QUERIES[function.__name__] = function
    return function


def all_queries() -> dict[str, Query]:
    """Import all query modules and return the registered queries, keyed and sorted by name."""
    for package_name in _PACKAGES:
        package = importlib.import_module(package_name)
        for module in pkgutil.walk_packages(package.__path__, f"{package_name}."):
            importlib.import_module(module.name)
    return dict(sorted(_QUERIES.items()))
