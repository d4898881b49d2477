"""Registry of built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillwatch.plans import (
    cleaning,
    features,
    loading,
    model,
    reports,
    rings,
    signals,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in (cleaning, features, loading, model, signals, reports, rings, streams)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def requires_warehouse(name: str) -> bool:
    """Return whether the named query accepts a `warehouse` directory."""
    return "warehouse" in inspect.signature(QUERIES[name]).parameters
