"""Registry of queries by name, used by the CLI."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from skillmarket.queries import (
    demand,
    duplicates,
    gaps,
    history,
    ingest,
    learning,
    quality,
    skills,
    streams,
    warehouse,
)

Catalog = dict[str, Callable[..., DataFrame]]


def build_catalog(*modules: ModuleType) -> Catalog:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES = build_catalog(
    ingest,
    skills,
    warehouse,
    demand,
    gaps,
    quality,
    history,
    duplicates,
    streams,
    learning,
)
