"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from matchform.queries import (
    baselines,
    comparisons,
    features,
    feeds,
    files,
    models,
    players,
    quality,
    streams,
)

QUERY_MODULES = (
    files,
    feeds,
    quality,
    features,
    baselines,
    players,
    models,
    comparisons,
    streams,
)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
