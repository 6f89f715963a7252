"""Registry of predefined queries for the command line."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from marketlake.plans import (
    audits,
    cleaning,
    estimates,
    ingestion,
    loading,
    news,
    questions,
    rankings,
    series,
    streams,
    teams,
)

MODULES = (
    ingestion,
    cleaning,
    loading,
    audits,
    rankings,
    series,
    news,
    questions,
    teams,
    estimates,
    streams,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the query modules' public functions that take ``spark`` and ``data_dir`` first, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
