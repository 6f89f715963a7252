"""Helpers for quoting column names, looking up constants and evaluating an expensive expression only once."""

import json
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the top-level column ``name``, even if the name contains dots or backticks."""
    return F.col(quoted(name))


def lookup(mapping: Mapping[str, str], key: Column) -> Column:
    """Look up ``key`` in a small constant ``mapping``, returning null if it is missing."""
    return F.try_element_at(
        F.from_json(F.lit(json.dumps(mapping)), "map<string,string>"), key
    )


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it repeatedly."""
    return F.transform(F.array(value), func)[0]


def once(value: Column) -> Column:
    """Wrap ``value`` in a pushdown barrier so that downstream filters do not recompute it.

    Catalyst pushes a filter below a projection by inlining the projected expression at every reference in
    the filter. It cannot do so through a generator, so this wraps ``value`` in one. Use it at the top level of a
    ``select`` or ``withColumn``.
    """
    return F.explode(F.array(value))
