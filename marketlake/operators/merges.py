"""Deduplication and upserts by key, implemented as plain DataFrame operations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def last_non_null(value: Column | str, order_by: Column) -> Column:
    """Aggregate to the non-null ``value`` with the greatest ``order_by``."""
    return F.max_by(value, F.when(F.isnotnull(value), order_by))


def deduplicate_latest(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    never_erased: Sequence[str] = (),
) -> DataFrame:
    """Keep the latest row per key according to ``order_by``, including its null values.

    Columns in ``never_erased`` take their latest non-null value instead. Uses an aggregation rather than a
    window, so each task shuffles only one row per key, however often the key occurs.
    """
    sort_key = F.struct(*order_by)
    overwrite_columns = [
        name for name in df.columns if name not in (*keys, *never_erased)
    ]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*overwrite_columns), sort_key).alias("_last"),
        *(last_non_null(name, sort_key).alias(name) for name in never_erased),
    )
    return latest.select(
        *(f"_last.{name}" if name in overwrite_columns else name for name in df.columns)
    )


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``target`` with the rows of ``batch`` inserted, replacing any rows with the same key.

    The anti join uses only the batch's keys, not its wide columns.
    """
    return (
        target.join(batch.select(*keys), list(keys), "left_anti")
        .unionByName(batch)
        .select(*target.columns)
    )


def preserve_stored_values(
    batch: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    insert_only: Sequence[str] = (),
    never_erased: Sequence[str] = (),
) -> DataFrame:
    """Return ``batch`` with protected values carried over from the ``target`` row with the same key.

    Columns in ``insert_only`` always keep the stored value, and those in ``never_erased`` keep it when the
    batch value is null.
    """
    stored_row = F.col("_before")
    preserved = {
        name: F.when(stored_row.isNull(), F.col(name)).otherwise(stored_row[name])
        for name in insert_only
    }
    coalesced = {name: F.coalesce(name, stored_row[name]) for name in never_erased}
    stored_values = target.select(
        *keys, F.struct(*insert_only, *never_erased).alias("_before")
    )
    return (
        batch.join(stored_values, list(keys), "left")
        .withColumns(preserved | coalesced)
        .select(*batch.columns)
    )
