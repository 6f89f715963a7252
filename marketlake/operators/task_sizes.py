"""Repartitioning helpers that keep each partition small enough to sort in memory.

Spark sizes partitions by compressed bytes. Market records compress so well that a partition expands to many times that
size, and its sort then spills every row. These helpers derive the partition count from the uncompressed size instead.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import named
from marketlake.session import ship_package

# Target size per task: in bytes for wide rows, or as a row count for narrow rows.
TASK_BYTES = 64_000_000
TASK_ROWS = 250_000

_FIELD_BYTES = 12
_BUFFER_BYTES = 16_000_000
# Expected number of times a key with TASK_ROWS rows appears in the skew detection sample.
_SAMPLED_ROWS = 100


def repartition_by_key(rows: DataFrame, keys: Sequence[str], count: int) -> DataFrame:
    """Repartition by ``keys`` for a join or aggregation over ``count`` total rows, unless they fit in one task."""
    return (
        rows.repartition(math.ceil(count / TASK_ROWS), *keys)
        if count > TASK_ROWS
        else rows
    )


def for_small_groups(rows: DataFrame, keys: Sequence[str], count: int) -> DataFrame:
    """Repartition ``count`` rows for a high-cardinality aggregation, where partial aggregation does not help.

    If sampling finds a hot key that would fill a task, skip the repartition so Spark aggregates before the shuffle.
    """
    if count <= TASK_ROWS:
        return rows
    fraction = min(1.0, _SAMPLED_ROWS / TASK_ROWS)
    hot_keys = (
        rows.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .count()
        .filter(F.col("count") > fraction * TASK_ROWS)
    )
    return repartition_by_key(rows, keys, count) if hot_keys.isEmpty() else rows


def for_large_groups(rows: DataFrame, keys: Sequence[str], count: int) -> DataFrame:
    """Repartition ``count`` rows for a low-cardinality aggregation, salting ``keys`` with the input partition ID."""
    if count <= TASK_ROWS:
        return rows
    num_tasks = max(
        math.ceil(count / TASK_ROWS), rows.sparkSession.sparkContext.defaultParallelism
    )
    salted_hash = F.xxhash64(F.spark_partition_id(), *keys)
    return _shuffle_to_tasks(
        _with_positional_names(rows, spot=salted_hash),
        F.pmod("spot", F.lit(num_tasks)),
        num_tasks,
        rows.columns,
    )


def repartition_for_write(
    rows: DataFrame,
    partition_columns: Sequence[str],
    keys: Sequence[str],
    within: DataFrame | None = None,
) -> DataFrame:
    """Repartition to about ``TASK_BYTES`` per task for a write partitioned by the date/time ``partition_columns``.

    Small output partitions share a task, and large ones are split by ``keys``. Estimating sizes takes an extra scan
    of ``rows``, or of ``within`` if given: a superset of the rows that is cheaper to read.
    """
    spark = rows.sparkSession
    partition_hash = F.xxhash64(*partition_columns)
    row_text = F.concat_ws(
        "", *(named(name) for name, dtype in rows.dtypes if dtype == "string")
    )
    estimated_bytes = F.sum(F.octet_length(row_text) + _FIELD_BYTES * len(rows.columns))
    sizes = dict(
        sorted(
            (rows if within is None else within)
            .groupBy(partition_hash)
            .agg(estimated_bytes)
            .collect()
        )
    )
    *start_offsets, total_bytes = accumulate(sizes.values(), initial=0)
    if total_bytes <= TASK_BYTES:
        return rows.hint("rebalance", *partition_columns)

    # Map the output partitions to consecutive byte ranges, then split the total range evenly across tasks.
    num_tasks = max(
        math.ceil(total_bytes / TASK_BYTES), spark.sparkContext.defaultParallelism
    )
    byte_ranges = spark.createDataFrame(
        pa.table(
            {
                "folder": list(sizes),
                "start": start_offsets,
                "size": list(sizes.values()),
            }
        )
    )
    salted_hash = F.xxhash64(F.spark_partition_id(), *map(named, keys))
    with_ranges = _with_positional_names(
        rows, folder=partition_hash, spot=salted_hash
    ).join(F.broadcast(byte_ranges), "folder", "left")
    offset = F.coalesce(F.col("start") + F.pmod("spot", "size"), F.lit(0))
    return _shuffle_to_tasks(
        with_ranges,
        F.floor(offset / math.ceil(total_bytes / num_tasks)),
        num_tasks,
        rows.columns,
    )


def _with_positional_names(rows: DataFrame, **extra_columns: Column) -> DataFrame:
    """Rename columns by position, since API field names can be arbitrary, and append ``extra_columns``."""
    positional_columns = (
        named(name).alias(f"_{index}") for index, name in enumerate(rows.columns)
    )
    return rows.select(
        *positional_columns,
        *(column.alias(name) for name, column in extra_columns.items()),
    )


def _shuffle_to_tasks(
    positional_df: DataFrame, task: Column, num_tasks: int, column_names: Sequence[str]
) -> DataFrame:
    """Shuffle each row to partition ID ``task``, using compressed Arrow batches to reduce shuffle size."""
    ship_package(positional_df.sparkSession)
    rows = positional_df.select(
        *(f"_{index}" for index in range(len(column_names))),
        task.cast("int").alias("task"),
    )
    serialized = rows.mapInArrow(
        _serialize_batches, "task int, parcel binary"
    ).repartitionById(num_tasks, "task")
    return serialized.mapInArrow(_deserialize_batches, rows.drop("task").schema).toDF(
        *column_names
    )


def _serialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _BUFFER_BYTES:
            yield from _compress_by_task(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield from _compress_by_task(buffer)


def _compress_by_task(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = pa.Table.from_batches(batches).sort_by("task")
    rows = table.drop_columns("task")
    for task, start, count in zip(
        *np.unique(table["task"].to_numpy(), return_index=True, return_counts=True)
    ):
        sink = pa.BufferOutputStream()
        with pa.CompressedOutputStream(sink, "zstd") as stream, pa.ipc.new_stream(
            stream, rows.schema
        ) as writer:
            writer.write_table(rows.slice(start, count))
        yield pa.record_batch(
            {
                "task": pa.array([task], pa.int32()),
                "parcel": [sink.getvalue().to_pybytes()],
            }
        )


def _deserialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for payload in batch["parcel"]:
            yield from pa.ipc.open_stream(pa.input_stream(payload.as_buffer(), "zstd"))
