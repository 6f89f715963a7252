"""DataFrame helpers that handle arbitrary column names, duplicate rows and skewed keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake import session
from marketlake.functions.columns import named
from marketlake.operators.skew import join_skewed

_COPIES_PER_TASK = 10_000
# The Bloom filter uses one 64-bit cell for every few keys, capped so that it can always be broadcast.
_KEYS_PER_CELL, _MAX_CELLS = 4, 1 << 20


def wrap_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add the working ``columns``."""
    row_struct = F.struct(*map(named, rows.columns)).alias("row")
    return rows.select(
        row_struct, *(column.alias(name) for name, column in columns.items())
    )


def unwrap_with_results(rows: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_cols``, which replace input columns of the same name."""
    passthrough_cols = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return rows.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols), *result_cols
    )


def with_duplicate_index(rows: DataFrame) -> DataFrame:
    """Add ``copy``, a zero-based index among identical rows, so that duplicates hash differently.

    Duplicates are counted before the shuffle and expanded after it. Very frequent rows are expanded across many tasks.
    """
    row_counts = wrap_rows(rows).groupBy("row").count()
    count = F.col("count")
    chunk_start = F.col("first")
    chunks = row_counts.withColumn(
        "first", F.explode(F.sequence(F.lit(0), count - 1, F.lit(_COPIES_PER_TASK)))
    )
    partitioned = chunks.filter(chunk_start == 0).union(
        chunks.filter(chunk_start > 0).repartition("row", "first")
    )
    expanded = partitioned.withColumn(
        "copy",
        F.explode(
            F.sequence(chunk_start, F.least(chunk_start + _COPIES_PER_TASK, count) - 1)
        ),
    )
    return unwrap_with_results(expanded, "copy")


def skew_safe_semi_join(rows: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the ``rows`` whose ``key`` occurs in ``right``. Hot keys on either side do not overload a single task."""
    return join_skewed(rows, right.select(key).distinct(), [key], "left_semi")


def lookup_join(
    rows: DataFrame, table: DataFrame, key: str, keep_unmatched: bool = False
) -> DataFrame:
    """Join wide ``rows`` to a narrow, materialized ``table`` that matches only some of them, with minimal shuffling.

    A small table is broadcast. For a larger one, a bounded-size Bloom filter is broadcast instead, and only rows that
    pass it are shuffled. The result is exact either way: a saturated filter only causes more rows to be shuffled.
    """
    how = "left" if keep_unmatched else "inner"
    num_entries = table.count()
    if num_entries <= session.BROADCAST_ROWS:
        return rows.join(F.broadcast(table), key, how)

    key_hash = F.xxhash64(key)
    cell_index = F.pmod(
        F.shiftright(key_hash, 18),
        F.lit(min(num_entries // _KEYS_PER_CELL + 1, _MAX_CELLS)),
    )
    bit_mask = F.lit(0).cast("long")
    for shift in (0, 6, 12):
        bit_position = F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        bit_mask = bit_mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_position)
        )
    bloom_filter = F.broadcast(
        session.materialize_as_parquet(
            table.groupBy(cell_index.alias("_cell")).agg(
                F.bit_or(bit_mask).alias("_bits")
            )
        )
    )
    might_contain = (cell_index == F.col("_cell")) & (
        bit_mask.bitwiseAND(F.bitwise_not("_bits")) == 0
    )
    joined = rows.join(bloom_filter, might_contain, "left_semi").join(table, key, how)
    if not keep_unmatched:
        return joined
    return joined.unionByName(
        rows.join(bloom_filter, might_contain, "left_anti"), allowMissingColumns=True
    )
