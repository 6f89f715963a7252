"""Helpers for mitigating data skew in shuffles, where one key may account for a large share of the rows."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_skewed(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``skewed_df`` to a ``lookup_df`` with few rows per key, allowing hot keys to be split across tasks.

    Adaptive query execution (AQE) splits a skewed partition only if both sides of the join read directly from a
    shuffle. A table just aggregated by the join keys needs no shuffle, which silently disables the optimization.
    Passing it through a generator hides its partitioning from the planner and forces the shuffle.
    """
    return skewed_df.join(
        lookup_df.select(F.inline(F.array(F.struct("*")))), list(join_keys), how
    )


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop exact duplicates within each Arrow batch, without a shuffle or any state.

    Streaming ``dropDuplicates`` does no partial aggregation before the shuffle, so all duplicates of a row go to
    one task. Running this first reduces them to one per batch of a few thousand rows.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)
