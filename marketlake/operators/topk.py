"""Top-k with a ``rank`` column. Each partition is reduced to its local top-k before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order_by: Sequence[Column | str]) -> DataFrame:
    """Return the first ``k`` rows by ``order_by``, ranked from 1. The unpartitioned window runs after the limit."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .select(F.row_number().over(Window.orderBy(*order_by)).alias("rank"), "*")
    )


def top_k_per_group(
    df: DataFrame, group_keys: Sequence[str], k: int, order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first ``k`` rows of each group by ``order_by``, ranked from 1."""
    rank = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)
