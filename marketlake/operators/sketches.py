"""Approximate aggregates based on mergeable sketches, for metrics too expensive to compute exactly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.times import utc_date
from marketlake.operators import records
from marketlake.operators.rankings import filter_valid_measure
from marketlake.sources.lake import PARTITION_COLUMNS


def build_hourly_market_sketches(raw_df: DataFrame, precision: int = 14) -> DataFrame:
    """Count keyed ``records`` and build a HyperLogLog ``sketch`` of market ids for each hourly lake partition.

    At the default precision a sketch takes at most 16 KB and has a standard error of 0.8%.
    """
    grouped = records.filter_keyed_rows(raw_df).groupBy(*PARTITION_COLUMNS)
    return grouped.agg(
        F.count("*").alias("records"),
        F.hll_sketch_agg("market_id", precision).alias("sketch"),
    )


def estimate_distinct_markets(sketches_df: DataFrame, *group_cols: str) -> DataFrame:
    """Merge hourly sketches into an exact ``records`` count and an approximate distinct ``markets`` count per group."""
    return sketches_df.groupBy(*group_cols).agg(
        F.coalesce(F.sum("records"), F.lit(0)).alias("records"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("markets"),
    )


def estimate_daily_quantiles(
    facts: DataFrame,
    measure: str,
    percentiles: tuple[int, ...] = (50, 90, 99),
    accuracy: int = 2_000,
) -> DataFrame:
    """Compute approximate percentiles of ``measure`` per UTC date.

    Each estimate is an observed value with a relative rank error of at most 1 / ``accuracy``.
    """
    estimates = F.percentile_approx(
        F.col(measure).cast("double"),
        [percentile / 100 for percentile in percentiles],
        accuracy,
    )
    return (
        filter_valid_measure(facts, measure)
        .groupBy(utc_date("snapshot_ts").alias("snapshot_date"))
        .agg(
            F.count("*").alias("observations"),
            *(
                estimates[index].alias(f"p{percentile}")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )
