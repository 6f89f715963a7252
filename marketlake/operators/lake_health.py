"""Data quality reports for the raw lake and its completion markers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import named
from marketlake.operators import records
from marketlake.sources.lake import PARTITION_COLUMNS
from marketlake.sources.markers import final_markers, hourly_manifest


def filter_completed_hours(raw: DataFrame, markers: DataFrame) -> DataFrame:
    """Keep the lake rows whose hourly partition has a completion marker."""
    # Safe to broadcast regardless of the marker count: a year has fewer than 9,000 hours.
    completed_hours = F.broadcast(markers.select(*PARTITION_COLUMNS).distinct())
    return raw.join(completed_hours, list(PARTITION_COLUMNS), "left_semi")


def get_partition_readiness(raw: DataFrame, markers: DataFrame) -> DataFrame:
    """Return the load readiness, row count and effective marker for each hour in the lake or its markers."""
    row_counts = raw.groupBy(*PARTITION_COLUMNS).count()
    return row_counts.join(
        hourly_manifest(markers), list(PARTITION_COLUMNS), "full"
    ).select(
        records.snapshot_hour(),
        F.col("extracted_at").isNotNull().alias("ready"),
        F.coalesce("count", F.lit(0)).alias("raw_rows"),
        "marked_at",
        F.col("row_count").alias("marker_rows"),
    )


def reconcile_markers(raw: DataFrame, markers: DataFrame) -> DataFrame:
    """Reconcile each run's marker row count with its row count in the lake.

    ``status`` is ``unmarked`` (no marker), ``short`` (missing rows), ``excess`` (extra rows),
    ``replayed`` (duplicate rows) or ``ok``.
    """
    actual_counts = raw.groupBy(F.col("_extracted_at").alias("extracted_at")).agg(
        F.count("*").alias("lake_rows"), F.count_distinct("_seq").alias("distinct_rows")
    )
    expected_counts = final_markers(markers).select(
        "extracted_at", F.col("row_count").alias("marker_rows")
    )
    marker_rows = F.col("marker_rows")
    distinct_rows = F.col("distinct_rows")
    status = (
        F.when(marker_rows.isNull(), "unmarked")
        .when(distinct_rows < marker_rows, "short")
        .when(distinct_rows > marker_rows, "excess")
        .when(F.col("lake_rows") > distinct_rows, "replayed")
        .otherwise("ok")
    )
    runs = expected_counts.join(actual_counts, "extracted_at", "full").fillna(
        0, ["lake_rows", "distinct_rows"]
    )
    return runs.withColumn("status", status)


def summarize_load(raw: DataFrame) -> DataFrame:
    """Count the rows that a load reads, drops, replaces or leaves with missing values, per hourly partition."""
    flagged = records.with_market_fields(raw).select(
        records.snapshot_hour(),
        records.market_key().alias("market_id"),
        records.measure("volume").isNull().alias("no_volume"),
        (records.outcome_count() == 0).alias("no_outcome"),
    )
    has_key = F.col("market_id").isNotNull()
    return flagged.groupBy("snapshot_ts").agg(
        F.count("*").alias("raw_rows"),
        F.count_if(~has_key).alias("keyless_rows"),
        F.count_distinct("market_id").alias("markets"),
        (F.count("market_id") - F.count_distinct("market_id")).alias("replaced_rows"),
        F.count_if(has_key & F.col("no_volume")).alias("no_volume_rows"),
        F.count_if(has_key & F.col("no_outcome")).alias("no_outcome_rows"),
    )


def profile_column_completeness(df: DataFrame) -> DataFrame:
    """Return the position, type and non-null count of each column, computed in a single scan."""
    profiles = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(pos).alias("pos"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.count(named(field.name)).alias("filled_rows"),
        )
        for pos, field in enumerate(df.schema, start=1)
    ]
    totals = df.agg(
        F.array(*profiles).alias("profiles"), F.count("*").alias("total_rows")
    )
    return totals.select(F.inline("profiles"), "total_rows")
