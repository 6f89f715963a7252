"""Compaction job: copy the lake, removing duplicate rows caused by replayed appends."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.columns import named
from marketlake.session import staging_dir, written
from marketlake.sources.files import Location
from marketlake.sources.lake import Lake
from marketlake.sources.markers import read_markers
from marketlake.sources.row_picker import ADDRESS, RowPicker


def _deduplicate(df: DataFrame, staging: Location) -> DataFrame:
    """Drop duplicate rows. A row with a unique hash cannot be a duplicate, so only the rest are compared in full."""
    picker = RowPicker(df, staging)
    by_hash = picker.rows.groupBy(F.xxhash64(*map(named, df.columns)))
    address = F.struct(
        *(F.max(F.col(ADDRESS)[field]).alias(field) for field in ("file", "row"))
    )
    unique_hashes_df = by_hash.agg(
        F.count("*").alias("copies"), address.alias(ADDRESS)
    ).filter("copies = 1")
    unique_mask = picker.marks(unique_hashes_df.select(ADDRESS))
    return picker.pick(unique_mask).union(
        written(picker.omit(unique_mask).distinct(), (staging / "repeated").path)
    )


def compact(spark: SparkSession, lake_location: str, target_location: str) -> int:
    """Write the lake's distinct rows to the new ``target_location`` and return the row count.

    The source is never modified, so an interrupted job loses no data. Completion markers stored inside the lake
    are copied last, so loaders never treat a partial copy as complete.
    """
    source = Lake(spark, lake_location)
    target = Lake(spark, target_location)
    if set(target.root.names()) - {"_meta", "_temporary"} or target.root.is_within(
        source.root
    ):
        raise ValueError(
            f"the compacted lake needs a new location outside its source, not {target_location}"
        )
    with staging_dir(spark) as staging:
        row_count = target.write(_deduplicate(source.read(), staging))
    if Location(spark, source.markers_location).exists():
        markers_df = read_markers(spark, source.markers_location).distinct()
        markers_df.write.parquet(target.markers_location, mode="append")
    return row_count
