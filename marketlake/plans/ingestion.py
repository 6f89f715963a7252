"""Queries covering ingestion from API pages into the raw lake."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.times import to_iso_text
from marketlake.jobs.compact import compact
from marketlake.jobs.crawl import extract_scan
from marketlake.jobs.extract import (
    append_records,
    extract,
    get_timestamped_runs,
    get_matching_records,
)
from marketlake.operators import ingest
from marketlake.operators.lake_health import profile_column_completeness
from marketlake.operators.records import with_market_fields
from marketlake.plans.settings import LOAD_DATE, LOAD_HOUR
from marketlake.session import create_scratch_dir
from marketlake.sources import pages
from marketlake.sources.lake import (
    PARTITION_COLUMNS,
    RECORD_ORDER,
    Lake,
    LakeHour,
    collect_lake_hours,
)
from marketlake.sources.markers import hourly_manifest, read_markers, write_markers
from marketlake.sources.paging import REPLAY_PAGING, replay_pages, scan_recorded_pages
from marketlake.sources.tables import read_for_parsing, read_table, spread, table_path

# Maps the lake's metadata columns to their names in query results.
STAMP_NAMES = {
    "_extracted_at": "extracted_at",
    "_seq": "seq",
    "_extracted_at_epoch_ms": "epoch_ms",
    "_dt": "lake_date",
    "_hour": "lake_hour",
}

_RECORD_POSITION_COLUMNS = ("extracted_at", "page_offset", "pos")


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.explode_pages(read_for_parsing(spark, data_dir, "api_pages"))


def _texts(*names: str) -> list[Column]:
    return [pages.field_text(name).alias(name) for name in names]


def paged_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each run's pagination against the stored API pages and return the fetched records."""
    fetched_records = pages.explode_pages(
        replay_pages(read_table(spark, data_dir, "api_pages"))
    )
    return fetched_records.select(
        "extracted_at",
        (F.col("page_offset") + F.col("pos")).alias("seq"),
        *_texts("id", "slug"),
    )


def unwrap_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the stored API responses into one row per record, regardless of response structure."""
    return _records(spark, data_dir).select(
        *_RECORD_POSITION_COLUMNS,
        *_texts("id", "slug"),
        F.size("record").alias("field_count"),
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the API's fields and their JSON types, with the times each was first and last seen."""
    return pages.profile_field_types(_records(spark, data_dir))


def filter_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of markets that are open for trading."""
    return (
        _records(spark, data_dir)
        .filter(ingest.is_open())
        .select(*_RECORD_POSITION_COLUMNS, *_texts("id", "slug"))
    )


def filter_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records matching each keyword set, flagging those that are open for trading."""
    search_texts = _records(spark, data_dir).select(
        *_RECORD_POSITION_COLUMNS,
        *_texts("slug"),
        ingest.is_open().alias("is_open"),
        ingest.search_text().alias("text"),
    )
    return ingest.match_keyword_sets(
        search_texts, read_table(spark, data_dir, "keyword_sets")
    )


def stamp_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive four lake metadata columns from each typed record's extraction time."""
    with_metadata = ingest.with_extraction_time(
        read_table(spark, data_dir, "market_records").select(
            "record_id", "extracted_at"
        )
    )
    return with_metadata.drop("extracted_at").withColumnsRenamed(STAMP_NAMES)


def extract_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all pages into a new lake, and return its rows."""
    lake = Lake(spark, create_scratch_dir(spark))
    extract(spark, table_path(data_dir, "api_pages"), lake.root.path)
    return (
        with_market_fields(lake.read())
        .select(*STAMP_NAMES, "id", "slug")
        .withColumnsRenamed(STAMP_NAMES)
    )


def crawl_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl every run into a new lake, and report each run's status, pages and records read, and rows written."""
    lake = Lake(spark, create_scratch_dir(spark))
    scan = scan_recorded_pages(
        read_table(spark, data_dir, "api_pages"), replace(REPLAY_PAGING, strict=True)
    )
    runs = extract_scan(scan, lake.root.path).withColumn(
        "_extracted_at", to_iso_text("extracted_at")
    )
    lake_counts = (
        lake.read().groupBy("_extracted_at").agg(F.count("*").alias("lake_rows"))
    )
    markers = read_markers(spark, lake.markers_location)
    return (
        runs.join(lake_counts, "_extracted_at", "left")
        .join(
            markers.selectExpr(
                "extracted_at AS _extracted_at", "row_count AS marker_rows"
            ),
            "_extracted_at",
            "left",
        )
        .select(
            "extracted_at",
            "status",
            "failed_offset",
            "pages",
            "records",
            "lake_rows",
            "marker_rows",
        )
        .fillna(0, ["lake_rows"])
    )


def batch_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a completion marker with each run's filtered row count, and return the latest marker per hour."""
    markers_path = create_scratch_dir(spark)
    runs = get_timestamped_runs(read_table(spark, data_dir, "api_pages"))
    write_markers(
        runs,
        get_matching_records(read_for_parsing(spark, data_dir, "api_pages")),
        markers_path,
    )
    manifest = hourly_manifest(read_markers(spark, markers_path))
    return manifest.select(
        "_dt", "_hour", "extracted_at", "row_count"
    ).withColumnsRenamed(STAMP_NAMES)


def lake_write(
    spark: SparkSession, data_dir: str, split_date: str = "2026-03-30"
) -> DataFrame:
    """Write to a new lake in append and overwrite modes, and count the rows per partition.

    Appends the dates before ``split_date``, overwrites the lake with the remaining dates, then appends all
    rows. A final overwrite with an empty batch is a no-op.
    """
    raw = Lake(spark, table_path(data_dir, "raw_markets")).read()
    lake = Lake(spark, f"{create_scratch_dir(spark)}/lake")
    is_before_split = F.col("_dt") < split_date
    lake.write(raw.filter(is_before_split), "append")
    lake.write(raw.filter(~is_before_split), "overwrite")
    lake.write(raw, "append")
    lake.write(raw.filter(F.lit(False)), "overwrite")
    counts = [
        F.count("*").alias("row_count"),
        F.count_distinct(*RECORD_ORDER).alias("distinct_rows"),
    ]
    return (
        lake.read()
        .groupBy(*PARTITION_COLUMNS)
        .agg(*counts)
        .withColumnsRenamed(STAMP_NAMES)
    )


def lake_evolve_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all API records to a copy of the lake, one date at a time, and profile the evolved schema's columns."""
    raw = Lake(spark, table_path(data_dir, "raw_markets")).read()
    lake = Lake(spark, create_scratch_dir(spark))
    lake.declare(raw.schema)
    lake.write(raw)
    with_metadata = ingest.with_extraction_time(
        read_table(spark, data_dir, "api_pages")
    )
    for date in sorted({hour.date for hour in collect_lake_hours(with_metadata)}):
        append_records(
            lake,
            pages.explode_pages(spread(with_metadata.filter(F.col("_dt") == date))),
        )
    column_name = F.lower("column_name")
    is_new = ~column_name.isin([column.lower() for column in raw.columns])
    profile = profile_column_completeness(lake.read())
    return profile.select(
        column_name.alias("column_name"),
        is_new.alias("is_new"),
        "filled_rows",
        "total_rows",
    )


def lake_scan_hour(
    spark: SparkSession, data_dir: str, date: str = LOAD_DATE, hour: int = LOAD_HOUR
) -> DataFrame:
    """Read all columns of a single hourly lake partition."""
    return Lake(spark, table_path(data_dir, "raw_markets")).read([LakeHour(date, hour)])


def compact_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated copy of the lake, and compare each partition's row count before and after."""
    target_dir = create_scratch_dir(spark)
    compact(spark, table_path(data_dir, "raw_markets"), target_dir)
    before = (
        read_table(spark, data_dir, "raw_markets")
        .groupBy(*PARTITION_COLUMNS)
        .agg(F.count("*").alias("rows_before"))
    )
    counts = [
        F.count("*").alias("rows_after"),
        F.count_distinct("_extracted_at").alias("runs"),
    ]
    after = Lake(spark, target_dir).read().groupBy(*PARTITION_COLUMNS).agg(*counts)
    return before.join(after, list(PARTITION_COLUMNS)).withColumnsRenamed(STAMP_NAMES)
