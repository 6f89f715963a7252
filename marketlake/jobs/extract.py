"""Extraction job: ingest API pages into the raw lake and write completion markers."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marketlake import schemas
from marketlake.operators import ingest
from marketlake.session import cached, require_settings
from marketlake.sources.lake import RECORD_ORDER, Lake, LakeHour, collect_lake_hours
from marketlake.sources.markers import write_markers
from marketlake.sources.pages import explode_pages
from marketlake.sources.tables import spread

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExtractionResult:
    """Summary of an extraction: the hours marked complete and the number of rows appended to the lake."""

    hours: list[LakeHour]
    rows_written: int


def get_timestamped_runs(pages_df: DataFrame) -> DataFrame:
    """Return one timestamped row per run in ``pages_df``, even if its pages cannot be parsed."""
    return ingest.with_extraction_time(pages_df.select("extracted_at").distinct())


def get_matching_records(
    pages_df: DataFrame, keywords: Iterable[str] | str = ingest.DEFAULT_KEYWORDS
) -> DataFrame:
    """Return timestamped open-market records matching ``keywords``. Duplicates and records without a key are kept."""
    return ingest.filter_keywords(
        explode_pages(ingest.with_extraction_time(pages_df)).filter(ingest.is_open()),
        keywords,
    )


def append_records(lake: Lake, records_df: DataFrame, typed: bool = False) -> int:
    """Append timestamped API records to ``lake`` with all their fields and return the row count."""
    with cached(records_df):
        return lake.write(ingest.flatten(records_df, lake.schema(), typed))


def extract(
    spark: SparkSession,
    source: DataFrame | str,
    lake_location: str,
    keywords: Iterable[str] | str = ingest.DEFAULT_KEYWORDS,
    markers_location: str | None = None,
    typed: bool = False,
) -> ExtractionResult:
    """Append the matching records from ``source`` to the lake, then mark each run complete.

    ``source`` is a DataFrame of pages or their Parquet location. Records already in the lake are skipped,
    so a retry completes an interrupted extraction without creating duplicates.
    Each marker records its run's total row count in the lake, even if that is 0 or spans several calls.
    With ``typed``, a new field containing only numbers or only booleans gets a column of that type.
    """
    require_settings(source=source, lake_location=lake_location)
    lake = Lake(spark, lake_location)
    pages_df = (
        source
        if isinstance(source, DataFrame)
        else spark.read.schema(schemas.API_PAGES).parquet(str(source))
    )

    runs_df = get_timestamped_runs(pages_df)
    hours = collect_lake_hours(runs_df)
    records_df = get_matching_records(spread(pages_df), keywords)
    # Only a replayed run can duplicate existing records, so new runs skip the anti join and its shuffle.
    existing_keys_df = lake.read(hours).select(*RECORD_ORDER)
    if (
        not existing_keys_df.drop("_seq")
        .distinct()
        .join(runs_df, "_extracted_at_epoch_ms")
        .isEmpty()
    ):
        records_df = ingest.with_sequence_number(records_df).join(
            existing_keys_df, list(RECORD_ORDER), "left_anti"
        )
    rows_written = append_records(lake, records_df, typed)
    write_markers(runs_df, lake.read(hours), markers_location or lake.markers_location)

    log.info("extracted %d rows into %d lake hours", rows_written, len(hours))
    return ExtractionResult(hours, rows_written)
