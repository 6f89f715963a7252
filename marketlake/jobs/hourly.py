"""Hourly job: run the extract and load pipeline end to end."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from marketlake.jobs.extract import extract
from marketlake.jobs.load import Loader, LoadReport
from marketlake.operators.ingest import DEFAULT_KEYWORDS
from marketlake.session import require_settings
from marketlake.sources.lake import Lake


def run_hourly(
    spark: SparkSession,
    source: DataFrame | str,
    lake_location: str,
    warehouse_location: str,
    keywords: Iterable[str] | str = DEFAULT_KEYWORDS,
    namespace: str | None = None,
) -> LoadReport:
    """Extract pages from ``source`` into the lake, then load those hours into the warehouse once marked complete.

    The two stages share only the lake and its markers, so either can be retried after a failure.
    """
    require_settings(
        source=source,
        lake_location=lake_location,
        warehouse_location=warehouse_location,
    )
    markers_location = Lake(spark, lake_location).markers_location
    extraction = extract(spark, source, lake_location, keywords, markers_location)
    loader = Loader(
        spark, lake_location, markers_location, warehouse_location, namespace
    )
    return loader.load_completed(extraction.hours)
