"""Crawl job: extract directly from the paginated endpoint. A run with a failed page is never marked complete."""

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.jobs.extract import extract
from marketlake.operators.ingest import DEFAULT_KEYWORDS
from marketlake.session import require_settings
from marketlake.sources.pages import explode_pages
from marketlake.sources.paging import Fetcher, PagingConfig, ScanResult, scan_endpoint


def extract_scan(
    scan: ScanResult,
    lake_location: str,
    keywords: Iterable[str] | str = DEFAULT_KEYWORDS,
) -> DataFrame:
    """Append the successful runs in ``scan`` to the lake and mark them complete. Failed runs write no rows or markers.

    New fields containing only numbers or only booleans keep that type. Returns one row per run with its ``status``,
    the ``failed_offset`` and ``error`` if it failed, and the counts of ``pages`` and unfiltered ``records`` read.
    """
    complete_pages_df = scan.pages.join(
        scan.runs.filter("error IS NULL"), "extracted_at", "left_semi"
    )
    extract(
        scan.pages.sparkSession, complete_pages_df, lake_location, keywords, typed=True
    )

    def count_per_run(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy("extracted_at").agg(F.count("*").alias(alias))

    return (
        scan.runs.withColumn(
            "status", F.when(F.isnull("error"), "complete").otherwise("failed")
        )
        .join(count_per_run(scan.pages, "pages"), "extracted_at", "left")
        .join(
            count_per_run(explode_pages(scan.pages), "records"), "extracted_at", "left"
        )
        .fillna(0, ["pages", "records"])
    )


def crawl(
    runs_df: DataFrame,
    fetcher: Fetcher,
    lake_location: str,
    keywords: Iterable[str] | str = DEFAULT_KEYWORDS,
    requests_per_second: float | None = 5.0,
    paging_config: PagingConfig = PagingConfig(pause=0),
) -> DataFrame:
    """Scan the endpoint for each ``extracted_at`` in ``runs_df`` and pass the result to :func:`extract_scan`.

    The ``requests_per_second`` limit is shared by all runs and retries. A missing, empty or malformed page fails
    its run.
    """
    require_settings(lake_location=lake_location)
    paging_config = replace(
        paging_config, requests_per_second=requests_per_second, strict=True
    )
    return extract_scan(
        scan_endpoint(runs_df, fetcher, paging_config), lake_location, keywords
    )
