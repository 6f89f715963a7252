"""The hourly pipeline as two streams: API pages into the lake, and completed hours into the warehouse.

Both streams are stateless. The batch jobs that they call are idempotent, so replaying a micro-batch is safe.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from marketlake.jobs.extract import extract
from marketlake.jobs.load import load_hours
from marketlake.operators.ingest import DEFAULT_KEYWORDS
from marketlake.sources.files import Location
from marketlake.sources.lake import Lake, collect_lake_hours
from marketlake.sources.warehouse import Warehouse
from marketlake.streaming.runner import start


def ingest_pages(
    pages: DataFrame,
    checkpoint_location: str,
    lake_location: str,
    keywords: Iterable[str] | str = DEFAULT_KEYWORDS,
    every: str | None = None,
) -> StreamingQuery:
    """Extract a stream of API pages into the lake. The pages of one run may span several micro-batches."""
    spark = pages.sparkSession
    # Create the marker directory up front so that a marker stream can start before the first page arrives.
    Location(spark, Lake(spark, lake_location).markers_location).make_folder()

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        extract(spark, batch, lake_location, keywords)

    return start(
        pages.writeStream.foreachBatch(process_batch), checkpoint_location, every
    )


def load_marked_hours(
    markers: DataFrame,
    checkpoint_location: str,
    lake: Lake,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Load a full lake hour into the warehouse whenever a completion marker for it arrives on ``markers``."""
    warehouse.create()

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        load_hours(lake, warehouse, collect_lake_hours(batch))

    return start(
        markers.writeStream.foreachBatch(process_batch), checkpoint_location, every
    )
