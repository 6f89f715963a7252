"""Helpers for starting streaming queries and replaying a stored table as a stream."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from marketlake.functions.times import utc_date
from marketlake.session import is_local, require_settings, staging_dir, written
from marketlake.sources.files import Location

PARTITION_DAY = "filing_day"


def _session_for_stream(spark: SparkSession) -> SparkSession:
    """Return ``spark``, or in local mode a clone with shuffle partitions capped at the number of cores.

    Every micro-batch commits every state store partition, and AQE never coalesces them. With Spark's
    default of 200, that overhead takes ten times as long as the actual work on a single machine.
    """
    conf_key = "spark.sql.shuffle.partitions"
    num_cores = spark.sparkContext.defaultParallelism
    if not is_local(spark) or int(spark.conf.get(conf_key)) <= num_cores:
        return spark
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    cloned_session.conf.set(conf_key, num_cores)
    return cloned_session


def arrivals(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files under ``folder`` recursively as a stream with the given ``schema``."""
    reader = (
        _session_for_stream(spark)
        .readStream.schema(schema)
        .option("recursiveFileLookup", True)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(folder))


def start(
    writer: DataStreamWriter, checkpoint_location: str, every: str | None = None
) -> StreamingQuery:
    """Start or resume a query. It triggers at an interval such as ``every="1 hour"``, or else runs until caught up."""
    require_settings(checkpoint_location=checkpoint_location)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", str(checkpoint_location))
        .trigger(**trigger)
        .start()
    )


def with_arrival_time(stream: DataFrame) -> DataFrame:
    """Add ``arrived_at``, the micro-batch timestamp. Spark checkpoints it, so it is stable across replays."""
    return stream.withColumn("arrived_at", F.current_timestamp())


def filing_day(event_time: Column | str) -> Column:
    """Return an aggregate for the earliest UTC date of ``event_time`` in the first micro-batch containing the key.

    Requires :func:`with_arrival_time`. Late rows never change the value, so a table partitioned by it can
    locate a key without scanning other partitions.
    """
    return F.min(F.struct("arrived_at", utc_date(event_time).alias("day")))[
        "day"
    ].alias(PARTITION_DAY)


def with_optional_watermark(
    stream: DataFrame, event_time: str, max_delay: str | None
) -> DataFrame:
    """Add a watermark to ``stream`` if a ``max_delay`` such as ``"7 days"`` is given.

    Without a watermark, late rows are never dropped and state is kept indefinitely. With one, Spark
    evicts old state and may drop rows that are more than ``max_delay`` late.
    """
    return stream.withWatermark(event_time, max_delay) if max_delay else stream


def build_update_writer(
    stream: DataFrame, apply_updates: Callable[[DataFrame], object]
) -> DataStreamWriter:
    """Build an update-mode writer that calls ``apply_updates`` with the rows changed by each micro-batch.

    ``apply_updates`` must consume all rows exactly once, because reading them is what updates the stream's state.
    It must also be idempotent, because Spark replays an interrupted batch on restart.
    """
    return stream.writeStream.outputMode("update").foreachBatch(
        lambda updates, _batch_id: apply_updates(updates)
    )


def build_staged_update_writer(
    stream: DataFrame, apply_updates: Callable[[DataFrame], object]
) -> DataStreamWriter:
    """Like :func:`build_update_writer`, but stage the rows first so they can be read partially or repeatedly."""
    spark = stream.sparkSession

    def stage_and_apply(updates: DataFrame) -> None:
        with staging_dir(spark) as staging:
            updates.write.parquet(staging.path, mode="append")
            apply_updates(spark.read.schema(updates.schema).parquet(staging.path))

    return build_update_writer(stream, stage_and_apply)


def replay(
    df: DataFrame,
    work_dir: str,
    job: Callable[[DataFrame, str], StreamingQuery],
    num_deliveries: int = 3,
) -> None:
    """Replay all rows of ``df`` through a streaming ``job``, split into ``num_deliveries`` sets of files.

    Rows are assigned to deliveries by hash, so they arrive out of order and duplicates may arrive separately. ``job``
    takes the stream and a checkpoint location; it is stopped after each delivery and resumed for the next.
    """
    spark = df.sparkSession
    pending_dir, input_dir, checkpoint_dir = (
        Location(spark, str(work_dir)) / name
        for name in ("waiting", "inbox", "checkpoint")
    )
    assigned = df.withColumn(
        "delivery",
        F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(num_deliveries)),
    )
    # A partitioned write would sort each task's entire input, and a few megabytes of feeds decompress to hundreds.
    with staging_dir(spark) as staging:
        staged = written(assigned, (staging / "rows").path)
        for (index,) in staged.select("delivery").distinct().collect():
            delivery = staged.filter(F.col("delivery") == index).drop("delivery")
            delivery.write.parquet((pending_dir / f"delivery={index}").path)
    input_dir.make_folder()
    for name in (f"delivery={index}" for index in range(num_deliveries)):
        if (pending_dir / name).exists():
            (pending_dir / name).move_to(input_dir / name)
        job(
            arrivals(spark, input_dir.path, df.schema), checkpoint_dir.path
        ).awaitTermination()
