"""Spark session setup and shared storage helpers for intermediate results."""

import io
import tempfile
import zipfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from importlib import resources
from importlib.resources.abc import Traversable
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from marketlake.sources.files import Location

# These settings are tuned for long-running jobs over large tables and do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Maximum row count for broadcasting a narrow table.
BROADCAST_ROWS = 500_000

_PACKAGE_ARCHIVE = "marketlake-package.zip"
_ship_package_lock = Lock()


def build_session(
    name: str = "marketlake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The master is set by ``spark-submit``."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**RECOMMENDED_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = (
            Location(spark, f"file://{tempfile.gettempdir()}")
            .new_folder_until_exit()
            .path
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    return Location(spark, _get_checkpoint_dir(spark)).new_folder_until_exit().path


def staging_dir(spark: SparkSession) -> AbstractContextManager[Location]:
    """A new folder under ``spark.checkpoint.dir`` for one ``with`` block, so that a stream leaves none behind."""
    return Location(spark, _get_checkpoint_dir(spark)).new_folder_for_block()


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage so that it survives executor loss."""
    _get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_as_parquet(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` like :func:`checkpoint`, but as Parquet so that the optimizer sees its actual size.

    A checkpoint inherits its plan's size estimate. Each join multiplies the estimates of its inputs, so small
    results are not broadcast, and in a loop the estimate grows until planning takes longer than execution.
    """
    return written(frame, f"{create_scratch_dir(frame.sparkSession)}/rows")


def written(frame: DataFrame, location: str) -> DataFrame:
    """Write ``frame`` as a new Parquet table at ``location`` and read it back."""
    frame.write.parquet(location)
    return frame.sparkSession.read.schema(frame.schema).parquet(location)


def cleanup_shuffle_files(spark: SparkSession) -> None:
    """Trigger shuffle file cleanup for finished steps, limiting a job's disk usage to that of its largest step.

    Spark only detects unused shuffle files after JVM garbage collection, which may rarely run on an idle driver.
    """
    spark._jvm.java.lang.System.gc()


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized ``table`` if it has at most ``BROADCAST_ROWS`` rows."""
    return table.hint("broadcast") if table.count() <= BROADCAST_ROWS else table


def _iter_source_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once, so their Python workers do not need it installed."""
    sc = spark.sparkContext
    with _ship_package_lock:
        if any(file.endswith(_PACKAGE_ARCHIVE) for file in sc.listFiles):
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for name, source in _iter_source_files(
                resources.files(__package__), __package__
            ):
                archive.writestr(name, source)
        scratch_dir = Location(spark, create_scratch_dir(spark))
        scratch_dir.add_bytes(_PACKAGE_ARCHIVE, zip_buffer.getvalue())
        sc.addPyFile((scratch_dir / _PACKAGE_ARCHIVE).uri)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results.

    All steps finish before this returns or raises, so a retry never overlaps an in-flight write.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def require_settings(**settings: object) -> None:
    """Raise ``ValueError`` if any required setting is ``None`` or an empty string."""
    missing = [
        name
        for name, value in settings.items()
        if value is None or (isinstance(value, str) and not value)
    ]
    if missing:
        raise ValueError(f"missing setting: {', '.join(missing)}")
