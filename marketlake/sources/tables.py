"""Readers for input tables stored in a single directory as ``<name>.parquet``."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from marketlake import schemas
from marketlake.functions.columns import named
from marketlake.sources.files import Location

# The minimum file split size that Spark assigns to a scan task.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` for a parsing-heavy job, repartitioning small inputs for parallelism."""
    return spread(read_table(spark, data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Repartition ``df`` across all cores if its input files are too small to be split among them.

    JSON and XML compress so well that a few megabytes take seconds to parse. A scan that can already use half
    of the cores is returned unchanged, so large inputs are never shuffled here.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    files = df.inputFiles()
    if not files or 2 * len(files) >= num_cores:
        return df
    total_bytes = sum(Location(spark, unquote(file)).size() for file in files)
    if 2 * total_bytes >= num_cores * _MIN_SPLIT_BYTES:
        return df
    # Hash partitioning on IDs and timestamps is cheaper than round-robin, for which Spark sorts the rows first.
    hash_columns = [
        named(field.name)
        for field in df.schema
        if field.dataType in (schemas.LONG, schemas.TIMESTAMP)
    ]
    return df.repartition(num_cores, *hash_columns)
