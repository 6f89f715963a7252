"""The raw lake: every retained market record as received, stored as Parquet partitioned by date and hour."""

from __future__ import annotations

import json
import logging
from collections.abc import Collection
from datetime import UTC, datetime
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from marketlake import schemas
from marketlake.functions.columns import named
from marketlake.functions.nested import encode_nested, cast_null_columns_to_string
from marketlake.operators import task_sizes
from marketlake.session import require_settings
from marketlake.sources.files import Location

log = logging.getLogger(__name__)

PARTITION_COLUMNS = ("_dt", "_hour")
# A record is identified by its run and its position in that run. Sorting by these columns gives extraction order.
RECORD_ORDER = ("_extracted_at_epoch_ms", "_seq")


class LakeHour(NamedTuple):
    """One partition of the lake: a UTC date as ``yyyy-MM-dd`` and an hour of that day."""

    date: str
    hour: int

    @property
    def start(self) -> datetime:
        return datetime.fromisoformat(self.date).replace(hour=self.hour, tzinfo=UTC)


def collect_lake_hours(df: DataFrame) -> list[LakeHour]:
    """Collect the distinct lake hours in ``df``, oldest first. Bounded by the time range, not the row count."""
    return sorted(
        LakeHour(*row) for row in df.select(*PARTITION_COLUMNS).distinct().collect()
    )


def in_hours(hours: Collection[LakeHour]) -> Column:
    """Build a predicate for ``hours`` that prunes partitions, or row groups in unpartitioned files."""
    return (
        F.col("_dt").isin(sorted({hour.date for hour in hours}))
        & F.col("_hour").isin(sorted({hour.hour for hour in hours}))
        & F.concat_ws(" ", *PARTITION_COLUMNS).isin(
            [f"{hour.date} {hour.hour}" for hour in hours]
        )
    )


def _merge_schemas(*input_schemas: StructType) -> StructType:
    """Merge schemas by case-insensitive column name, keeping the casing and type of the first occurrence."""
    fields: dict[str, StructField] = {}
    for schema in input_schemas:
        for field in schema:
            fields.setdefault(
                field.name.lower(), StructField(field.name, field.dataType)
            )
    return StructType(list(fields.values()))


class Lake:
    """A Parquet table with additive schema evolution.

    Each write that adds columns records the schema under ``_meta/columns``, so readers need not open every
    file to infer it. Parquet data without this metadata is still readable, whether partitioned or not.
    """

    def __init__(self, spark: SparkSession, location: str):
        require_settings(lake_location=location)
        self.spark = spark
        self.root = Location(spark, str(location))
        self._notes = self.root / "_meta/columns"

    @property
    def markers_location(self) -> str:
        """The default location for completion markers."""
        return (self.root / "_meta/markers").path

    def schema(self) -> StructType | None:
        """Return the lake's schema, or ``None`` if nothing has been written yet."""
        return self._noted_schema() or self._schema_of_files()

    def read(self, hours: Collection[LakeHour] | None = None) -> DataFrame:
        """Read the whole lake or only ``hours``, with the full schema. Columns are null in rows that predate them."""
        recorded_schema = self._noted_schema()
        schema = recorded_schema or self._schema_of_files()
        reader = self.spark.read.schema(schema or schemas.INGESTION_METADATA)
        if schema is None:
            return reader.parquet().limit(0)
        if hours is None:
            return reader.parquet(self.root.path)
        if recorded_schema is None:
            return reader.parquet(self.root.path).filter(in_hours(hours))
        # Pass explicit partition paths so Spark does not list all the other hours.
        partition_dirs = (
            self.root / f"_dt={hour.date}/_hour={hour.hour}"
            for hour in sorted(set(hours))
        )
        return reader.option("basePath", self.root.path).parquet(
            *(d.path for d in partition_dirs if d.exists())
        )

    def write(self, batch_df: DataFrame, mode: str = "append") -> int:
        """Write a batch that already has ingestion metadata and return its row count.

        ``append`` keeps duplicates and never rewrites a file; ``overwrite`` replaces the whole lake. An
        empty batch is a no-op in either mode. Nested columns are stored as JSON strings. Existing columns
        keep their casing and type, and values that cannot be cast become null.

        An overwrite stages the new lake next to the old one and swaps them once it is complete, so a failure
        changes nothing. The old lake is kept alongside as ``<name>.replaced-<id>`` until it is deleted manually.
        """
        if mode not in ("append", "overwrite"):
            raise ValueError(f"mode must be 'append' or 'overwrite', not {mode!r}")
        if not set(PARTITION_COLUMNS) <= set(batch_df.columns):
            raise ValueError(
                f"a batch needs the partition columns {' and '.join(PARTITION_COLUMNS)}"
            )
        if mode == "overwrite":
            self._check_overwrite(batch_df)
        if batch_df.isEmpty():
            return 0

        batch_df = cast_null_columns_to_string(encode_nested(batch_df))
        if mode == "append":
            # Record the schema first, so a crash in between leaves an all-null column rather than undeclared data.
            return self._save(batch_df, self.declare(batch_df.schema))
        return self._replace(batch_df)

    def _replace(self, batch_df: DataFrame) -> int:
        if not self.root.names():
            return self.write(batch_df)
        backup_dir = Location(self.spark, f"{self.root.uri}.replaced-{uuid4().hex}")
        with (self.root / "..").new_folder_for_block() as temp_dir:
            staged_lake = Lake(self.spark, (temp_dir / "lake").uri)
            row_count = staged_lake.write(batch_df)
            self.root.move_to(backup_dir)
            try:
                staged_lake.root.move_to(self.root)
            except Exception:
                backup_dir.move_to(self.root)
                raise
        log.info("the replaced lake is kept at %s", backup_dir.path)
        return row_count

    def declare(self, new_schema: StructType) -> StructType:
        """Add any missing columns from ``new_schema`` to the lake and return the merged schema."""
        merged_schema = _merge_schemas(self.schema() or StructType(), new_schema)
        self._note(merged_schema)
        return merged_schema

    def _save(self, batch_df: DataFrame, schema: StructType) -> int:
        batch_columns = {name.lower(): name for name in batch_df.columns}
        columns = [
            named(batch_columns[field.name.lower()])
            .try_cast(field.dataType)
            .alias(field.name)
            for field in schema
            if field.name.lower() in batch_columns
        ]
        typed_df = batch_df.select(*columns)
        observation = Observation()
        output_df = task_sizes.repartition_for_write(
            typed_df, PARTITION_COLUMNS, typed_df.columns
        ).observe(observation, F.count("*").alias("rows"))
        output_df.write.parquet(self.root.path, "append", list(PARTITION_COLUMNS))
        return observation.get["rows"]

    def _check_overwrite(self, batch_df: DataFrame) -> None:
        # Every top-level entry in a lake starts with an underscore.
        is_file = self.root.exists() and not self.root.is_folder()
        if is_file or not all(name.startswith("_") for name in self.root.names()):
            raise ValueError(
                f"{self.root.path} holds something other than a lake and is not overwritten"
            )
        input_dirs = {
            unquote(file).rpartition("/")[0] for file in batch_df.inputFiles()
        }
        if any(
            Location(self.spark, input_dir).is_within(self.root)
            for input_dir in input_dirs
        ):
            raise ValueError(
                "a lake cannot be overwritten with rows that are read from it"
            )

    def _note(self, schema: StructType) -> None:
        if schema != self._noted_schema():
            self._notes.add_text(f"{len(schema):06d}-{uuid4().hex}.json", schema.json())

    def _noted_schema(self) -> StructType | None:
        schema_texts = [
            (self._notes / name).read_text() for name in self._notes.names()
        ]
        return (
            _merge_schemas(
                *(StructType.fromJson(json.loads(text)) for text in schema_texts)
            )
            if schema_texts
            else None
        )

    def _schema_of_files(self) -> StructType | None:
        if not self.root.exists() or (
            self.root.is_folder() and set(self.root.names()) <= {"_meta"}
        ):
            return None
        try:
            inferred_schema = (
                self.spark.read.option("mergeSchema", True)
                .parquet(self.root.path)
                .schema
            )
        except AnalysisException as error:
            if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                return None
            raise
        # Partition directory names are untyped, and Spark would infer _dt as a date.
        return StructType(
            [
                (
                    schemas.INGESTION_METADATA[field.name]
                    if field.name in PARTITION_COLUMNS
                    else field
                )
                for field in inferred_schema
            ]
        )
