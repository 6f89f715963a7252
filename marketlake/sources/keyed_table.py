"""Partitioned Parquet tables with upsert support."""

import math
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlake import schemas
from marketlake.operators import merges, task_sizes
from marketlake.session import BROADCAST_ROWS, staging_dir, written
from marketlake.sources.files import Location
from marketlake.sources.lake import LakeHour

# With zstd, rows that store full JSON records take about half the space they do with Spark's default codec.
_COMPRESSION = "zstd"

# Target number of rows sorted per task when replacing partitions.
_ROWS_PER_TASK = 250_000

Partition = date | LakeHour


def _list_partition_values(directory: Location, column: str) -> list[str]:
    split_names = (name.partition("=") for name in directory.names())
    return [
        value
        for partition_column, _, value in split_names
        if partition_column == column
    ]


@dataclass(frozen=True)
class KeyedTable:
    """A table with the given ``schema`` and unique ``keys``, partitioned by an extra date column, ``partition``.

    Incoming rows must include their partition value. That value must be the same on every write of a key, unless
    the table is ``pinned``: a key then stays in its original partition, which requires scanning all stored keys.

    An upsert rewrites only the affected partitions, using Spark's dynamic partition overwrite. Old files are
    kept until all new ones are complete, so a failed task or job leaves the table unchanged. Concurrent
    writers are not supported.
    """

    folder: Location
    schema: StructType
    keys: Sequence[str]
    partition: str
    pinned: bool = False

    @property
    def layout(self) -> StructType:
        """The schema of the partition columns."""
        return schemas.struct(**{self.partition: schemas.DATE})

    @property
    def stored_schema(self) -> StructType:
        return StructType([*self.schema, *self.layout])

    def partitions(
        self, candidates: Collection[Partition] | None = None
    ) -> set[Partition]:
        """Return the partitions that have a directory, optionally restricted to ``candidates``."""
        existing = set(
            map(date.fromisoformat, _list_partition_values(self.folder, self.partition))
        )
        return existing if candidates is None else existing.intersection(candidates)

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Collect the distinct partitions in ``df``. The result is bounded by the date range, not the row count."""
        return {day for (day,) in df.select(self.partition).distinct().collect()}

    def _folder_of(self, partition: Partition) -> Location:
        return self.folder / f"{self.partition}={partition}"

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the whole table or only the given ``partitions``, with the partition columns last."""
        if partitions is None:
            directories = [
                self.folder / f"{self.partition}={day}"
                for day in _list_partition_values(self.folder, self.partition)
            ]
        else:
            directories = (
                list(map(self._folder_of, sorted(self.partitions(partitions))))
                if partitions
                else []
            )
        reader = self.folder.spark.read.schema(self.stored_schema)
        if not directories:
            return reader.parquet().limit(0)
        return reader.option("basePath", self.folder.path).parquet(
            *(directory.path for directory in directories)
        )

    def rows(self) -> DataFrame:
        """Read the whole table without the partition columns."""
        return self.read().drop(*self.layout.names)

    def changed_by(
        self, df: DataFrame, partitions: Collection[Partition]
    ) -> set[Partition]:
        """Return the ``partitions`` whose stored rows differ from those in ``df``, by row count and checksum."""
        # xxhash64 skips nulls, so also hash a null indicator for each column.
        checksum = F.xxhash64(
            *self.schema.names, *map(F.isnull, self.schema.names)
        ).cast("decimal(20,0)")
        existing_df = self.read(partitions).withColumn("_sign", F.lit(-1))
        new_df = df.withColumn("_sign", F.lit(1))
        differs = (F.sum("_sign") != 0) | (F.sum(F.col("_sign") * checksum) != 0)
        comparison_df = (
            existing_df.unionByName(new_df)
            .groupBy(*self.layout.names)
            .agg(differs.alias("differs"))
        )
        return self.partitions_of(comparison_df.filter("differs"))

    def gather(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` by the partition columns, since each task writes one file per partition it holds."""
        return self._checked(df).hint("rebalance", *self.layout.names)

    def gather_bulk(self, df: DataFrame, within: DataFrame | None = None) -> DataFrame:
        """Like :meth:`gather`, for large inputs. First measures ``df``, or its superset ``within``, to size tasks."""
        return task_sizes.repartition_for_write(
            self._checked(df), self.layout.names, self.keys, within
        )

    def append(self, df: DataFrame, *, gathered: bool = False) -> None:
        """Append ``df`` without checking for existing keys. Set ``gathered`` if it is already repartitioned."""
        self._write(df, "append", gathered)

    def overwrite(self, df: DataFrame, *, gathered: bool = False) -> None:
        """Overwrite the partitions present in ``df``, which may be derived from those same partitions."""
        self._write(df, "overwrite", gathered)

    def insert_missing(
        self, df: DataFrame, partitions: Collection[Partition] | None = None
    ) -> None:
        """Insert rows whose key is not yet in ``partitions`` (default: all). Existing rows are never updated."""
        self.append(
            self._checked(df).join(self.read(partitions), list(self.keys), "left_anti")
        )

    def upsert(
        self,
        df: DataFrame,
        *,
        insert_only: Sequence[str] = (),
        never_erased: Sequence[str] = (),
    ) -> None:
        """Insert or update rows by key, except for the values retained by :func:`merges.preserve_stored_values`."""
        if not _list_partition_values(self.folder, self.partition):
            self.append(df)
            return
        insert_only = [*insert_only, self.partition] if self.pinned else insert_only
        if insert_only or never_erased:
            df = merges.preserve_stored_values(
                self._checked(df), self.read(), self.keys, insert_only, never_erased
            )
        with self._staged(df) as (staged_df, affected_partitions):
            if affected_partitions:
                self.overwrite(
                    merges.upsert(self.read(affected_partitions), staged_df, self.keys)
                )

    def replace(self, partitions: Collection[Partition], df: DataFrame) -> None:
        """Replace the contents of ``partitions`` with ``df``, truncating any that receive no rows."""
        with self._staged(df) as (staged_df, nonempty_partitions):
            # Size tasks by row count: similar rows compress so well that shuffle size is a poor proxy for sort memory.
            num_tasks = math.ceil(staged_df.count() / _ROWS_PER_TASK)
            if num_tasks > 1:
                self.overwrite(
                    staged_df.repartitionByRange(
                        num_tasks, *self.layout.names, *self.keys
                    ),
                    gathered=True,
                )
            elif nonempty_partitions:
                self.overwrite(staged_df)
            self._empty(self.partitions(partitions) - nonempty_partitions)

    def amend(self, changes_df: DataFrame, replacements_df: DataFrame) -> None:
        """Delete the keys in ``changes_df`` from their partitions and insert its subset ``replacements_df``.

        Both inputs are evaluated several times. Small change sets are broadcast to avoid a shuffle in the anti join.
        """
        if not (affected_partitions := self.partitions_of(changes_df)):
            return
        keys_df = changes_df.select(*self.keys)
        can_broadcast = changes_df.count() <= BROADCAST_ROWS
        existing_df = self.read(affected_partitions)
        unchanged_df = existing_df.join(
            keys_df.hint("broadcast") if can_broadcast else keys_df,
            list(self.keys),
            "left_anti",
        )
        if nonempty_partitions := self.partitions_of(
            unchanged_df.unionByName(replacements_df)
        ):
            unchanged_df = self.gather_bulk(unchanged_df, within=existing_df)
            self.overwrite(
                unchanged_df.unionByName(self.gather(replacements_df)), gathered=True
            )
        self._empty(self.partitions(affected_partitions - nonempty_partitions))

    def _empty(self, partitions: Collection[Partition]) -> None:
        for partition in partitions:
            self.read(()).drop(*self.layout.names).write.parquet(
                self._folder_of(partition).path, "overwrite"
            )

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[tuple[DataFrame, set[Partition]]]:
        """Materialize ``df`` in a staging directory and yield it with its partitions."""
        with staging_dir(self.folder.spark) as temp_dir:
            staged_df = written(self._checked(df), (temp_dir / "rows").path)
            yield staged_df, self.partitions_of(staged_df)

    def _checked(self, df: DataFrame) -> DataFrame:
        # The union validates the columns and moves the plan into the table's session. A streaming micro-batch
        # comes from a session without adaptive query execution, which joins and rebalancing need.
        return self.read(()).unionByName(df)

    def _write(self, df: DataFrame, mode: str, gathered: bool) -> None:
        df = self._checked(df) if gathered else self.gather(df)
        partition_columns = self.layout.names
        writer = df.sortWithinPartitions(*partition_columns, *self.keys).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.folder.path, mode, partition_columns, _COMPRESSION)


@dataclass(frozen=True)
class HourlyTable(KeyedTable):
    """A table partitioned by date and then by the ``hour`` column. Each partition is a :class:`LakeHour`."""

    hour: str = "hour"

    @property
    def layout(self) -> StructType:
        return schemas.struct(**{self.partition: schemas.DATE, self.hour: schemas.INT})

    def partitions(
        self, candidates: Collection[LakeHour] | None = None
    ) -> set[LakeHour]:
        days = (
            _list_partition_values(self.folder, self.partition)
            if candidates is None
            else {hour.date for hour in candidates}
        )
        existing = {
            LakeHour(day, int(hour))
            for day in days
            for hour in _list_partition_values(
                self.folder / f"{self.partition}={day}", self.hour
            )
        }
        return existing if candidates is None else existing.intersection(candidates)

    def partitions_of(self, df: DataFrame) -> set[LakeHour]:
        return {
            LakeHour(day.isoformat(), hour)
            for day, hour in df.select(*self.layout.names).distinct().collect()
        }

    def _folder_of(self, partition: LakeHour) -> Location:
        return (
            self.folder
            / f"{self.partition}={partition.date}/{self.hour}={partition.hour}"
        )
