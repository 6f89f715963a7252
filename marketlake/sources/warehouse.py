"""The warehouse: market and outcome dimensions, and an hourly fact table for each."""

from __future__ import annotations

import json
from collections.abc import Collection
from functools import partial
from typing import Generic, NamedTuple, TypeVar
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.functions.columns import quoted
from marketlake.functions.times import utc_date, utc_hour
from marketlake.session import require_settings, run_concurrently
from marketlake.sources.files import Location
from marketlake.sources.keyed_table import HourlyTable, KeyedTable
from marketlake.sources.lake import LakeHour
from marketlake.sources.tables import read_table

T = TypeVar("T")


class StarSchema(NamedTuple, Generic[T]):
    """One value per warehouse table, in foreign key dependency order."""

    dim_market: T
    dim_outcome: T
    fact_market_snapshot: T
    fact_outcome_snapshot: T

    def items(self) -> list[tuple[str, T]]:
        return list(zip(self._fields, self))


PRIMARY_KEYS = StarSchema(
    dim_market=("market_id",),
    dim_outcome=("outcome_id",),
    fact_market_snapshot=("snapshot_ts", "market_id"),
    fact_outcome_snapshot=("snapshot_ts", "market_id", "outcome_id"),
)

# Facts are partitioned by date and hour. A dimension row stays in the partition of the day it was first loaded.
# Markets are short-lived, so a load rewrites the newest partitions and leaves most of the history untouched.
FACT_PARTITION = "snapshot_date"
FACT_HOUR = "snapshot_hour"
DIMENSION_PARTITION = "first_day"


def read_star_schema(spark: SparkSession, data_dir: str) -> StarSchema[DataFrame]:
    """Read the four tables from a directory of plain Parquet exports."""
    return StarSchema(
        *(read_table(spark, data_dir, name) for name in StarSchema._fields)
    )


def filter_facts_by_hours(facts: DataFrame, hours: Collection[LakeHour]) -> DataFrame:
    """Filter a :class:`Warehouse` fact table to ``hours``, pruning the partitions of other dates."""
    hour_starts = [hour.start for hour in hours]
    dates = {start.date() for start in hour_starts}
    return facts.filter(
        F.col(FACT_PARTITION).isin(dates) & F.col("snapshot_ts").isin(hour_starts)
    )


def with_partition_columns(
    df: DataFrame, table: KeyedTable, *extra_columns: str
) -> DataFrame:
    """Select the columns of ``table``, its partition columns derived from ``snapshot_ts``, and ``extra_columns``."""
    partition_exprs = zip(
        table.layout.names,
        (utc_date("snapshot_ts"), utc_hour("snapshot_ts")),
        strict=False,
    )
    return df.select(
        *table.schema.names,
        *(expr.alias(name) for name, expr in partition_exprs),
        *extra_columns,
    )


class Warehouse:
    """The four star schema tables stored under ``location``.

    If ``namespace`` is set, they are also registered in the session catalog so that SQL can query them by name.
    """

    def __init__(
        self, spark: SparkSession, location: str, namespace: str | None = None
    ):
        require_settings(warehouse_location=location)
        self.spark = spark
        self.root = Location(spark, str(location))
        self.namespace = namespace
        self.tables: StarSchema[KeyedTable] = StarSchema(
            *(self._table(name, keys) for name, keys in PRIMARY_KEYS.items())
        )

    def _table(self, name: str, keys: tuple[str, ...]) -> KeyedTable:
        if "snapshot_ts" in keys:
            return HourlyTable(
                self.root / name,
                schemas.TABLES[name],
                keys,
                FACT_PARTITION,
                hour=FACT_HOUR,
            )
        return KeyedTable(
            self.root / name,
            schemas.TABLES[name],
            keys,
            DIMENSION_PARTITION,
            pinned=True,
        )

    def create(self) -> Warehouse:
        """Create the namespace and tables if they do not exist. Existing data is never modified."""
        for table in self.tables:
            table.folder.make_folder()
        if self.namespace:
            self.spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {quoted(self.namespace)} LOCATION ?",
                [self.root.uri],
            )
            for name, table in self.tables.items():
                self._declare(self.qualified(name), table)
            self.refresh_catalog()
        return self

    def _declare(self, name: str, table: KeyedTable) -> None:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({table.stored_schema.toDDL()}) USING parquet "
            f"PARTITIONED BY ({', '.join(table.layout.names)}) LOCATION ?",
            [table.folder.uri],
        )
        catalog_location = json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").first()[0]
        )["location"]
        if Location(self.spark, unquote(catalog_location)).uri != table.folder.uri:
            raise ValueError(
                f"{name} already exists and is stored elsewhere: {catalog_location}"
            )

    def qualified(self, name: str) -> str:
        """Return the namespace-qualified name of a table."""
        require_settings(namespace=self.namespace)
        return f"{quoted(self.namespace)}.{name}"

    def refresh_catalog(self) -> None:
        """Register newly written partitions and files in the catalog."""
        if self.namespace:
            for name in StarSchema._fields:
                self.spark.catalog.recoverPartitions(self.qualified(name))

    def read(self) -> StarSchema[DataFrame]:
        """Read all four tables. Facts keep ``snapshot_date`` so that queries can prune partitions."""
        missing_tables = [
            name for name, table in self.tables.items() if not table.folder.exists()
        ]
        if missing_tables:
            raise FileNotFoundError(
                f"{self.root.path} is no warehouse: it lacks {', '.join(missing_tables)}"
            )
        dfs = run_concurrently(self.spark, *(table.read for table in self.tables))
        return StarSchema(*(df.drop(DIMENSION_PARTITION, FACT_HOUR) for df in dfs))

    def fill(
        self,
        source: StarSchema[DataFrame],
        table_names: Collection[str] = StarSchema._fields,
    ) -> Warehouse:
        """Copy ``table_names`` from an existing warehouse into this one. The target tables must be empty.

        Dimension rows are partitioned by the date of their market's first fact, or 1970-01-01 if there is none.
        """
        self.create()
        to_copy = [
            (table, getattr(source, name))
            for name, table in self.tables.items()
            if name in table_names
        ]
        if any(table.partitions() for table, _ in to_copy):
            raise ValueError(f"the warehouse in {self.root.path} already holds rows")
        first_seen = source.fact_market_snapshot.groupBy("market_id").agg(
            F.min("snapshot_ts").alias("first_seen")
        )

        def copy_table(table: KeyedTable, df: DataFrame) -> None:
            if table.pinned:
                partition_ts = F.coalesce("first_seen", F.timestamp_seconds(F.lit(0)))
                df = df.join(first_seen, "market_id", "left").withColumn(
                    "snapshot_ts", partition_ts
                )
            table.append(
                table.gather_bulk(with_partition_columns(df, table)), gathered=True
            )

        run_concurrently(self.spark, *(partial(copy_table, *pair) for pair in to_copy))
        self.refresh_catalog()
        return self
