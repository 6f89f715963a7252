"""Queries that apply each cleaning rule to a whole table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.functions import json_text, nested
from marketlake.functions.columns import named
from marketlake.functions.numbers import decimals_to_doubles, finite
from marketlake.functions.times import from_epoch_seconds, hour_start
from marketlake.operators import merges, records
from marketlake.sources.lake import RECORD_ORDER, Lake
from marketlake.sources.tables import read_for_parsing, read_table, spread, table_path


def _record_order_columns() -> list[Column]:
    return [
        F.col("_extracted_at_epoch_ms").alias("epoch_ms"),
        F.col("_seq").alias("seq"),
    ]


def _read_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(Lake(spark, table_path(data_dir, "raw_markets")).read())


def _read_typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed feed, inferring its schema from the Parquet files."""
    return spark.read.parquet(table_path(data_dir, "market_records"))


def resolve_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the market key and coalesce each field's aliases into one column, dropping rows without a key."""
    fields = (records.resolved(name).alias(name) for name in records.FIELD_ALIASES)
    return records.filter_keyed_rows(read_table(spark, data_dir, "raw_markets")).select(
        *_record_order_columns(), "market_id", *fields
    )


def clean_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the numeric strings of each lake row, returning null for invalid values."""
    raw = read_for_parsing(spark, data_dir, "raw_markets")
    return decimals_to_doubles(
        raw.select(*_record_order_columns(), *map(records.measure, records.MEASURES))
    )


def clean_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the creation and update timestamps of each lake row, returning null for invalid values."""
    return read_for_parsing(spark, data_dir, "raw_markets").select(
        *_record_order_columns(), *map(records.record_time, records.TIMESTAMP_FIELDS)
    )


def clean_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each lake row's labels and prices to valid JSON, and add their JSON type and array length."""
    json_columns = {
        "outcomes": F.col("outcomes"),
        "prices": records.resolved("outcome_prices"),
    }
    cleaned = read_for_parsing(spark, data_dir, "raw_markets").select(
        *_record_order_columns(),
        *(
            json_text.clean_json(column).alias(f"{name}_json")
            for name, column in json_columns.items()
        ),
    )
    return cleaned.select(
        "*",
        *(
            json_text.clean_json_kind(F.col(f"{name}_json")).alias(f"{name}_kind")
            for name in json_columns
        ),
        *(
            json_text.json_array_size(F.col(f"{name}_json")).alias(f"{name}_size")
            for name in json_columns
        ),
    )


def clean_typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert epoch seconds to timestamps in the typed records, and replace NaN and infinities with null."""
    return read_table(spark, data_dir, "market_records").select(
        "record_id",
        hour_start("extracted_at").alias("snapshot_ts"),
        from_epoch_seconds(F.col("createdat")).alias("created_at"),
        *(finite(F.col(name)).alias(name) for name in ("volume", "liquidity")),
    )


def nan_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace NaN with null in the typed records' numeric columns, as in query results. Infinities are preserved."""
    numeric_df = read_table(spark, data_dir, "market_records").select(
        "record_id", "createdat", "volume", "liquidity"
    )
    return nested.nans_to_nulls(numeric_df)


def encode_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each typed record's array and struct columns as JSON, and count how many are non-null."""
    typed_df = _read_typed_records(spark, data_dir)
    nested_columns = [named(name) for name in nested.nested_columns(typed_df)]
    non_null_count = sum(
        (column.isNotNull().cast("int") for column in nested_columns), F.lit(0)
    )
    return nested.encode_nested(typed_df).select(
        "record_id",
        "id",
        "question",
        *nested_columns,
        non_null_count.alias("encoded_columns"),
    )


def json_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each typed record as a strict JSON object and count its null values."""
    typed_df = _read_typed_records(spark, data_dir)
    cleaned = typed_df.select(
        "record_id", nested.to_finite_struct(typed_df.schema).alias("record")
    )
    record = F.col("record")
    null_count = nested.count_nulls(record, cleaned.schema["record"].dataType)
    return cleaned.select(
        "record_id",
        nested.to_json_text(record).alias("raw"),
        null_count.alias("null_values"),
    )


def snapshot_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the warehouse snapshot hour for each lake row."""
    return read_table(spark, data_dir, "raw_markets").select(
        *_record_order_columns(), records.snapshot_hour()
    )


def explode_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each lake row into one row per outcome, pairing labels and prices by position."""
    outcomes = records.explode_outcomes(
        read_for_parsing(spark, data_dir, "raw_markets")
    )
    columns = [
        "market_id",
        "outcome_index",
        "outcome_id",
        "outcome_label",
        "probability",
    ]
    return decimals_to_doubles(outcomes.select(*_record_order_columns(), *columns))


def project_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project lake rows that have a market key onto the market dimension columns."""
    markets = records.project_markets(_read_lake(spark, data_dir))
    return markets.select(
        *_record_order_columns(),
        "market_id",
        *records.ATTRIBUTES,
        *records.TIMESTAMP_FIELDS,
        "raw",
    )


def project_market_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project lake rows that have a market key onto the market fact columns."""
    facts = records.project_market_facts(_read_lake(spark, data_dir))
    return decimals_to_doubles(
        facts.select(*_record_order_columns(), *schemas.FACT_MARKET_SNAPSHOT.names)
    )


def last_write_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lake rows, keeping the latest for each market and hour."""
    df = records.filter_keyed_rows(read_table(spark, data_dir, "raw_markets"))
    df = df.select(records.snapshot_hour(), "market_id", *RECORD_ORDER, "title")
    latest_df = merges.deduplicate_latest(
        df, ["snapshot_ts", "market_id"], RECORD_ORDER
    )
    return latest_df.select(
        "snapshot_ts", "market_id", *_record_order_columns(), "title"
    )
