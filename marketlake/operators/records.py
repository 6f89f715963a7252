"""Transform raw lake records into market and outcome rows for the warehouse."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    NumericType,
    StructField,
    TimestampType,
)

from marketlake import schemas
from marketlake.functions.json_text import (
    clean_json,
    element_text,
    json_array_size,
    json_elements,
)
from marketlake.functions.nested import to_finite_struct, to_json_text
from marketlake.functions.numbers import nan_to_null, to_measure
from marketlake.functions.text import null_if_empty
from marketlake.functions.times import (
    from_epoch_seconds,
    from_iso_text,
    partition_start,
    to_iso_text,
)
from marketlake.operators import task_sizes
from marketlake.operators.merges import deduplicate_latest
from marketlake.sources.lake import PARTITION_COLUMNS, RECORD_ORDER
from marketlake.sources.row_picker import ADDRESS

# The API uses several names for some fields. These are the matching lake columns, in priority order.
KEY_ALIASES = ("id", "marketid", "market_id")
FIELD_ALIASES = {
    "created_at": ("createdat", "created_at"),
    "updated_at": ("updatedat", "updated_at"),
    "best_bid": ("bestbid", "best_bid"),
    "best_ask": ("bestask", "best_ask"),
    "outcome_prices": ("outcomeprices", "outcome_prices"),
}

TIMESTAMP_FIELDS = ("created_at", "updated_at")
MEASURES = ("volume", "liquidity", "best_bid", "best_ask")
ATTRIBUTES = ("title", "question", "slug", "active", "closed", "archived")


def market_key() -> Column:
    """Return the value of the first key alias that is neither null nor empty."""
    return F.coalesce(*(null_if_empty(F.col(name)) for name in KEY_ALIASES))


def resolved(name: str) -> Column:
    """Return field ``name`` from its first populated alias. Whitespace and zeros count as populated."""
    *preferred_aliases, fallback_alias = FIELD_ALIASES.get(name, (name,))
    return F.coalesce(
        *(null_if_empty(F.col(alias)) for alias in preferred_aliases), fallback_alias
    )


def measure(name: str) -> Column:
    """Parse field ``name`` as an exact numeric value, or null if invalid."""
    return to_measure(resolved(name)).alias(name)


def record_time(name: str) -> Column:
    """Parse the creation or update time as a timestamp, or null if invalid."""
    return from_iso_text(resolved(name)).alias(name)


def snapshot_hour() -> Column:
    """Return the start timestamp of the row's hourly lake partition."""
    return partition_start(F.col("_dt"), F.col("_hour")).alias("snapshot_ts")


def _cast_to_declared_type(field: StructField, source_type: DataType | None) -> Column:
    if source_type is None:
        return F.lit(None).cast(field.dataType)
    value = F.col(field.name)
    if isinstance(source_type, TimestampType):
        return to_iso_text(value)
    if isinstance(source_type, NumericType) and any(
        field.name in FIELD_ALIASES[name] for name in TIMESTAMP_FIELDS
    ):
        return to_iso_text(from_epoch_seconds(value.cast("double")))
    if isinstance(source_type, FloatType | DoubleType):
        value = nan_to_null(value)
    return value.try_cast(field.dataType)


def with_market_fields(raw_df: DataFrame) -> DataFrame:
    """Cast the fields required by a load to their declared types, adding missing ones as nulls.

    A lake has no column for a field that was never sent, and a lake populated from a typed feed stores numeric
    values and epoch seconds where the API sends strings.
    """
    source_types = {field.name.lower(): field.dataType for field in raw_df.schema}
    return raw_df.withColumns(
        {
            field.name: _cast_to_declared_type(field, source_types.get(field.name))
            for field in schemas.MARKET_FIELDS
            if source_types.get(field.name) != field.dataType
        }
    )


def filter_keyed_rows(raw_df: DataFrame) -> DataFrame:
    """Resolve the market key into ``market_id`` and drop rows without one."""
    return (
        with_market_fields(raw_df)
        .withColumn("market_id", market_key())
        .filter(F.col("market_id").isNotNull())
    )


def outcome_id() -> Column:
    return F.concat_ws(":", "market_id", "outcome_index").alias("outcome_id")


def explode_outcome_pairs(
    df: DataFrame, labels: Column, prices: Column, passthrough_cols: list[Column | str]
) -> DataFrame:
    """Explode the JSON array ``labels``, pairing each element with the element of ``prices`` at the same index.

    Returns ``passthrough_cols`` plus ``outcome_index`` and the JSON strings ``label`` and ``price``. A row is
    dropped unless both arrays are valid. A missing price becomes JSON null, and extra prices are ignored.
    """
    parsed_df = df.select(
        *passthrough_cols,
        json_elements(labels).alias("label"),
        json_elements(prices).alias("price"),
    )
    passthrough_names = parsed_df.columns[:-2]
    # arrays_zip pads the shorter array, and returns null if either array is null.
    pairs = F.arrays_zip(
        "label", F.slice("price", 1, F.array_size("label")).alias("price")
    )
    return parsed_df.select(
        *passthrough_names, F.posexplode(pairs).alias("outcome_index", "pair")
    ).select(
        *passthrough_names,
        "outcome_index",
        "pair.label",
        F.coalesce("pair.price", F.lit("null")).alias("price"),
    )


def parse_outcomes(pairs_df: DataFrame) -> DataFrame:
    """Add ``outcome_id``, ``outcome_label`` and ``probability`` to the output of :func:`explode_outcome_pairs`."""
    return pairs_df.withColumn("_price", element_text(F.col("price"))).select(
        *pairs_df.columns,
        outcome_id(),
        element_text(F.col("label")).alias("outcome_label"),
        to_measure(F.col("_price")).alias("probability"),
    )


def outcome_count() -> Column:
    """Return the number of outcomes a keyed row produces."""
    has_prices = json_array_size(resolved("outcome_prices")).isNotNull()
    return F.coalesce(F.when(has_prices, json_array_size(F.col("outcomes"))), F.lit(0))


def select_outcome_fields(raw_df: DataFrame) -> DataFrame:
    """Select only the lake columns needed to parse outcomes."""
    json_array_cols = ("outcomes", *FIELD_ALIASES["outcome_prices"])
    return with_market_fields(raw_df).select(
        *KEY_ALIASES, *json_array_cols, *schemas.INGESTION_METADATA.names
    )


def _explode_record_outcomes(raw_df: DataFrame) -> DataFrame:
    passthrough_cols = [
        snapshot_hour(),
        "market_id",
        *RECORD_ORDER,
        F.col("_extracted_at").alias("extracted_at"),
    ]
    return explode_outcome_pairs(
        filter_keyed_rows(raw_df),
        F.col("outcomes"),
        resolved("outcome_prices"),
        passthrough_cols,
    )


def explode_outcomes(raw_df: DataFrame) -> DataFrame:
    """Explode each keyed lake row into one row per outcome."""
    return parse_outcomes(_explode_record_outcomes(raw_df)).drop("label", "price")


def get_latest_outcomes(hourly_facts: DataFrame) -> DataFrame:
    """Return one dimension row per outcome, from its latest row in :func:`build_hourly_outcome_facts`."""
    return deduplicate_latest(
        hourly_facts.select(*schemas.DIM_OUTCOME.names, "snapshot_ts"),
        ["outcome_id"],
        ["snapshot_ts"],
    )


def outcome_facts(pairs_df: DataFrame) -> DataFrame:
    """Convert :func:`explode_outcome_pairs` output to outcome facts. ``raw`` holds the original label and price."""
    raw_json = F.concat(
        F.lit('{"outcome_label":'),
        "label",
        F.lit(',"outcome_price":'),
        "price",
        F.lit("}"),
    )
    return parse_outcomes(pairs_df).withColumn("raw", raw_json).drop("label", "price")


def project_outcome_facts(raw_df: DataFrame) -> DataFrame:
    """Project every outcome of each keyed lake row to the outcome fact columns."""
    return outcome_facts(_explode_record_outcomes(raw_df))


def build_hourly_outcome_facts(raw_df: DataFrame) -> DataFrame:
    """Build one fact per outcome and hour, keeping the latest values.

    Deduplication is per outcome, not per record: if a later record has fewer outcomes, the omitted outcomes
    keep their earlier values.
    """
    latest_df = deduplicate_latest(
        _explode_record_outcomes(raw_df),
        ["snapshot_ts", "market_id", "outcome_index"],
        RECORD_ORDER,
    )
    return outcome_facts(latest_df)


def _record_sort_key() -> Column:
    """Return a sort key for extraction order, with the row address as a tie-breaker between duplicates."""
    return F.struct(*RECORD_ORDER, ADDRESS)


def _project_dedup_columns(addressed_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Project keyed rows to the columns needed for deduplication."""
    num_outcomes = outcome_count().alias("outcomes")
    return filter_keyed_rows(addressed_df).select(
        *PARTITION_COLUMNS,
        "market_id",
        num_outcomes,
        *RECORD_ORDER,
        ADDRESS,
        *extra_cols,
    )


def find_fact_candidates(addressed_df: DataFrame) -> DataFrame:
    """Return the ``ADDRESS`` of each record that can affect a fact; ``sole`` flags a market-hour's only candidate.

    The candidates are the latest record per market, hour and outcome count. An outcome's latest record is the latest
    one with enough outcomes to include it, so it is always a candidate.
    """
    key_cols = [*PARTITION_COLUMNS, "market_id"]
    grouped = task_sizes.for_small_groups(
        _project_dedup_columns(addressed_df), key_cols, addressed_df.count()
    ).groupBy(*key_cols, "outcomes")
    latest_df = grouped.agg(F.max(_record_sort_key())[ADDRESS].alias(ADDRESS))
    return latest_df.select(
        ADDRESS, (F.count("*").over(Window.partitionBy(*key_cols)) == 1).alias("sole")
    )


def find_dimension_candidates(addressed_df: DataFrame) -> DataFrame:
    """Return the ``ADDRESS`` of each record that can affect a dimension row.

    For each market and outcome count, the candidates are the latest record overall, the latest in the most recent
    hourly partition, the latest with a valid ``created_at`` and the latest with a valid ``updated_at``.
    """
    projected_df = _project_dedup_columns(
        addressed_df,
        *(
            record_time(name).isNotNull().alias(f"has_{name}")
            for name in TIMESTAMP_FIELDS
        ),
    )
    valid_timestamp_keys = (
        F.when(F.col(f"has_{name}"), _record_sort_key()) for name in TIMESTAMP_FIELDS
    )
    sort_keys = [
        _record_sort_key(),
        F.struct(*PARTITION_COLUMNS, *RECORD_ORDER, ADDRESS),
        *valid_timestamp_keys,
    ]
    grouped = task_sizes.for_large_groups(
        projected_df, ["market_id"], addressed_df.count()
    ).groupBy("market_id", "outcomes")
    latest_df = grouped.agg(
        F.array(*(F.max(sort_key)[ADDRESS] for sort_key in sort_keys)).alias(
            "addresses"
        )
    )
    return latest_df.select(F.explode("addresses").alias(ADDRESS))


def _pack_records(raw_df: DataFrame, *parsed_cols: Column) -> DataFrame:
    """Return keyed rows with ``parsed_cols`` and a ``_record`` struct of all source fields except ``_seq``."""
    record = to_finite_struct(field for field in raw_df.schema if field.name != "_seq")
    keyed_df = filter_keyed_rows(raw_df.withColumn("_record", record))
    return keyed_df.select(
        snapshot_hour(), "market_id", *RECORD_ORDER, *parsed_cols, "_record"
    )


def _record_to_json(field_names: list[str]) -> Column:
    """Serialize ``_record``, with fields ``field_names``, to JSON, merging in extra fields that have no column."""
    record = F.col("_record")
    if schemas.EXTRA_FIELDS_COLUMN not in field_names:
        return to_json_text(record)
    base_record = record.dropFields(schemas.EXTRA_FIELDS_COLUMN)
    extra_fields_prefix = F.regexp_replace(
        record[schemas.EXTRA_FIELDS_COLUMN], r"\}\z", ","
    )
    # Omit null columns here, since a column may be null because its value is stored in the extra fields.
    merged_json = F.concat(
        extra_fields_prefix,
        F.substr(to_json_text(base_record, ignoreNullFields="true"), F.lit(2)),
    )
    return F.coalesce(merged_json, to_json_text(base_record))


def _unpack_records(packed_df: DataFrame, *cols: Column | str) -> DataFrame:
    """Replace ``_record`` from :func:`_pack_records` with ``cols`` derived from its fields and its JSON as ``raw``."""
    passthrough_struct = F.struct(
        *(name for name in packed_df.columns if name != "_record")
    )
    known_fields = [
        name
        for name in packed_df.schema["_record"].dataType.names
        if name.lower() in schemas.RAW_MARKETS.names
    ]
    unpacked_df = packed_df.select(
        passthrough_struct.alias("_others"),
        "_record",
        *(f"_record.{name}" for name in known_fields),
    )
    typed_df = with_market_fields(unpacked_df)
    return typed_df.select(
        "_others.*",
        *cols,
        _record_to_json(packed_df.schema["_record"].dataType.names).alias("raw"),
    )


def _fact_columns() -> list[Column]:
    json_array_cols = (
        clean_json(resolved(name)).alias(name)
        for name in ("outcome_prices", "outcomes")
    )
    return [
        F.col("_extracted_at").alias("extracted_at"),
        *map(measure, MEASURES),
        *json_array_cols,
    ]


def project_markets(raw_df: DataFrame) -> DataFrame:
    """Project each keyed lake row to the market dimension columns."""
    return _unpack_records(
        _pack_records(raw_df, *map(record_time, TIMESTAMP_FIELDS)), *ATTRIBUTES
    )


def project_market_facts(raw_df: DataFrame) -> DataFrame:
    """Project each keyed lake row to the market fact columns."""
    return _unpack_records(_pack_records(raw_df), *_fact_columns())


def get_latest_markets(raw_df: DataFrame) -> DataFrame:
    """Return the latest :func:`project_markets` row per market, with the last valid creation and update times."""
    packed_df = _pack_records(raw_df, *map(record_time, TIMESTAMP_FIELDS))
    return _unpack_records(
        deduplicate_latest(
            packed_df, ["market_id"], RECORD_ORDER, never_erased=TIMESTAMP_FIELDS
        ),
        *ATTRIBUTES,
    )


def build_hourly_market_facts(raw_df: DataFrame) -> DataFrame:
    """Return the latest :func:`project_market_facts` row per market and hour, deduplicating before parsing."""
    latest_df = deduplicate_latest(
        _pack_records(raw_df), ["snapshot_ts", "market_id"], RECORD_ORDER
    )
    return _unpack_records(latest_df, *_fact_columns())
