"""Explicit schemas for the inputs and the four warehouse tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
# Subtraction at this precision is exact in Spark, so rankings never depend on floating-point rounding.
METRIC_DECIMAL = DecimalType(28, 10)
METRIC_DELTA_DECIMAL = DecimalType(29, 10)


def struct(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


API_PAGES = struct(extracted_at=TIMESTAMP, page_offset=LONG, body=STRING)

MARKET_RECORDS = struct(
    record_id=LONG,
    extracted_at=TIMESTAMP,
    id=STRING,
    question=STRING,
    createdat=DOUBLE,
    volume=DOUBLE,
    liquidity=DOUBLE,
    outcomes=ArrayType(STRING),
    outcomeprices=ArrayType(DOUBLE),
    tags=ArrayType(struct(label=STRING, weight=DOUBLE)),
    rewards=struct(min_size=DOUBLE, max_spread=DOUBLE),
)

KEYWORD_SETS = struct(set_id=LONG, keywords=STRING)

# Fields read by the warehouse load. The lake also retains all other API fields.
MARKET_FIELDS = struct(
    id=STRING,
    marketid=STRING,
    market_id=STRING,
    title=STRING,
    question=STRING,
    slug=STRING,
    active=BOOLEAN,
    closed=BOOLEAN,
    archived=BOOLEAN,
    createdat=STRING,
    created_at=STRING,
    updatedat=STRING,
    updated_at=STRING,
    volume=STRING,
    liquidity=STRING,
    bestbid=STRING,
    best_bid=STRING,
    bestask=STRING,
    best_ask=STRING,
    outcomes=STRING,
    outcomeprices=STRING,
    outcome_prices=STRING,
)

# The extraction time (ISO string, epoch milliseconds, date and hour) and the record's sequence number in that run.
INGESTION_METADATA = struct(
    _extracted_at=STRING, _extracted_at_epoch_ms=LONG, _dt=STRING, _hour=INT, _seq=LONG
)

# Lake column holding a JSON object of the fields that have no dedicated column.
EXTRA_FIELDS_COLUMN = "_more_fields"

RAW_MARKETS = StructType(MARKET_FIELDS.fields + INGESTION_METADATA.fields)

LAKE_MARKERS = struct(_dt=STRING, _hour=INT, row_count=LONG, extracted_at=STRING)

DIM_MARKET = struct(
    market_id=STRING,
    title=STRING,
    question=STRING,
    slug=STRING,
    active=BOOLEAN,
    closed=BOOLEAN,
    archived=BOOLEAN,
    created_at=TIMESTAMP,
    updated_at=TIMESTAMP,
    raw=STRING,
)

FACT_MARKET_SNAPSHOT = struct(
    snapshot_ts=TIMESTAMP,
    market_id=STRING,
    extracted_at=STRING,
    volume=METRIC_DECIMAL,
    liquidity=METRIC_DECIMAL,
    best_bid=METRIC_DECIMAL,
    best_ask=METRIC_DECIMAL,
    outcome_prices=STRING,
    outcomes=STRING,
    raw=STRING,
)

DIM_OUTCOME = struct(
    outcome_id=STRING, market_id=STRING, outcome_index=INT, outcome_label=STRING
)

FACT_OUTCOME_SNAPSHOT = struct(
    snapshot_ts=TIMESTAMP,
    market_id=STRING,
    outcome_id=STRING,
    extracted_at=STRING,
    probability=METRIC_DECIMAL,
    raw=STRING,
)

TITLE_LISTS = struct(list_id=LONG, pos=INT, title=STRING, question=STRING)

NEWS_FEEDS = struct(
    feed_id=LONG, list_id=LONG, fetched_at=TIMESTAMP, source=STRING, xml=STRING
)

QUESTION_LOG = struct(
    question_id=LONG,
    session_id=LONG,
    asked_at=TIMESTAMP,
    question=STRING,
    intent_label=STRING,
)

TABLES = {
    "api_pages": API_PAGES,
    "market_records": MARKET_RECORDS,
    "keyword_sets": KEYWORD_SETS,
    "raw_markets": RAW_MARKETS,
    "lake_markers": LAKE_MARKERS,
    "dim_market": DIM_MARKET,
    "fact_market_snapshot": FACT_MARKET_SNAPSHOT,
    "dim_outcome": DIM_OUTCOME,
    "fact_outcome_snapshot": FACT_OUTCOME_SNAPSHOT,
    "title_lists": TITLE_LISTS,
    "news_feeds": NEWS_FEEDS,
    "question_log": QUESTION_LOG,
}
