"""Tables maintained from the streams of lake records and outcome facts.

Records are ordered by event time rather than arrival time, so late and duplicate records are handled correctly.
"""

from datetime import UTC, datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlake.functions.columns import once
from marketlake.functions.times import add_hours, epoch_hour, utc_date
from marketlake.operators import merges, records
from marketlake.operators.rankings import filter_valid_measure, value_range
from marketlake.operators.topk import top_k_per_group
from marketlake.schemas import (
    BOOLEAN,
    TIMESTAMP,
    INT,
    METRIC_DECIMAL,
    METRIC_DELTA_DECIMAL,
    STRING,
    struct,
)
from marketlake.sources.files import Location
from marketlake.sources.keyed_table import KeyedTable
from marketlake.sources.lake import RECORD_ORDER
from marketlake.streaming.runner import (
    PARTITION_DAY,
    filing_day,
    with_optional_watermark,
    build_staged_update_writer,
    build_update_writer,
    start,
    with_arrival_time,
)

MARKET_STATE = struct(
    market_id=STRING,
    first_seen=TIMESTAMP,
    last_seen=TIMESTAMP,
    title=STRING,
    active=BOOLEAN,
    volume=METRIC_DECIMAL,
    liquidity=METRIC_DECIMAL,
)
LEADERBOARD = struct(
    window_start=TIMESTAMP,
    rank=INT,
    market_id=STRING,
    volume_24h=METRIC_DELTA_DECIMAL,
    volume_latest=METRIC_DECIMAL,
)
ALERTS = struct(
    market_id=STRING,
    outcome_id=STRING,
    snapshot_ts=TIMESTAMP,
    previous_probability=METRIC_DECIMAL,
    probability=METRIC_DECIMAL,
    change=METRIC_DELTA_DECIMAL,
)
PRICES = struct(
    snapshot_ts=TIMESTAMP,
    market_id=STRING,
    outcome_id=STRING,
    probability=METRIC_DECIMAL,
)
_PRICE_KEY = PRICES.names[:3]
_EPOCH = datetime.fromtimestamp(0, UTC)

# Ten percentage points.
JUMP_THRESHOLD = Decimal("0.10")


def market_state_table(spark: SparkSession, location: str) -> KeyedTable:
    return KeyedTable(
        Location(spark, str(location)), MARKET_STATE, ["market_id"], PARTITION_DAY
    )


def market_state(raw: DataFrame) -> DataFrame:
    """Return each market's first and last seen times, latest title and status, and latest valid measures."""
    sort_key = F.struct(*RECORD_ORDER)
    measures = ("volume", "liquidity")
    keyed = records.filter_keyed_rows(raw).select(
        "market_id", *RECORD_ORDER, "title", "active", *map(records.measure, measures)
    )
    return (
        with_arrival_time(keyed)
        .groupBy("market_id")
        .agg(
            F.timestamp_millis(F.min("_extracted_at_epoch_ms")).alias("first_seen"),
            F.timestamp_millis(F.max("_extracted_at_epoch_ms")).alias("last_seen"),
            *(F.max_by(name, sort_key).alias(name) for name in ("title", "active")),
            *(merges.last_non_null(name, sort_key).alias(name) for name in measures),
            filing_day(F.timestamp_millis("_extracted_at_epoch_ms")),
        )
    )


def keep_market_state(
    raw: DataFrame, checkpoint_location: str, location: str, every: str | None = None
) -> StreamingQuery:
    """Upsert :func:`market_state` of the stream ``raw`` into the table at ``location``."""
    table = market_state_table(raw.sparkSession, location)
    return start(
        build_update_writer(market_state(raw), table.upsert), checkpoint_location, every
    )


def leaderboard_table(spark: SparkSession, location: str) -> KeyedTable:
    return KeyedTable(
        Location(spark, str(location)),
        LEADERBOARD,
        ["window_start", "rank"],
        "window_day",
    )


def compute_sliding_volume(raw: DataFrame, max_delay: str | None = None) -> DataFrame:
    """Compute each market's traded volume per 24-hour window. Windows start every 6 hours from midnight UTC."""
    volumes = records.filter_keyed_rows(raw).select(
        "market_id",
        F.timestamp_millis("_extracted_at_epoch_ms").alias("seen_at"),
        once(records.measure("volume")).alias("volume"),
    )
    return (
        with_optional_watermark(
            filter_valid_measure(volumes, "volume"), "seen_at", max_delay
        )
        .groupBy(F.window("seen_at", "24 hours", "6 hours"), "market_id")
        .agg(
            value_range("volume").alias("volume_24h"),
            F.max("volume").alias("volume_latest"),
        )
        .select(
            F.col("window.start").alias("window_start"),
            "market_id",
            "volume_24h",
            "volume_latest",
        )
    )


def keep_volume_leaderboard(
    raw: DataFrame,
    checkpoint_location: str,
    location: str,
    size: int = 10,
    max_delay: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the top ``size`` markets per :func:`compute_sliding_volume` window in the table at ``location``."""
    table = leaderboard_table(raw.sparkSession, location)

    def update_leaderboard(updates: DataFrame) -> None:
        # New records can only widen a volume range, so only updated markets can enter the leaderboard.
        updates = updates.withColumn(table.partition, utc_date("window_start"))
        windows = updates.select("window_start").distinct()
        leaders = table.read(table.partitions_of(updates)).join(
            windows, "window_start", "left_semi"
        )
        candidates = merges.upsert(
            leaders.select(*updates.columns), updates, ["window_start", "market_id"]
        )
        table.upsert(
            top_k_per_group(
                candidates, ["window_start"], size, [F.desc("volume_24h"), "market_id"]
            )
        )

    return start(
        build_staged_update_writer(
            compute_sliding_volume(raw, max_delay), update_leaderboard
        ),
        checkpoint_location,
        every,
    )


def detect_probability_jumps(
    prices: DataFrame, threshold: Decimal = JUMP_THRESHOLD
) -> DataFrame:
    """Return the facts whose probability changed by at least ``threshold`` from exactly one hour earlier."""
    previous_prices = prices.select(*PRICES.names).withColumn(
        "snapshot_ts", add_hours(F.col("snapshot_ts"), 1)
    )
    return (
        previous_prices.withColumnRenamed("probability", "previous_probability")
        .join(prices, _PRICE_KEY)
        .withColumn("change", F.col("probability") - F.col("previous_probability"))
        .filter(F.abs("change") >= threshold)
    )


def _alerts_table(spark: SparkSession, location: str) -> KeyedTable:
    return KeyedTable(
        Location(spark, str(location)) / "alerts", ALERTS, _PRICE_KEY, "snapshot_date"
    )


def raise_probability_alerts(
    outcome_facts: DataFrame,
    checkpoint_location: str,
    location: str,
    threshold: Decimal = JUMP_THRESHOLD,
    every: str | None = None,
) -> StreamingQuery:
    """Append each :func:`detect_probability_jumps` alert under ``location`` exactly once, when both facts have arrived.

    The stream is stateless. Prices are appended to a table, and each micro-batch reads back its own hours and the
    adjacent ones, so late facts are never dropped. A replayed batch writes duplicate prices but no duplicate alerts.
    """
    spark = outcome_facts.sparkSession
    alerts = _alerts_table(spark, location)
    prices = KeyedTable(
        Location(spark, str(location)) / "prices", PRICES, _PRICE_KEY, alerts.partition
    )

    def process_batch(batch: DataFrame) -> None:
        prices.append(batch)
        batch_hours = [
            row[0]
            for row in batch.select(epoch_hour("snapshot_ts")).distinct().collect()
        ]
        hours_to_read = {
            _EPOCH + timedelta(hours=hour + offset)
            for hour in batch_hours
            for offset in (-1, 0, 1)
        }
        dates = {hour.date() for hour in hours_to_read}
        candidate_prices = (
            prices.read(dates)
            .filter(F.col("snapshot_ts").isin(sorted(hours_to_read)))
            .distinct()
        )
        alerts.insert_missing(
            detect_probability_jumps(candidate_prices, threshold), dates
        )

    valid_prices = filter_valid_measure(outcome_facts, "probability").select(
        *PRICES.names
    )
    dated_prices = valid_prices.withColumn(prices.partition, utc_date("snapshot_ts"))
    return start(
        dated_prices.writeStream.foreachBatch(
            lambda batch, _batch_id: process_batch(batch)
        ),
        checkpoint_location,
        every,
    )


def read_alerts(spark: SparkSession, location: str) -> DataFrame:
    return _alerts_table(spark, location).rows()
