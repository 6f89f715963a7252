"""Warehouse data quality checks. Parquet enforces no constraints, so these detect rows a database would reject."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.times import (
    SECONDS_PER_HOUR,
    add_hours,
    from_epoch_hour,
    instant,
)
from marketlake.operators import records
from marketlake.operators.levels import union_all
from marketlake.operators.rankings import DAY, display_title
from marketlake.operators.series import with_epoch_hour
from marketlake.session import checkpoint
from marketlake.sources.warehouse import PRIMARY_KEYS, StarSchema

# Maps each key name to its table and the columns that must be unique and non-null.
UNIQUE_KEYS = {
    "market": ("dim_market", PRIMARY_KEYS.dim_market),
    "market_fact": ("fact_market_snapshot", PRIMARY_KEYS.fact_market_snapshot),
    "outcome": ("dim_outcome", PRIMARY_KEYS.dim_outcome),
    "outcome_position": ("dim_outcome", ("market_id", "outcome_index")),
    "outcome_fact": ("fact_outcome_snapshot", PRIMARY_KEYS.fact_outcome_snapshot),
}

# Each entry is (child table, foreign key column, parent table).
FOREIGN_KEYS = (
    ("fact_market_snapshot", "market_id", "dim_market"),
    ("dim_outcome", "market_id", "dim_market"),
    ("fact_outcome_snapshot", "market_id", "dim_market"),
    ("fact_outcome_snapshot", "outcome_id", "dim_outcome"),
)


def _sum_or_zero(value: Column | str) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))


def audit_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return a single row with the null and duplicate key counts for ``key_cols``.

    If ``df`` has a ``copies`` column, it is treated as a pre-aggregated row count.
    """
    copies = F.col("copies")
    key_counts = df.groupBy(*key_cols).agg(
        (F.sum(copies) if "copies" in df.columns else F.count("*")).alias("copies")
    )
    has_null = F.array_contains(F.array(*map(F.isnull, key_cols)), True)
    return key_counts.agg(
        _sum_or_zero(copies).alias("total_rows"),
        _sum_or_zero(F.when(has_null, copies)).alias("null_key_rows"),
        F.count_if(~has_null & (copies > 1)).alias("duplicate_keys"),
        _sum_or_zero(F.when(~has_null, copies - 1)).alias("surplus_rows"),
    )


def staged_keys(raw: DataFrame) -> StarSchema[DataFrame]:
    """Return each table's keys from the raw lake rows before deduplication, with row counts in ``copies``."""
    market_key = records.market_key().alias("market_id")
    outcome_count = records.outcome_count().alias("outcomes")
    group_cols = [records.snapshot_hour(), market_key, outcome_count]
    markets = checkpoint(
        records.with_market_fields(raw)
        .groupBy(*group_cols)
        .agg(F.count("*").alias("copies"))
    )
    outcomes = (
        markets.filter(F.col("market_id").isNotNull() & (F.col("outcomes") > 0))
        .withColumn(
            "outcome_index", F.explode(F.sequence(F.lit(0), F.col("outcomes") - 1))
        )
        .select("*", records.outcome_id())
    )
    return StarSchema(markets, outcomes, markets, outcomes)


def audit_keys(tables_by_origin: Mapping[str, StarSchema[DataFrame]]) -> DataFrame:
    """Run :func:`audit_key` on every unique key of each named set of tables."""
    return union_all(
        audit_key(getattr(star, table), key_cols).select(
            F.lit(origin).alias("origin"), F.lit(name).alias("key_name"), "*"
        )
        for origin, star in tables_by_origin.items()
        for name, (table, key_cols) in UNIQUE_KEYS.items()
    )


def audit_foreign_keys(star: StarSchema[DataFrame]) -> DataFrame:
    """Return each foreign key value that is missing from its dimension table, with its orphan row count."""
    return union_all(
        getattr(star, child)
        .groupBy(column)
        .agg(F.count("*").alias("orphan_rows"))
        .join(getattr(star, parent), column, "left_anti")
        .select(
            F.lit(child).alias("child_table"),
            F.lit(column).alias("key_column"),
            F.col(column).alias("missing_key"),
            "orphan_rows",
        )
        for child, column, parent in FOREIGN_KEYS
    )


def audit_outcome_facts(facts: DataFrame, outcome_facts: DataFrame) -> DataFrame:
    """Reconcile the outcome facts against the price lists in the market facts and return the mismatches.

    ``problem`` is ``missing`` for a listed outcome without a fact, ``unexpected`` for a fact that is not
    listed, and ``differs`` for unequal probabilities.
    """
    join_keys = list(PRIMARY_KEYS.fact_outcome_snapshot)
    pairs = records.explode_outcome_pairs(
        facts, F.col("outcomes"), F.col("outcome_prices"), ["snapshot_ts", "market_id"]
    )

    def prepare_join_side(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            *join_keys,
            F.lit(True).alias(name),
            F.col("probability").alias(f"{name}_probability"),
        )

    problem = (
        F.when(F.col("stored").isNull(), "missing")
        .when(F.col("expected").isNull(), "unexpected")
        .when(
            ~F.col("expected_probability").eqNullSafe(F.col("stored_probability")),
            "differs",
        )
    )
    return (
        prepare_join_side(records.parse_outcomes(pairs), "expected")
        .join(prepare_join_side(outcome_facts, "stored"), join_keys, "full")
        .select(
            *join_keys,
            problem.alias("problem"),
            "expected_probability",
            "stored_probability",
        )
        .filter(F.col("problem").isNotNull())
    )


def quote_anomalies(
    facts: DataFrame, outcome_facts: DataFrame, tolerance: Decimal = Decimal("0.02")
) -> DataFrame:
    """Find snapshots where the bid exceeds the ask (``crossed``) or probabilities do not sum to 1 (``sum_off``)."""
    key_cols = PRIMARY_KEYS.fact_market_snapshot
    crossed = facts.filter(F.col("best_bid") > F.col("best_ask")).select(
        *key_cols,
        F.lit("crossed").alias("problem"),
        (F.col("best_bid") - F.col("best_ask")).alias("amount"),
    )
    # Cast to precision 37: at the sum's precision of 38, Spark would reduce the scale by one when subtracting.
    deviation = F.sum("probability").cast("decimal(37,10)") - 1
    is_fully_priced = (F.count("*") >= 2) & (F.count("probability") == F.count("*"))
    invalid_sums = (
        outcome_facts.groupBy(*key_cols)
        .agg(F.when(is_fully_priced, deviation).alias("amount"))
        .filter(F.abs("amount") > tolerance)
        .withColumn("problem", F.lit("sum_off"))
    )
    return crossed.unionByName(invalid_sums)


def snapshot_gaps(facts: DataFrame) -> DataFrame:
    """Find gaps in each market's hourly series. ``outage_hours`` counts the hours with no snapshot for any market."""
    market_hours = with_epoch_hour(facts).select("market_id", "hour")
    next_hour = F.lead("hour").over(Window.partitionBy("market_id").orderBy("hour"))
    gaps = market_hours.select(
        "market_id", (F.col("hour") + 1).alias("first"), (next_hour - 1).alias("last")
    )
    missing_hours = gaps.filter(F.col("first") <= F.col("last")).withColumn(
        "hour", F.explode(F.sequence("first", "last"))
    )
    # Small enough to broadcast: fewer than 9,000 rows per year of history.
    loaded_hours = F.broadcast(
        market_hours.select("hour").distinct().withColumn("loaded", F.lit(True))
    )
    return (
        missing_hours.join(loaded_hours, "hour", "left")
        .groupBy(
            "market_id",
            from_epoch_hour(F.col("first")).alias("gap_start"),
            from_epoch_hour(F.col("last")).alias("gap_end"),
        )
        .agg(
            F.count("*").alias("missing_hours"),
            F.count_if(F.col("loaded").isNull()).alias("outage_hours"),
        )
    )


def stale_active_markets(
    dim_market: DataFrame,
    facts: DataFrame,
    hours: int = DAY,
    now: datetime | None = None,
) -> DataFrame:
    """Find markets that are still flagged active but have no snapshot in the last ``hours``.

    Only open markets are extracted, so a closed market stops receiving snapshots and no load resets its flag.
    """
    last_snapshot_ts = F.col("last_snapshot_ts")
    latest_snapshots = facts.groupBy("market_id").agg(
        F.max("snapshot_ts").alias("last_snapshot_ts")
    )
    return (
        dim_market.filter("active")
        .select("market_id", display_title())
        .join(latest_snapshots, "market_id", "left")
        .filter(
            last_snapshot_ts.isNull()
            | (last_snapshot_ts < add_hours(instant(now), -hours))
        )
        .withColumn(
            "silent_hours",
            F.floor(
                (F.unix_seconds(instant(now)) - F.unix_seconds(last_snapshot_ts))
                / SECONDS_PER_HOUR
            ),
        )
    )
