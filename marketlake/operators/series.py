"""Time series analytics on the hourly facts.

Each market or outcome has at most one fact per hour, regardless of its popularity. A window partitioned by
market or outcome is therefore bounded by the time range and cannot produce a skewed task.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.json_text import json_string, parse_json
from marketlake.functions.text import null_if_empty
from marketlake.functions.times import epoch_hour, from_epoch_hour, instant, utc_date
from marketlake.operators.levels import stack_levels
from marketlake.operators.merges import last_non_null
from marketlake.operators.rankings import (
    DAY,
    join_market,
    filter_valid_measure,
    value_range,
)
from marketlake.operators.topk import top_k_per_group
from marketlake.session import checkpoint
from marketlake.sources.warehouse import StarSchema


def with_epoch_hour(facts: DataFrame) -> DataFrame:
    """Add ``hour``, the number of hours since the Unix epoch, for window ordering and range frames."""
    return facts.withColumn("hour", epoch_hour("snapshot_ts"))


def adjacent_hour_value(value: Column | str, offset: int, *keys: str) -> Column:
    """Return ``value`` from the next hour (``offset`` 1) or previous hour (-1), or null if that hour is missing."""
    window = Window.partitionBy(*keys).orderBy("hour")
    return F.when(
        F.lead("hour", offset).over(window) == F.col("hour") + offset,
        F.lead(value, offset).over(window),
    )


def compute_rolling_ranges(facts: DataFrame, hours: int = DAY) -> DataFrame:
    """Compute the volume and liquidity ranges over the trailing ``hours`` hours at each market fact."""
    window = Window.partitionBy("market_id").orderBy("hour").rangeBetween(-hours, 0)
    return with_epoch_hour(facts).select(
        "market_id",
        "snapshot_ts",
        F.count("*").over(window).alias("observations"),
        *(
            (F.max(measure).over(window) - F.min(measure).over(window)).alias(
                f"{measure}_change"
            )
            for measure in ("volume", "liquidity")
        ),
    )


def with_hourly_volume(facts: DataFrame) -> DataFrame:
    """Add ``hour`` and ``traded``: the hour-over-hour volume delta, floored at 0, or null if a volume is missing."""
    volume_delta = F.col("volume") - adjacent_hour_value("volume", -1, "market_id")
    deltas_df = with_epoch_hour(facts).withColumn("traded", volume_delta)
    return deltas_df.withColumn(
        "traded", F.when(F.col("traded") < 0, 0).otherwise(F.col("traded"))
    )


def detect_volume_spikes(
    facts: DataFrame, factor: int = 10, min_observations: int = 6
) -> DataFrame:
    """Find hours in which a market traded more than ``factor`` times its exact median hourly volume (``usual``)."""
    volume_window = Window.partitionBy("market_id").orderBy("traded")
    market_window = volume_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    middle_value = F.when(
        F.abs(2 * F.col("place") - F.col("trades") - 1) <= 1, F.col("traded")
    )
    return (
        with_hourly_volume(facts)
        .filter(F.col("traded").isNotNull())
        .withColumns(
            {
                "place": F.row_number().over(volume_window),
                "trades": F.count("*").over(market_window),
            }
        )
        .filter(F.col("trades") >= min_observations)
        .withColumn(
            "usual",
            (
                F.min(middle_value).over(market_window)
                + F.max(middle_value).over(market_window)
            )
            / 2,
        )
        .filter((F.col("usual") > 0) & (F.col("traded") > factor * F.col("usual")))
        .select("market_id", "snapshot_ts", "traded", "usual")
    )


def compute_daily_volume(facts: DataFrame) -> DataFrame:
    """Compute each market's ``traded`` volume for every UTC date on which it has a valid volume."""
    grouped = filter_valid_measure(facts, "volume").groupBy(
        "market_id", utc_date("snapshot_ts").alias("snapshot_date")
    )
    return grouped.agg(value_range("volume").alias("traded"))


def rank_markets_by_daily_volume(
    facts: DataFrame, dim_market: DataFrame, size: int = 10
) -> DataFrame:
    """Return each day's top markets by traded volume, with their share of that day's total across known markets."""
    daily_volume_df = join_market(compute_daily_volume(facts), dim_market)
    # Aggregate separately from the ranking: a window partitioned by date would send a day's markets to one task.
    totals_df = daily_volume_df.groupBy("snapshot_date").agg(
        F.sum("traded").cast("double").alias("day_total")
    )
    return (
        top_k_per_group(
            daily_volume_df, ["snapshot_date"], size, [F.desc("traded"), "market_id"]
        )
        .join(totals_df, "snapshot_date")
        .withColumn("day_share", F.try_divide("traded", "day_total"))
        .select("snapshot_date", "rank", "market_id", "title", "traded", "day_share")
    )


def extract_market_events(dim_market: DataFrame) -> DataFrame:
    """Extract ``event_slug`` from the first event in each market's raw record, or null if there is none."""
    events = F.col("events")
    parsed_events = F.coalesce(parse_json(json_string(events)), events)
    return (
        dim_market.select(
            "market_id", parse_json(F.col("raw"), path=".events").alias("events")
        )
        .select(
            "market_id",
            F.try_variant_get(parsed_events, "$[0].slug", "variant").alias("slug"),
        )
        .select(
            "market_id", null_if_empty(json_string(F.col("slug"))).alias("event_slug")
        )
    )


def roll_up_event_volume(facts: DataFrame, dim_market: DataFrame) -> DataFrame:
    """Roll up traded volume and distinct markets by event and date (``day``), by ``event``, and overall (``all``)."""
    daily_volume_df = (
        compute_daily_volume(facts)
        .join(extract_market_events(dim_market), "market_id", "left")
        .fillna({"event_slug": "unknown"})
    )
    # A market belongs to one event, so counting it only on its first day gives distinct counts in the subtotals.
    is_first_day = (
        F.row_number().over(Window.partitionBy("market_id").orderBy("snapshot_date"))
        == 1
    )
    daily_totals_df = checkpoint(
        daily_volume_df.withColumn("first_day", is_first_day)
        .groupBy("event_slug", "snapshot_date")
        .agg(
            F.count("*").alias("markets"),
            F.count_if("first_day").alias("arrivals"),
            F.sum("traded").alias("traded"),
        )
    )
    subtotal_aggs = [
        F.coalesce(F.sum("arrivals"), F.lit(0)).alias("markets"),
        F.sum("traded").alias("traded"),
    ]
    event_totals_df = daily_totals_df.groupBy("event_slug").agg(*subtotal_aggs)
    return stack_levels(
        day=daily_totals_df.drop("arrivals"),
        event=event_totals_df,
        all=daily_totals_df.agg(*subtotal_aggs),
    )


def build_outcome_daily_candles(outcome_facts: DataFrame) -> DataFrame:
    """Compute the open, high, low and close (OHLC) of each outcome's probability per UTC date."""
    return (
        filter_valid_measure(outcome_facts, "probability")
        .groupBy(
            "market_id", "outcome_id", utc_date("snapshot_ts").alias("snapshot_date")
        )
        .agg(
            F.min_by("probability", "snapshot_ts").alias("open_price"),
            F.max("probability").alias("high_price"),
            F.min("probability").alias("low_price"),
            F.max_by("probability", "snapshot_ts").alias("close_price"),
            F.count("*").alias("observations"),
        )
    )


def detect_favourite_changes(outcome_facts: DataFrame) -> DataFrame:
    """Find hours in which a market's most likely outcome differs from that of its previous eligible hour.

    Hours with fewer than two probabilities, or with a tie for the highest, are not eligible.
    """
    probability = F.col("probability")
    # Among outcomes tied for the highest probability, these select the max and min outcome id.
    leader_max_id = F.max(F.struct(probability, "outcome_id"))
    leader_min_id = F.min(F.struct(-probability, "outcome_id"))
    favourites_df = (
        filter_valid_measure(outcome_facts, "probability")
        .groupBy("market_id", "snapshot_ts")
        .agg(
            F.count("*").alias("priced"),
            leader_max_id.alias("best"),
            leader_min_id["outcome_id"].alias("rival"),
        )
        .filter((F.col("priced") >= 2) & (F.col("best.outcome_id") == F.col("rival")))
    )
    window = Window.partitionBy("market_id").orderBy("snapshot_ts")
    return favourites_df.select(
        "market_id",
        "snapshot_ts",
        F.lag("snapshot_ts").over(window).alias("previous_ts"),
        F.lag("best.outcome_id").over(window).alias("previous_outcome_id"),
        "best.outcome_id",
        "best.probability",
    ).filter(F.col("outcome_id") != F.col("previous_outcome_id"))


def get_market_state_as_of(
    star: StarSchema[DataFrame], as_of: datetime | None = None
) -> DataFrame:
    """Return each market's last known volume, liquidity and leading outcome at or before ``as_of``."""
    as_of_filter = F.col("snapshot_ts") <= instant(as_of)
    measures_df = (
        star.fact_market_snapshot.filter(as_of_filter)
        .groupBy("market_id")
        .agg(
            F.max("snapshot_ts").alias("last_snapshot_ts"),
            *(
                last_non_null(measure, F.col("snapshot_ts")).alias(measure)
                for measure in ("volume", "liquidity")
            ),
        )
    )
    prices_df = filter_valid_measure(
        star.fact_outcome_snapshot.filter(as_of_filter), "probability"
    )
    leaders_df = (
        top_k_per_group(
            prices_df,
            ["market_id"],
            1,
            [F.desc("snapshot_ts"), F.desc("probability"), "outcome_id"],
        )
        .join(
            star.dim_outcome.select("outcome_id", "outcome_label"), "outcome_id", "left"
        )
        .select(
            "market_id",
            F.col("outcome_id").alias("leader_id"),
            F.col("outcome_label").alias("leader_label"),
            F.col("probability").alias("leader_probability"),
        )
    )
    titled_df = join_market(measures_df, star.dim_market).select(
        "market_id", "title", *measures_df.columns[1:]
    )
    return titled_df.join(leaders_df, "market_id", "left")


def forward_fill_hourly(facts: DataFrame) -> DataFrame:
    """Build a gap-free hourly series per market, forward-filling the last known volume and liquidity."""
    window = Window.partitionBy("market_id").orderBy("hour")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    filled_df = with_epoch_hour(facts).select(
        "market_id",
        "hour",
        F.coalesce(F.lead("hour").over(window) - 1, "hour").alias("holds_until"),
        *(
            F.last(measure, ignorenulls=True).over(cumulative_window).alias(measure)
            for measure in ("volume", "liquidity")
        ),
    )
    is_observed = F.col("grid_hour") == F.col("hour")
    return (
        filled_df.withColumn("volume_before", F.lag("volume").over(window))
        .withColumn("grid_hour", F.explode(F.sequence("hour", "holds_until")))
        .select(
            "market_id",
            from_epoch_hour(F.col("grid_hour")).alias("snapshot_ts"),
            is_observed.alias("observed"),
            "volume",
            "liquidity",
            (
                F.col("volume")
                - F.when(is_observed, F.col("volume_before")).otherwise(F.col("volume"))
            ).alias("traded"),
        )
    )
