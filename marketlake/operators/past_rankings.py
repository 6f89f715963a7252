"""Point-in-time rankings for many historical timestamps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.times import SECONDS_PER_HOUR, MICROS_PER_SECOND, epoch_hour
from marketlake.operators.rankings import MARKET_RANKINGS, ranking_settings, value_range
from marketlake.operators.skew import join_skewed
from marketlake.operators.topk import top_k_per_group
from marketlake.session import checkpoint, materialize_as_parquet

# Time is bucketed into blocks of a quarter of the window length. A window that ends in a given block fully
# covers the three preceding blocks and overlaps the fourth.
_BLOCKS_PER_WINDOW = 4

_SERIES_KEYS = ["measure", "hours"]
_WINDOW_KEYS = [*_SERIES_KEYS, "first_hour", "last_hour"]


def _block_index(hour_column: str) -> Column:
    return F.floor(F.col(hour_column) * _BLOCKS_PER_WINDOW / F.col("hours"))


def _explode_block_lags() -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(_BLOCKS_PER_WINDOW)))


def _unpivot_measures(facts: DataFrame) -> DataFrame:
    """Unpivot to one row per fact and series, where a series is a measure and a window length."""
    series = [
        F.struct(
            F.lit(measure).alias("measure"),
            F.lit(hours).alias("hours"),
            F.col(measure).alias("value"),
        )
        for measure, hours in sorted(
            {(ranking.measure, ranking.hours) for ranking in MARKET_RANKINGS}
        )
    ]
    return (
        facts.select(
            "market_id",
            epoch_hour("snapshot_ts").alias("hour"),
            F.inline(F.array(*series)),
        )
        .filter(F.col("value").isNotNull())
        .withColumn("block", _block_index("hour"))
    )


def _get_top_k_candidates(
    measurements: DataFrame, dim_market: DataFrame, k: int
) -> DataFrame:
    """For each block, return the markets that could be in the top ``k`` of a window ending in it.

    A market's change is bounded below by its range over the blocks that all those windows cover, and above by its
    range over the blocks that any of them overlaps. It is pruned only if ``k`` others are guaranteed to outrank it.
    """

    def when_fully_covered(name: str) -> Column:
        return F.when(F.col("lag").between(1, _BLOCKS_PER_WINDOW - 1), F.col(name))

    bounds = checkpoint(
        measurements.groupBy(*_SERIES_KEYS, "market_id", "block")
        .agg(F.min("value").alias("low"), F.max("value").alias("high"))
        .join(dim_market, "market_id", "left_semi")
        .withColumn("lag", _explode_block_lags())
        .groupBy(
            *_SERIES_KEYS,
            "market_id",
            (F.col("block") + F.col("lag")).alias("end_block"),
        )
        .agg(
            (
                F.max(when_fully_covered("high")) - F.min(when_fully_covered("low"))
            ).alias("at_least"),
            (F.max("high") - F.min("low")).alias("at_most"),
        )
    )
    block_keys = [*_SERIES_KEYS, "end_block"]
    top_lower_bounds = top_k_per_group(
        bounds.filter(F.col("at_least").isNotNull()),
        block_keys,
        k,
        [F.desc("at_least"), "market_id"],
    )
    thresholds = top_lower_bounds.filter(F.col("rank") == k).select(
        *block_keys, F.struct("at_least", "market_id").alias("bar")
    )
    is_below_threshold = (F.col("at_most") < F.col("bar.at_least")) | (
        (F.col("at_most") == F.col("bar.at_least"))
        & (F.col("market_id") > F.col("bar.market_id"))
    )
    with_thresholds = join_skewed(bounds, thresholds, block_keys, "left")
    return with_thresholds.filter(F.isnull("bar") | ~is_below_threshold).select(
        *block_keys, "market_id"
    )


def get_point_in_time_rankings(
    routed_questions: DataFrame, facts: DataFrame, dim_market: DataFrame
) -> DataFrame:
    """For each question whose ``route`` is a market ranking, compute that ranking as of ``asked_at``.

    Facts are aligned to the hour, so questions share windows and each distinct window is ranked once. Only
    the few top-k candidate markets are ranked, which keeps the cost linear in the number of facts.
    """
    k = max(ranking.size for ranking in MARKET_RANKINGS)
    settings = F.filter(
        ranking_settings(MARKET_RANKINGS),
        lambda ranking: ranking["name"] == F.col("route"),
    )
    is_partial_hour = (
        F.unix_micros("asked_at") % (SECONDS_PER_HOUR * MICROS_PER_SECOND) != 0
    )
    question_windows = checkpoint(
        routed_questions.select("question_id", "asked_at", F.inline(settings)).select(
            "question_id",
            F.col("name").alias("route"),
            "size",
            *_SERIES_KEYS,
            (
                epoch_hour("asked_at") - F.col("hours") + is_partial_hour.cast("int")
            ).alias("first_hour"),
            epoch_hour("asked_at").alias("last_hour"),
        )
    )
    windows = (
        question_windows.select(*_WINDOW_KEYS)
        .distinct()
        .withColumn("end_block", _block_index("last_hour"))
    )

    measurements = _unpivot_measures(facts)
    changes = (
        materialize_as_parquet(_get_top_k_candidates(measurements, dim_market, k))
        .withColumn("lag", _explode_block_lags())
        .withColumn("block", F.col("end_block") - F.col("lag"))
        .join(measurements, [*_SERIES_KEYS, "market_id", "block"])
        .join(windows, [*_SERIES_KEYS, "end_block"])
        .filter(F.col("hour").between(F.col("first_hour"), F.col("last_hour")))
        .groupBy(*_WINDOW_KEYS, "market_id")
        .agg(value_range("value").alias("change"), F.max("value").alias("latest"))
    )
    top_markets = top_k_per_group(
        changes, _WINDOW_KEYS, k, [F.desc("change"), "market_id"]
    )
    return (
        join_skewed(question_windows, top_markets, _WINDOW_KEYS)
        .filter(F.col("rank") <= F.col("size"))
        .select("question_id", "rank", "route", "market_id", "change", "latest")
    )
