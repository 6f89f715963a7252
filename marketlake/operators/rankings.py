"""Market and outcome rankings over trailing time windows.

Volume is cumulative, so a market's traded volume in a window is its max volume minus its min. Liquidity and
probability are ranked by the same range. As a result, "change" is never negative, and "latest" is the
maximum value in the window, which for liquidity is not necessarily the most recent.
"""

import re
from collections.abc import Iterable, Sequence
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from marketlake.functions.numbers import nan_to_null
from marketlake.functions.text import null_if_empty
from marketlake.functions.times import add_hours, instant, to_iso_text, utc_date
from marketlake.operators.merges import last_non_null
from marketlake.operators.topk import top_k, top_k_per_group
from marketlake.sources.warehouse import FACT_PARTITION, StarSchema

DAY = 24
WEEK = 7 * DAY


class Ranking(NamedTuple):
    """Ranking definition: the top ``size`` rows by the range of ``measure`` over the last ``hours`` hours."""

    name: str
    measure: str
    hours: int
    size: int


TOP_VOLUME_24H = Ranking("top_volume_24h", "volume", DAY, 5)
TOP_VOLUME_DEFAULT = Ranking("top_volume_default", "volume", DAY, 10)
TOP_VOLUME_7D = Ranking("top_volume_7d", "volume", WEEK, 5)
TOP_LIQUIDITY_24H = Ranking("top_liquidity_change_24h", "liquidity", DAY, 10)
TOP_LIQUIDITY_7D = Ranking("top_liquidity_change_7d", "liquidity", WEEK, 10)
MARKET_RANKINGS = (
    TOP_VOLUME_24H,
    TOP_VOLUME_DEFAULT,
    TOP_VOLUME_7D,
    TOP_LIQUIDITY_24H,
    TOP_LIQUIDITY_7D,
)
TOP_PROBABILITY_24H = Ranking("top_probability_change_24h", "probability", DAY, 10)

MOST_ACTIVE = "most_active_markets"
MOST_ACTIVE_SIZE = 20
# Maximum number of rows displayed per ranking in a report.
MAX_DISPLAY_ROWS = 15


def display_title() -> Column:
    """Return the market's title, falling back to its question and then its id. Only nulls are skipped."""
    return F.coalesce("title", "question", "market_id").alias("title")


def tidy_title() -> Column:
    """Like :func:`display_title`, but trim spaces and also skip values that are empty after trimming."""
    return F.coalesce(
        null_if_empty(F.trim("title")), null_if_empty(F.trim("question")), "market_id"
    ).alias("title")


def value_range(measure: Column | str) -> Column:
    """Return an aggregate expression for the range (max minus min) of ``measure``."""
    return F.max(measure) - F.min(measure)


def filter_trailing_window(
    facts: DataFrame, hours: int, now: datetime | None = None
) -> DataFrame:
    """Keep facts at or after ``now`` minus ``hours``, with no upper bound. ``now`` defaults to the current time."""
    window_start = add_hours(instant(now), -hours)
    if FACT_PARTITION in facts.columns:
        facts = facts.filter(F.col(FACT_PARTITION) >= utc_date(window_start))
    return facts.filter(F.col("snapshot_ts") >= window_start)


def _measure_or_null(facts: DataFrame, measure: str) -> Column:
    is_float = isinstance(facts.schema[measure].dataType, FloatType | DoubleType)
    return nan_to_null(F.col(measure)) if is_float else F.col(measure)


def filter_valid_measure(facts: DataFrame, measure: str) -> DataFrame:
    """Keep facts whose ``measure`` is neither null nor NaN."""
    return facts.filter(_measure_or_null(facts, measure).isNotNull())


def compute_market_ranges(
    facts: DataFrame, windows: Iterable[tuple[str, int]], now: datetime | None = None
) -> DataFrame:
    """Compute the observation count, low, high and change per market and ``(measure, hours)`` in ``windows``.

    All windows share one scan and one shuffle. A window with no valid values produces no row.
    """
    windows = sorted(set(windows))

    def summarize_window(measure: str, hours: int) -> Column:
        value = F.when(
            F.col("snapshot_ts") >= add_hours(instant(now), -hours),
            _measure_or_null(facts, measure),
        )
        return F.struct(
            F.lit(measure).alias("measure"),
            F.lit(hours).alias("window_hours"),
            F.count(value).alias("observations"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )

    return (
        filter_trailing_window(facts, max(hours for _, hours in windows), now)
        .groupBy("market_id")
        .agg(
            F.array(*(summarize_window(*window) for window in windows)).alias(
                "summaries"
            )
        )
        .select("market_id", F.inline("summaries"))
        .filter(F.col("observations") > 0)
        .withColumn("change", F.col("high") - F.col("low"))
    )


def compute_outcome_ranges(
    outcome_facts: DataFrame, hours: int = DAY, now: datetime | None = None
) -> DataFrame:
    """Compute each outcome's probability range and the signed change from its earliest to its latest value.

    An outcome with only nulls in the window is retained, with null metrics.
    """
    probability = _measure_or_null(outcome_facts, "probability")
    snapshot_micros = F.unix_micros("snapshot_ts")
    return (
        filter_trailing_window(outcome_facts, hours, now)
        .groupBy("market_id", "outcome_id")
        .agg(
            F.count(probability).alias("observations"),
            F.min(probability).alias("low"),
            F.max(probability).alias("high"),
            value_range(probability).alias("prob_range"),
            (
                last_non_null(probability, snapshot_micros)
                - last_non_null(probability, -snapshot_micros)
            ).alias("net_change"),
        )
    )


def join_market(df: DataFrame, dim_market: DataFrame) -> DataFrame:
    """Join the display title on ``market_id``, dropping markets missing from the dimension."""
    return df.join(dim_market.select("market_id", display_title()), "market_id")


def join_outcome_star(
    df: DataFrame, dim_market: DataFrame, dim_outcome: DataFrame
) -> DataFrame:
    """Join the market title (without fallback) and outcome label, dropping rows missing from either dimension."""
    titled_df = df.join(dim_market.select("market_id", "title"), "market_id")
    return titled_df.join(
        dim_outcome.select("outcome_id", "outcome_label"), "outcome_id"
    )


def compute_market_changes(
    facts: DataFrame, ranking: Ranking, now: datetime | None = None
) -> DataFrame:
    """Compute each market's ``change`` and ``latest`` value for the measure and window of ``ranking``."""
    return (
        filter_valid_measure(
            filter_trailing_window(facts, ranking.hours, now), ranking.measure
        )
        .groupBy("market_id")
        .agg(
            value_range(ranking.measure).alias("change"),
            F.max(ranking.measure).alias("latest"),
        )
    )


def rank_markets(
    facts: DataFrame,
    dim_market: DataFrame,
    ranking: Ranking,
    now: datetime | None = None,
) -> DataFrame:
    """Return the top markets as ``rank, market_id, title, change, latest``, breaking ties by ascending id."""
    changes_df = compute_market_changes(facts, ranking, now)
    titled_df = join_market(changes_df, dim_market).select(
        "market_id", "title", "change", "latest"
    )
    return top_k(titled_df, ranking.size, [F.desc("change"), "market_id"])


def rank_outcomes(
    star: StarSchema[DataFrame],
    ranking: Ranking = TOP_PROBABILITY_24H,
    now: datetime | None = None,
) -> DataFrame:
    """Return the top outcomes by probability range. Multiple outcomes of the same market may appear."""
    ranges_df = compute_outcome_ranges(star.fact_outcome_snapshot, ranking.hours, now)
    labelled_df = join_outcome_star(
        ranges_df, star.dim_market, star.dim_outcome
    ).select(
        "market_id",
        "outcome_id",
        "title",
        "outcome_label",
        F.col("prob_range").alias("change"),
    )
    return top_k(
        labelled_df,
        ranking.size,
        [F.desc_nulls_last("change"), "market_id", "outcome_id"],
    )


def most_active_markets(
    dim_market: DataFrame, size: int = MOST_ACTIVE_SIZE
) -> DataFrame:
    """Return the most recently updated active markets."""
    active_df = dim_market.filter("active").select(
        "market_id", tidy_title(), "updated_at"
    )
    return top_k(active_df, size, [F.desc_nulls_last("updated_at"), "market_id"])


def _filter_latest_partitions(facts: DataFrame, size: int) -> DataFrame:
    """Prune to the latest date partitions, doubling their number until they contain at least ``size`` rows."""
    partition_values = re.findall(
        f"/{FACT_PARTITION}=([0-9-]+)/", " ".join(facts.inputFiles())
    )
    partition_dates = sorted(map(date.fromisoformat, set(partition_values)))
    num_partitions = 1
    while num_partitions < len(partition_dates):
        recent_df = facts.filter(
            F.col(FACT_PARTITION) >= partition_dates[-num_partitions]
        )
        if recent_df.limit(size).count() == size:
            return recent_df
        num_partitions *= 2
    return facts


def get_recent_snapshots(facts: DataFrame, size: int = 10) -> DataFrame:
    """Return the most recent market facts. For a warehouse table, only the latest date partitions are scanned."""
    if FACT_PARTITION in facts.columns:
        facts = _filter_latest_partitions(facts, size)
    measures_df = facts.select("market_id", "snapshot_ts", "volume", "liquidity")
    return top_k(measures_df, size, [F.desc("snapshot_ts"), "market_id"])


def ranking_settings(rankings: Sequence[Ranking]) -> Column:
    """Convert ``rankings`` to a literal array of structs with the same fields."""
    return F.array(
        *(
            F.struct(
                *(F.lit(value).alias(key) for key, value in ranking._asdict().items())
            )
            for ranking in rankings
        )
    )


def _compute_market_rankings(
    star: StarSchema[DataFrame], rankings: Sequence[Ranking], now: datetime | None
) -> DataFrame:
    """Compute the :func:`rank_markets` result for each of ``rankings`` in a single pass over the facts."""
    ranges_df = compute_market_ranges(
        star.fact_market_snapshot,
        [(ranking.measure, ranking.hours) for ranking in rankings],
        now,
    )
    max_size = max(ranking.size for ranking in rankings)
    titled_df = join_market(ranges_df, star.dim_market)
    ranked_df = top_k_per_group(
        titled_df,
        ["measure", "window_hours"],
        max_size,
        [F.desc("change"), "market_id"],
    )
    ranking_col = F.col("ranking")
    return (
        ranked_df.withColumn("ranking", F.explode(ranking_settings(rankings)))
        .filter(
            (ranking_col["measure"] == F.col("measure"))
            & (ranking_col["hours"] == F.col("window_hours"))
        )
        .filter(F.col("rank") <= ranking_col["size"])
        .select(
            ranking_col["name"].alias("report"),
            "rank",
            "market_id",
            "title",
            "change",
            F.col("high").alias("latest"),
        )
    )


def compute_all_rankings(
    star: StarSchema[DataFrame], now: datetime | None = None
) -> DataFrame:
    """Return the seven standard rankings as ``report, rank, market_id, title, change, latest, updated_at``."""
    outcomes_df = rank_outcomes(star, now=now).select(
        F.lit(TOP_PROBABILITY_24H.name).alias("report"),
        "rank",
        "market_id",
        "title",
        "change",
    )
    active_df = most_active_markets(star.dim_market).withColumn(
        "report", F.lit(MOST_ACTIVE)
    )
    return (
        _compute_market_rankings(star, MARKET_RANKINGS, now)
        .unionByName(outcomes_df, allowMissingColumns=True)
        .unionByName(active_df, allowMissingColumns=True)
    )


def ranked_report(
    rankings_df: DataFrame, max_rows: int = MAX_DISPLAY_ROWS
) -> DataFrame:
    """Format the output of :func:`compute_all_rankings` for display, keeping up to ``max_rows`` per ranking.

    Adds a formatted ``line`` and ``total``, the ranking's row count before truncation.
    """

    def prefix_label(label: str, text: Column) -> Column:
        return F.concat(F.lit(f"{label} "), text)

    def format_number(col_name: str) -> Column:
        return F.call_function("format_number", F.col(col_name), F.lit("0.##########"))

    line = F.concat_ws(
        " | ",
        F.concat_ws(". ", "rank", "title"),
        prefix_label("change", format_number("change")),
        prefix_label("latest", format_number("latest")),
        prefix_label("updated", to_iso_text("updated_at")),
    )
    return (
        rankings_df.withColumn(
            "title", F.coalesce(null_if_empty(F.col("title")), "market_id")
        )
        .withColumn("total", F.max("rank").over(Window.partitionBy("report")))
        .filter(F.col("rank") <= max_rows)
        .withColumn("line", line)
    )
