"""Queries for market and outcome rankings and their intermediate steps."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.numbers import decimals_to_doubles
from marketlake.operators import rankings
from marketlake.operators.adhoc import run_query
from marketlake.operators.backlog import rank_with_backlog
from marketlake.operators.lake_health import filter_completed_hours
from marketlake.operators.rankings import DAY, WEEK, Ranking
from marketlake.plans.settings import LAKE_NOW, WAREHOUSE_NOW
from marketlake.sources.tables import read_table
from marketlake.sources.warehouse import read_star_schema

FAVOURED_OUTCOMES = """
    SELECT outcome.outcome_label,
           count(DISTINCT price.market_id) AS markets,
           count(*) AS snapshots,
           CAST(max(fact.liquidity) AS DOUBLE) AS max_liquidity
    FROM fact_outcome_snapshot AS price
    JOIN fact_market_snapshot AS fact ON fact.market_id = price.market_id AND fact.snapshot_ts = price.snapshot_ts
    JOIN dim_market AS market ON market.market_id = price.market_id
    JOIN dim_outcome AS outcome ON outcome.outcome_id = price.outcome_id
    WHERE market.active AND price.probability >= 0.5
    GROUP BY outcome.outcome_label
    ORDER BY snapshots DESC, outcome_label
"""


def _top_markets(
    spark: SparkSession,
    data_dir: str,
    ranking: Ranking,
    change_name: str,
    now: datetime,
) -> DataFrame:
    facts = read_table(spark, data_dir, "fact_market_snapshot")
    dim_market = read_table(spark, data_dir, "dim_market")
    renames = {"change": change_name, "latest": f"{ranking.measure}_latest"}
    return decimals_to_doubles(
        rankings.rank_markets(facts, dim_market, ranking, now)
    ).withColumnsRenamed(renames)


def top_volume_24h(
    spark: SparkSession, data_dir: str, now: datetime = WAREHOUSE_NOW
) -> DataFrame:
    """Return the top five markets by volume traded in the last 24 hours."""
    return _top_markets(spark, data_dir, rankings.TOP_VOLUME_24H, "volume_24h", now)


def top_volume_default(
    spark: SparkSession, data_dir: str, now: datetime = WAREHOUSE_NOW
) -> DataFrame:
    """Return the top ten markets by volume traded in the last 24 hours, for questions that specify no period."""
    return _top_markets(spark, data_dir, rankings.TOP_VOLUME_DEFAULT, "volume_24h", now)


def top_volume_7d(
    spark: SparkSession, data_dir: str, now: datetime = WAREHOUSE_NOW
) -> DataFrame:
    """Return the top five markets by volume traded in the last seven days."""
    return _top_markets(spark, data_dir, rankings.TOP_VOLUME_7D, "volume_7d", now)


def top_liquidity_change_24h(
    spark: SparkSession, data_dir: str, now: datetime = WAREHOUSE_NOW
) -> DataFrame:
    """Return the top ten markets by liquidity change in the last 24 hours."""
    return _top_markets(
        spark, data_dir, rankings.TOP_LIQUIDITY_24H, "liquidity_change_24h", now
    )


def top_liquidity_change_7d(
    spark: SparkSession, data_dir: str, now: datetime = WAREHOUSE_NOW
) -> DataFrame:
    """Return the top ten markets by liquidity change in the last seven days."""
    return _top_markets(
        spark, data_dir, rankings.TOP_LIQUIDITY_7D, "liquidity_change_7d", now
    )


def top_probability_change_24h(
    spark: SparkSession, data_dir: str, now: datetime = WAREHOUSE_NOW
) -> DataFrame:
    """Return the top ten outcomes by probability change in the last 24 hours."""
    top_outcomes = rankings.rank_outcomes(read_star_schema(spark, data_dir), now=now)
    return decimals_to_doubles(top_outcomes).withColumnRenamed(
        "change", "prob_change_24h"
    )


def most_active_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty most recently updated active markets."""
    return rankings.most_active_markets(read_table(spark, data_dir, "dim_market"))


def recent_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest market snapshots as a data freshness check."""
    return decimals_to_doubles(
        rankings.get_recent_snapshots(
            read_table(spark, data_dir, "fact_market_snapshot")
        )
    )


def market_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the markets in the warehouse."""
    return read_table(spark, data_dir, "dim_market").agg(F.count("*").alias("markets"))


def ranked_report(
    spark: SparkSession, data_dir: str, now: datetime = WAREHOUSE_NOW
) -> DataFrame:
    """Combine all seven rankings into one table of numbered, formatted report lines."""
    return decimals_to_doubles(
        rankings.ranked_report(
            rankings.compute_all_rankings(read_star_schema(spark, data_dir), now)
        )
    )


def lake_to_weekly_ranking(
    spark: SparkSession,
    data_dir: str,
    now: datetime = LAKE_NOW,
    hours: int = WEEK,
    size: int = 5,
) -> DataFrame:
    """Return the top markets by weekly volume, including completed hourly lake partitions not yet loaded."""
    backlog = filter_completed_hours(
        read_table(spark, data_dir, "raw_markets"),
        read_table(spark, data_dir, "lake_markers"),
    )
    facts = read_table(spark, data_dir, "fact_market_snapshot")
    dim_market = read_table(spark, data_dir, "dim_market")
    top_markets = rank_with_backlog(
        facts,
        dim_market,
        backlog,
        rankings.TOP_VOLUME_7D._replace(hours=hours, size=size),
        now,
    )
    return decimals_to_doubles(top_markets).withColumnsRenamed(
        {"change": "volume_7d", "latest": "volume_latest"}
    )


def adhoc_sql(
    spark: SparkSession, data_dir: str, query: str = FAVOURED_OUTCOMES
) -> DataFrame:
    """Run a read-only ad hoc query. The default query lists the favoured outcomes in active markets."""
    return run_query(read_star_schema(spark, data_dir), query)


def market_range(
    spark: SparkSession, data_dir: str, now: datetime = WAREHOUSE_NOW
) -> DataFrame:
    """Compute each market's low, high and change in volume and liquidity over the last day and week."""
    windows = [
        (measure, hours) for measure in ("volume", "liquidity") for hours in (DAY, WEEK)
    ]
    return decimals_to_doubles(
        rankings.compute_market_ranges(
            read_table(spark, data_dir, "fact_market_snapshot"), windows, now
        )
    )


def outcome_range(
    spark: SparkSession, data_dir: str, now: datetime = WAREHOUSE_NOW
) -> DataFrame:
    """Compute each outcome's probability range and net change over the last day."""
    return decimals_to_doubles(
        rankings.compute_outcome_ranges(
            read_table(spark, data_dir, "fact_outcome_snapshot"), DAY, now
        )
    )


def trailing_window(
    spark: SparkSession, data_dir: str, now: datetime = WAREHOUSE_NOW
) -> DataFrame:
    """Return the market facts in the trailing window used by the weekly rankings."""
    weekly_facts = rankings.filter_trailing_window(
        read_table(spark, data_dir, "fact_market_snapshot"), WEEK, now
    )
    return decimals_to_doubles(
        weekly_facts.select("snapshot_ts", "market_id", "volume", "liquidity")
    )


def valid_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market facts with a valid volume for ranking."""
    valid_facts = rankings.filter_valid_measure(
        read_table(spark, data_dir, "fact_market_snapshot"), "volume"
    )
    return decimals_to_doubles(valid_facts.select("snapshot_ts", "market_id", "volume"))


def display_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's display titles for the change rankings and the active markets list."""
    titles = [rankings.display_title(), rankings.tidy_title().alias("tidy_title")]
    return read_table(spark, data_dir, "dim_market").select("market_id", *titles)


def join_market(
    spark: SparkSession, data_dir: str, now: datetime = WAREHOUSE_NOW
) -> DataFrame:
    """Join each market's volume traded in the last seven days to its title from ``dim_market``."""
    ranges = rankings.compute_market_ranges(
        read_table(spark, data_dir, "fact_market_snapshot"), [("volume", WEEK)], now
    )
    joined = rankings.join_market(ranges, read_table(spark, data_dir, "dim_market"))
    return decimals_to_doubles(
        joined.select("market_id", "title", F.col("change").alias("volume_7d"))
    )


def join_outcome_star(
    spark: SparkSession, data_dir: str, now: datetime = WAREHOUSE_NOW
) -> DataFrame:
    """Join each outcome's 24-hour probability range to its market title and label from the dimension tables."""
    star = read_star_schema(spark, data_dir)
    ranges = rankings.compute_outcome_ranges(star.fact_outcome_snapshot, DAY, now)
    joined = rankings.join_outcome_star(ranges, star.dim_market, star.dim_outcome)
    return decimals_to_doubles(
        joined.select("market_id", "outcome_id", "title", "outcome_label", "prob_range")
    )
