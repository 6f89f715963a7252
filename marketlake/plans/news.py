"""Queries on news feeds and the teams they mention."""

from pyspark.sql import DataFrame, SparkSession

from marketlake.functions.numbers import decimals_to_doubles
from marketlake.operators import news, terms
from marketlake.sources import feeds
from marketlake.sources.tables import read_for_parsing, read_table


def feed_items(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Return the first ``limit`` items of each fetched RSS document, with their positions."""
    items = feeds.explode_feed_items(
        read_for_parsing(spark, data_dir, "news_feeds"), limit
    )
    return items.select("feed_id", "pos", "title", "url", "published", "source")


def team_terms(
    spark: SparkSession, data_dir: str, rules: terms.TermRules = terms.SEARCH_RULES
) -> DataFrame:
    """Extract candidate team names from each list of market titles."""
    return terms.explode_team_terms(read_table(spark, data_dir, "title_lists"), rules)


def news_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one news search query for each list of markets."""
    return terms.build_news_search_queries(read_table(spark, data_dir, "title_lists"))


def match_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetched feed's headlines that mention a team in its title list, falling back to its first items."""
    return news.match_news(
        read_for_parsing(spark, data_dir, "news_feeds"),
        read_table(spark, data_dir, "title_lists"),
    )


def news_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate overlapping fetches into one row per story."""
    return news.build_news_archive(read_for_parsing(spark, data_dir, "news_feeds"))


def market_news_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each market to the eight latest stories that mention one of its teams."""
    return news.link_news_to_markets(
        read_table(spark, data_dir, "dim_market"), news_archive(spark, data_dir)
    )


def news_price_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how a team's win probability changed in the three hours after a headline mentioned it."""
    outcomes = read_table(spark, data_dir, "dim_outcome")
    facts = read_table(spark, data_dir, "fact_outcome_snapshot")
    return decimals_to_doubles(
        news.compute_news_price_impact(news_archive(spark, data_dir), outcomes, facts)
    )
