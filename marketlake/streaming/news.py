"""Tables of news stories and the markets they mention, maintained from a stream of overlapping feed fetches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlake.functions.times import add_hours, utc_date
from marketlake.operators import task_sizes
from marketlake.operators.rankings import DAY
from marketlake.operators.skew import join_skewed
from marketlake.operators.substrings import find_substrings
from marketlake.operators.terms import HEADLINE_RULES, extract_terms
from marketlake.schemas import TIMESTAMP, STRING, struct
from marketlake.session import BROADCAST_ROWS
from marketlake.sources.feeds import explode_feed_items
from marketlake.sources.files import Location
from marketlake.sources.keyed_table import KeyedTable
from marketlake.sources.warehouse import FACT_PARTITION
from marketlake.streaming.runner import (
    PARTITION_DAY,
    filing_day,
    build_staged_update_writer,
    build_update_writer,
    start,
    with_arrival_time,
)

STORIES = struct(source=STRING, url=STRING, first_fetched_at=TIMESTAMP, title=STRING)
LINKS = struct(
    url=STRING, market_id=STRING, title=STRING, first_fetched_at=TIMESTAMP, term=STRING
)


def stories_table(spark: SparkSession, location: str) -> KeyedTable:
    return KeyedTable(
        Location(spark, str(location)), STORIES, ["source", "url"], PARTITION_DAY
    )


def deduplicate_stories(
    feeds: DataFrame, key: Sequence[str] = ("source", "url")
) -> DataFrame:
    """Deduplicate stories by ``key``, keeping the timestamp and title of the earliest fetch."""
    first_fetch = F.min(F.struct("fetched_at", "feed_id", "pos", "title"))
    items = explode_feed_items(feeds.select("source", "fetched_at", "feed_id", "xml"))
    by_story = with_arrival_time(items).filter(F.col("url") != "").groupBy(*key)
    agg_exprs = [
        first_fetch["fetched_at"].alias("first_fetched_at"),
        first_fetch["title"].alias("title"),
    ]
    return by_story.agg(*agg_exprs, filing_day("fetched_at"))


def keep_stories(
    feeds: DataFrame, checkpoint_location: str, location: str, every: str | None = None
) -> StreamingQuery:
    """Maintain one row per story at ``location``. A late-arriving fetch can move ``first_fetched_at`` earlier."""
    table = stories_table(feeds.sparkSession, location)
    return start(
        build_update_writer(deduplicate_stories(feeds), table.upsert),
        checkpoint_location,
        every,
    )


def _get_daily_snapshot_bounds(facts: DataFrame, stories: DataFrame) -> DataFrame:
    """Return each market's ``first`` snapshot time on each story ``day``, and its ``last`` on the previous day."""
    snapshot_date = (
        F.col(FACT_PARTITION)
        if FACT_PARTITION in facts.columns
        else utc_date("snapshot_ts")
    )
    required_dates = (
        stories.select(F.explode(F.array("day", F.col("day") - 1))).distinct().collect()
    )
    filtered_facts = facts.filter(
        snapshot_date.isin([day for (day,) in required_dates])
    )
    is_same_day = F.col("day") == snapshot_date
    return (
        filtered_facts.withColumn(
            "day", F.explode(F.array(snapshot_date, snapshot_date + 1))
        )
        .groupBy("market_id", "day")
        .agg(
            F.min(F.when(is_same_day, F.col("snapshot_ts"))).alias("first"),
            F.max(F.when(~is_same_day, F.col("snapshot_ts"))).alias("last"),
        )
    )


def _extract_market_terms(markets: DataFrame) -> DataFrame:
    """Return one row per market and ``term``, with its lowercase form (``needle``) and preceding terms (``earlier``)."""
    exploded_terms = F.posexplode(
        extract_terms(F.array("title", "question"), HEADLINE_RULES)
    ).alias("place", "term")
    ordered_terms = F.array_distinct(
        F.array_sort(F.collect_list(F.struct("place", "term")))["term"]
    )
    market_terms = (
        markets.select("market_id", exploded_terms)
        .groupBy("market_id")
        .agg(ordered_terms.alias("terms"))
    )
    return market_terms.select(
        "*", F.posexplode("terms").alias("place", "term")
    ).select(
        "market_id",
        "term",
        F.lower("term").alias("needle"),
        F.slice("terms", 1, F.col("place")).alias("earlier"),
    )


def link_stories_to_open_markets(
    stories: DataFrame, dim_market: DataFrame, facts: DataFrame
) -> DataFrame:
    """Join ``stories`` to the open markets their titles mention, adding ``market_id`` and its first matching ``term``.

    A market is open if its status flags say so and it has a fact in the 24 hours up to the story. The join key is
    term and day, which avoids pairing all of a team's historical markets with all of its stories. Links can far
    outnumber both inputs, so the first matching term is selected by a row-level filter rather than a sort or aggregation.
    """
    dated_stories = stories.withColumn("day", utc_date("first_fetched_at"))
    snapshot_bounds = _get_daily_snapshot_bounds(facts, dated_stories)
    active_markets = dim_market.filter(
        "active AND closed IS NOT TRUE AND archived IS NOT TRUE"
    )
    terms = _extract_market_terms(
        active_markets.join(snapshot_bounds, "market_id", "left_semi")
    )

    matches = find_substrings(
        stories.select("url", F.lower("title").alias("text")), terms
    ).join(dated_stories, "url")
    story_ts = F.col("first_fetched_at")
    is_open = (F.col("first") <= story_ts) | (
        F.col("last") >= add_hours(story_ts, -DAY)
    )
    is_first_match = ~F.exists(
        "earlier", lambda term: F.lower("title").contains(F.lower(term))
    )
    links = join_skewed(
        matches, terms.join(snapshot_bounds, "market_id"), ["needle", "day"]
    ).filter(is_open & is_first_match)
    return links.select("url", "market_id", "term", *stories.drop("url").columns)


def links_table(spark: SparkSession, location: str) -> KeyedTable:
    return KeyedTable(
        Location(spark, str(location)), LINKS, ["url", "market_id"], PARTITION_DAY
    )


def _exclude_story_links(links: DataFrame, stories: DataFrame) -> DataFrame:
    """Anti-join ``links`` with ``stories`` on URL, using a hash join to avoid sorting the much larger ``links``."""
    urls, story_count = stories.select("url"), stories.count()
    if story_count <= BROADCAST_ROWS:
        return links.join(urls.hint("broadcast"), "url", "left_anti")
    links, urls = (
        task_sizes.repartition_by_key(df, ["url"], story_count) for df in (links, urls)
    )
    return links.join(urls.hint("shuffle_hash"), "url", "left_anti")


def keep_news_links(
    feeds: DataFrame,
    checkpoint_location: str,
    location: str,
    dim_market: DataFrame,
    facts: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the output of :func:`link_stories_to_open_markets` at ``location``.

    A late-arriving fetch with an earlier timestamp replaces the links of its stories.
    """
    table = links_table(feeds.sparkSession, location)

    def replace_links(updates: DataFrame) -> None:
        partitions = table.partitions_of(updates)
        unchanged = _exclude_story_links(table.read(partitions), updates)
        table.replace(
            partitions,
            unchanged.unionByName(
                link_stories_to_open_markets(updates, dim_market, facts)
            ),
        )

    return start(
        build_staged_update_writer(deduplicate_stories(feeds, ["url"]), replace_links),
        checkpoint_location,
        every,
    )
