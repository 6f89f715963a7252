"""Match news items to lists, markets and teams by case-insensitive substring search on headlines."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import let
from marketlake.functions.times import epoch_hour, rss_date_to_iso, from_iso_text
from marketlake.operators import teams
from marketlake.operators.rankings import filter_valid_measure
from marketlake.operators.series import with_epoch_hour
from marketlake.operators.skew import join_skewed
from marketlake.operators.substrings import find_substrings
from marketlake.operators.terms import (
    HEADLINE_RULES,
    collect_terms_per_list,
    extract_terms,
)
from marketlake.operators.topk import top_k_per_group
from marketlake.session import checkpoint
from marketlake.sources.feeds import items_of

# Limits on the items considered from the top of a feed, and on the items selected from those.
MAX_CANDIDATE_ITEMS = 40
MAX_SELECTED_ITEMS = 8


def select_matching_items(
    items: Column, terms: Column, limit: int = MAX_SELECTED_ITEMS
) -> Column:
    """Select the first ``limit`` items whose title contains any of ``terms``, or the first items if none match.

    Adds ``matched`` and ``rank`` to each item. Matches are never padded with non-matching items.
    """

    def flag_match(item: Column) -> Column:
        is_match = let(
            F.lower(item["title"]),
            lambda title: F.exists(terms, lambda term: title.contains(F.lower(term))),
        )
        return item.withField("matched", is_match.eqNullSafe(True))

    def select_matches_or_all(flagged_items: Column) -> Column:
        matches = F.filter(flagged_items, lambda item: item["matched"])
        return F.when(
            F.array_contains(flagged_items["matched"], True), matches
        ).otherwise(flagged_items)

    selected = F.slice(
        let(F.transform(items, flag_match), select_matches_or_all), 1, limit
    )
    return F.transform(selected, lambda item, index: item.withField("rank", index + 1))


def match_news(
    feeds: DataFrame, lists: DataFrame, limit: int = MAX_SELECTED_ITEMS
) -> DataFrame:
    """Return each feed fetch's headlines that mention a team in its ``list_id``, or its first items if none do."""
    parsed = feeds.select(
        "feed_id", "list_id", items_of(F.col("xml"), MAX_CANDIDATE_ITEMS).alias("items")
    )
    return (
        join_skewed(
            parsed, collect_terms_per_list(lists, HEADLINE_RULES), ["list_id"], "left"
        )
        .select(
            "feed_id",
            F.inline(select_matching_items(F.col("items"), F.col("terms"), limit)),
        )
        .select("feed_id", "rank", "pos", "title", "url", "published", "matched")
    )


def _explode_feed_items(feeds: DataFrame) -> DataFrame:
    """Return one row per item that has a URL. ``first_in_feed`` is false for repeats of a URL within a feed.

    The flag is computed before exploding, so counting a story's feeds needs no extra shuffle.
    """
    fields = ("url", "pos", "title", "published")
    sortable_items = F.transform(
        items_of(F.col("xml")),
        lambda item: F.struct(*(item[name].alias(name) for name in fields)),
    )

    def flag_first_occurrence(item: Column, index: Column) -> Column:
        return item.withField(
            "first_in_feed", ~item["url"].eqNullSafe(F.get("items", index - 1)["url"])
        )

    return (
        feeds.withColumn("items", F.sort_array(sortable_items))
        .select(
            "feed_id",
            "fetched_at",
            "source",
            F.inline(F.transform("items", flag_first_occurrence)),
        )
        .filter(F.col("url") != "")
    )


def build_news_archive(feeds: DataFrame) -> DataFrame:
    """Deduplicate stories by URL, keeping each one's first appearance, latest headline and fetch count."""
    stories = (
        _explode_feed_items(feeds)
        .withColumn(
            "appearance",
            F.struct("fetched_at", "feed_id", "pos", "title", "source", "published"),
        )
        .groupBy("url")
        .agg(
            F.min("appearance").alias("first"),
            F.max("appearance")["title"].alias("latest_title"),
            F.count_if("first_in_feed").alias("fetches"),
        )
        .withColumn("published", rss_date_to_iso(F.col("first.published")))
    )
    return stories.select(
        "url",
        "first.title",
        "latest_title",
        "first.source",
        from_iso_text(F.col("published")).alias("published_at"),
        F.col("first.fetched_at").alias("first_fetched_at"),
        "fetches",
    )


def link_news_to_markets(
    dim_market: DataFrame, stories: DataFrame, limit: int = MAX_SELECTED_ITEMS
) -> DataFrame:
    """For each market, return the latest archived ``stories`` whose headline contains any of its terms."""
    term = F.explode(extract_terms(F.array("title", "question"), HEADLINE_RULES))
    terms = dim_market.select("market_id", term.alias("term"))
    needles = checkpoint(terms.select("market_id", F.lower("term").alias("needle")))
    stories = checkpoint(stories.select("url", "title", "first_fetched_at"))

    latest_first = [F.desc("first_fetched_at"), "url"]
    matches = find_substrings(
        stories.select("url", "first_fetched_at", F.lower("title").alias("text")),
        needles,
    )
    # A market's latest stories are always among the latest for its terms. Taking the top k per term first
    # avoids a join explosion for teams with many markets and many stories.
    top_per_term = (
        top_k_per_group(matches, ["needle"], limit, latest_first)
        .drop("rank")
        .join(stories.select("url", "title"), "url")
    )
    links = (
        needles.join(top_per_term, "needle")
        .drop("needle")
        .repartition("market_id")
        .distinct()
    )
    return top_k_per_group(links, ["market_id"], limit, latest_first).select(
        "market_id", "rank", "url", "title", "first_fetched_at"
    )


def compute_news_price_impact(
    stories: DataFrame, dim_outcome: DataFrame, outcome_facts: DataFrame, hours: int = 3
) -> DataFrame:
    """For each story and team it mentions, compare the team's win probability at publication and ``hours`` later.

    Averages cover the team's matches that have a probability in both hours. They are pre-aggregated by team
    and hour to avoid a many-to-many join between stories and matches.
    """
    outcome_keys = ["market_id", "outcome_id"]
    sides = checkpoint(
        teams.explode_match_sides(teams.matches(dim_outcome)).select(
            *outcome_keys, "team"
        )
    )
    horizon_window = (
        Window.partitionBy(*outcome_keys).orderBy("hour").rangeBetween(hours, hours)
    )
    price_changes = (
        with_epoch_hour(filter_valid_measure(outcome_facts, "probability"))
        .join(sides, outcome_keys)
        .withColumn("later", F.max("probability").over(horizon_window))
        .filter(F.col("later").isNotNull())
        .groupBy("team", "hour")
        .agg(
            F.count("*").alias("matches"),
            F.avg("probability").alias("probability_before"),
            F.avg("later").alias("probability_after"),
            F.count_if(F.col("later") > F.col("probability")).alias("risen"),
        )
        .withColumn("needle", F.lower("team"))
    )
    headlines = checkpoint(
        stories.select("url", "published_at", F.lower("title").alias("text"))
    )
    mentions = find_substrings(
        headlines.dropna(subset="published_at"),
        sides.select(F.lower("team").alias("needle")),
    )
    return (
        mentions.withColumn("hour", epoch_hour("published_at"))
        .join(price_changes, ["needle", "hour"])
        .select(
            "url",
            "team",
            "published_at",
            "matches",
            "probability_before",
            "probability_after",
            "risen",
        )
    )
