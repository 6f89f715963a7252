"""Answer a question log in batch.

An answer depends only on the question's route and ``wants_news`` flag, so each possible answer is computed
once and joined to the questions.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import once
from marketlake.operators import news, questions, rankings
from marketlake.operators.terms import HEADLINE_RULES, extract_terms
from marketlake.session import checkpoint
from marketlake.sources.feeds import items_of
from marketlake.sources.warehouse import StarSchema

# Number of most recent feeds to parse first. Older feeds are parsed only if none of these has items.
_MAX_CANDIDATE_FEEDS = 16


def latest_feed_items(feeds: DataFrame) -> Column:
    """Return the first items of the latest non-empty feed as an array, or null if no feed is readable."""
    latest_first = [F.desc("fetched_at"), F.desc("feed_id")]

    def find_latest_readable(candidates: DataFrame) -> DataFrame:
        parsed = candidates.withColumn(
            "items", once(items_of(F.col("xml"), news.MAX_CANDIDATE_ITEMS))
        )
        return checkpoint(
            parsed.filter(F.size("items") > 0)
            .orderBy(*latest_first)
            .limit(1)
            .select("items")
        )

    latest_feed = find_latest_readable(
        feeds.orderBy(*latest_first).limit(_MAX_CANDIDATE_FEEDS)
    )
    return (
        find_latest_readable(feeds) if latest_feed.isEmpty() else latest_feed
    ).scalar()


def route_answers(ranked: DataFrame, feeds: DataFrame) -> DataFrame:
    """Return one row for each of the ten routes, with its answer in the ``markets`` and ``news`` arrays.

    ``markets`` holds the route's sorted rows from ``ranked``, the output of :func:`rankings.compute_all_rankings`.
    ``news`` is selected from the latest readable feed based on the teams in those markets' titles.
    """
    routes = ranked.sparkSession.tvf.explode(F.lit(list(questions.ROUTES))).toDF(
        "route"
    )
    sorted_rows = F.array_sort(F.collect_list(F.struct(*ranked.drop("report").columns)))
    markets = ranked.groupBy(F.col("report").alias("route")).agg(
        sorted_rows.alias("markets")
    )
    return (
        routes.join(markets, "route", "left")
        .withColumn("markets", F.coalesce("markets", F.array()))
        .withColumns(
            {
                "terms": extract_terms(F.col("markets.title"), HEADLINE_RULES),
                "items": latest_feed_items(feeds),
            }
        )
        .withColumn(
            "news",
            F.coalesce(
                news.select_matching_items(F.col("items"), F.col("terms")), F.array()
            ),
        )
        .select("route", "markets", "news")
    )


def answer_questions(
    question_log: DataFrame,
    star: StarSchema[DataFrame],
    feeds: DataFrame,
    now: datetime | None = None,
) -> DataFrame:
    """Return the answer rows for each question as of ``now``.

    ``kind`` is ``market`` for ranking rows and ``news`` for the headlines added when a question asks for news. A
    question with neither gets a single ``none`` row. Unreadable feeds only result in fewer news rows.
    """

    def build_answer_row(
        kind: str,
        pos: Column,
        title: Column | None = None,
        change: Column | None = None,
    ) -> Column:
        fields = {"kind": kind, "pos": pos, "title": title, "change": change}
        return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))

    top_markets = F.slice("markets", 1, rankings.MAX_DISPLAY_ROWS)
    answers = route_answers(rankings.compute_all_rankings(star, now), feeds).select(
        "route",
        F.transform(
            top_markets,
            lambda row: build_answer_row(
                "market", row["rank"], row["title"], row["change"]
            ),
        ).alias("markets"),
        F.transform(
            "news", lambda item: build_answer_row("news", item["rank"], item["title"])
        ).alias("news"),
    )
    answer_rows = F.when(F.col("wants_news"), F.concat("markets", "news")).otherwise(
        F.col("markets")
    )
    rows_or_placeholder = F.when(F.size(answer_rows) > 0, answer_rows).otherwise(
        F.array(build_answer_row("none", F.lit(0)))
    )
    return (
        questions.routed(question_log, "wants_news")
        # Small enough to broadcast: ten routes with at most 15 markets and 8 headlines each.
        .join(F.broadcast(answers), "route")
        .select("question_id", "route", F.inline(rows_or_placeholder))
        .select("question_id", "kind", "pos", "route", "title", "change")
    )
