"""Rule-based intent classification for chat questions in Spanish or English.

Rules match substrings of the lower-cased text. Matching is accent-sensitive, and text is not Unicode-normalised.
"""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import lookup, once
from marketlake.functions.text import (
    SPACE,
    WORD_END,
    WORD_START,
    contains_any,
    squeeze,
    strip,
)
from marketlake.operators import rankings

NEWS_ONLY = "news_only"
SMALL_TALK = "small_talk"
UNMATCHED = "unmatched"
RANKING_ROUTES = (
    *(ranking.name for ranking in rankings.MARKET_RANKINGS),
    rankings.TOP_PROBABILITY_24H.name,
    rankings.MOST_ACTIVE,
)
ROUTES = (NEWS_ONLY, SMALL_TALK, *RANKING_ROUTES, UNMATCHED)

# Keywords for each topic and time period.
NEWS_KEYWORDS = ("noticia", "news", "hltv")
LIQUIDITY_KEYWORDS = ("liquidez", "liquidity")
CHANGE_KEYWORDS = ("cambio", "change")
MORE_KEYWORDS = ("más", "mas")
MOST_ACTIVE_KEYWORDS = ("más activo", "mas activo")
ACTIVE_NOW_KEYWORD = "activos actualmente"
ACTIVE_KEYWORDS = (
    *MOST_ACTIVE_KEYWORDS,
    "mercado activos",
    "mercados activos",
    ACTIVE_NOW_KEYWORD,
)
ANALYTICS_KEYWORDS = (
    "volume",
    "probabilidad",
    *LIQUIDITY_KEYWORDS,
    *MOST_ACTIVE_KEYWORDS,
    ACTIVE_NOW_KEYWORD,
    "mercados con mayor",
)
DAY_KEYWORDS = ("24", "últim", "ultim")
WEEK_KEYWORDS = ("semana", "7")

# Small talk phrases by category, and the punctuation ignored when matching them.
_GREETINGS = ("hola", "hi", "hello", "hey", "buenas")
SMALL_TALK_PHRASES = {
    "thanks": ("gracias", "muchas gracias", "thanks", "thank you"),
    "farewell": ("adiós", "adios", "chao", "bye", "hasta luego", "nos vemos"),
    "acknowledgement": ("ok", "vale", "genial", "perfecto"),
    "greeting": (
        *_GREETINGS,
        *map(
            " ".join,
            product(_GREETINGS, ("cómo", "como"), ("estás", "estas", "te va", "va")),
        ),
        *("buenos días", "buenos dias", "buenas tardes", "buenas noches"),
        *("qué tal", "que tal", "cómo estás", "como estás", "como estas"),
    ),
    "other": ("cómo estas",),
}
_PUNCTUATION = r"¡!¿?.…,:;'\-"


def wants_news(text: Column) -> Column:
    return contains_any(text, NEWS_KEYWORDS)


def is_news_only(text: Column) -> Column:
    return (
        wants_news(text)
        & ~contains_any(text, ANALYTICS_KEYWORDS)
        & ~text.rlike(f"prob{WORD_END}")
    )


def _asks_liquidity_change(text: Column) -> Column:
    return contains_any(text, LIQUIDITY_KEYWORDS) & contains_any(text, CHANGE_KEYWORDS)


def _has_words(text: Column, prefix: str, suffix_pattern: str = "") -> Column:
    # Check the substring first: it is far cheaper than the regex and rarely matches.
    return text.contains(prefix) & text.rlike(
        f"{WORD_START}{prefix}{suffix_pattern}{WORD_END}"
    )


def classify_small_talk(text: Column) -> Column:
    """Return the small talk category that matches the whole text, ``other`` if it is blank, or null otherwise."""
    phrase_to_kind = {
        phrase: kind
        for kind, phrases in SMALL_TALK_PHRASES.items()
        for phrase in phrases
    }
    normalized = F.trim(F.regexp_replace(text, f"[{_PUNCTUATION}{SPACE}]+", " "))
    return F.when(strip(text) == "", "other").otherwise(
        lookup(phrase_to_kind, normalized)
    )


def route(text: Column) -> Column:
    """Return the route for the text: news only, small talk, one of the seven rankings, or unmatched.

    The first matching rule takes precedence, so "última semana" is routed to the 24-hour ranking.
    """
    mentions_day = contains_any(text, DAY_KEYWORDS)
    mentions_week = contains_any(text, WEEK_KEYWORDS)
    asks_volume = text.contains("volumen")
    asks_liquidity = _asks_liquidity_change(text)
    return (
        F.when(is_news_only(text), NEWS_ONLY)
        .when(classify_small_talk(text).isNotNull(), SMALL_TALK)
        .when(asks_volume & mentions_day, rankings.TOP_VOLUME_24H.name)
        .when(
            asks_volume & contains_any(text, MORE_KEYWORDS) & ~mentions_week,
            rankings.TOP_VOLUME_DEFAULT.name,
        )
        .when(asks_volume & mentions_week, rankings.TOP_VOLUME_7D.name)
        .when(text.contains("prob") & mentions_day, rankings.TOP_PROBABILITY_24H.name)
        .when(asks_liquidity & mentions_day, rankings.TOP_LIQUIDITY_24H.name)
        .when(asks_liquidity & mentions_week, rankings.TOP_LIQUIDITY_7D.name)
        .when(
            contains_any(text, MOST_ACTIVE_KEYWORDS)
            | _has_words(text, ACTIVE_NOW_KEYWORD),
            rankings.MOST_ACTIVE,
        )
        .otherwise(UNMATCHED)
    )


def with_normalized_text(question_log: DataFrame) -> DataFrame:
    """Add ``text``, the input to the rules: the lower-cased question, or an empty string if it is null."""
    return question_log.withColumn("text", F.lower(F.coalesce("question", F.lit(""))))


def with_route(question_log: DataFrame) -> DataFrame:
    """Add ``text``, ``route`` and ``wants_news`` to a batch or streaming question log, without deduplicating."""
    text = F.col("text")
    return (
        with_normalized_text(question_log)
        .withColumn("route", once(route(text)))
        .withColumn("wants_news", wants_news(text))
    )


def routed(question_log: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated questions with their ``route`` and any extra ``columns`` from :func:`with_route`.

    Redeliveries are exact duplicates, so they are dropped after routing to avoid shuffling the text.
    """
    return with_route(question_log).select("question_id", "route", *columns).distinct()


def flag_topics(question_log: DataFrame) -> DataFrame:
    """Return deduplicated questions with one flag per topic. The flags are not mutually exclusive."""
    text = F.col("text")
    flags = with_normalized_text(question_log).select(
        "question_id",
        contains_any(text, ACTIVE_KEYWORDS).alias("about_active"),
        (
            _asks_liquidity_change(text)
            & contains_any(text, DAY_KEYWORDS + WEEK_KEYWORDS)
        ).alias("about_liquidity_change"),
        _has_words(text, "volume", "n?").alias("about_volume"),
        wants_news(text).alias("wants_news"),
        is_news_only(text).alias("news_only"),
    )
    return flags.distinct()


def small_talk(question_log: DataFrame) -> DataFrame:
    """Return deduplicated questions with an ``is_small_talk`` flag and the small talk ``kind``."""
    classified = (
        with_normalized_text(question_log)
        .select("question_id", classify_small_talk(F.col("text")).alias("kind"))
        .distinct()
    )
    return classified.select(
        "question_id", F.col("kind").isNotNull().alias("is_small_talk"), "kind"
    )


def find_frequent_unmatched(question_log: DataFrame, one_in: int = 200) -> DataFrame:
    """Return the wordings that account for at least ``1 / one_in`` of unmatched questions, using exact counts."""
    unmatched = with_route(question_log).filter(F.col("route") == UNMATCHED)
    by_wording = unmatched.groupBy(squeeze(F.col("text")).alias("wording"))
    counts = by_wording.agg(F.count_distinct("question_id").alias("questions"))
    total = counts.agg(F.sum("questions")).scalar()
    return counts.withColumn("unmatched_total", total).filter(
        F.col("questions") * one_in >= F.col("unmatched_total")
    )
