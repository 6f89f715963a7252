"""DuckDB SQL equivalents of the streaming queries, computing their final results over the full input."""

from marketlake.plans.loading_sql import EXTRACTED_ROWS
from marketlake.plans.news_sql import ITEMS, STORIES, terms
from marketlake.plans.questions_sql import ROUTED
from marketlake.plans.shared_sql import (
    FACTS,
    LAKE_RECORDS,
    PAGE_RECORDS,
    PRICES,
    double,
    cast_to_doubles,
    build_merge_ctes,
    statement,
)

STREAM_INGEST = statement(
    PAGE_RECORDS,
    EXTRACTED_ROWS,
    """SELECT runs.extracted_at, runs.snapshot_ts, count(seq) AS lake_rows, count(seq) AS marker_rows,
              count(DISTINCT market_id) AS markets
       FROM runs LEFT JOIN extracted ON run = runs.extracted_at GROUP BY 1, 2""",
)

STREAM_LOAD = statement(
    LAKE_RECORDS,
    build_merge_ctes("marked_records", stored_rows="false"),
    f"""SELECT snapshot_ts, market_id, merged_facts.extracted_at, {cast_to_doubles("volume", "liquidity")},
               count(outcome_id) AS outcome_facts, {double("sum(probability)")} AS probability_sum
        FROM merged_facts LEFT JOIN merged_prices USING (snapshot_ts, market_id) GROUP BY ALL""",
)

STREAM_MARKET_STATE = statement(
    LAKE_RECORDS,
    f"""SELECT market_id, make_timestamp(min(epoch_ms) * 1000) AS first_seen,
               make_timestamp(max(epoch_ms) * 1000) AS last_seen,
               last(title ORDER BY epoch_ms, seq) AS title, last(active ORDER BY epoch_ms, seq) AS active,
               {double("arg_max(volume, (epoch_ms, seq))")} AS volume,
               {double("arg_max(liquidity, (epoch_ms, seq))")} AS liquidity
        FROM keyed_records GROUP BY market_id""",
)

STREAM_SLIDING_VOLUME = statement(
    LAKE_RECORDS,
    f"""SELECT window_start,
               CAST(row_number() OVER (PARTITION BY window_start
                                       ORDER BY max(volume) - min(volume) DESC, market_id) AS INTEGER) AS rank,
               market_id, {double("max(volume) - min(volume)")} AS volume_24h, {double("max(volume)")} AS volume_latest
        FROM (SELECT market_id, volume,
                     time_bucket(INTERVAL 6 HOURS, make_timestamp(epoch_ms * 1000))
                         - to_hours(unnest([0, 6, 12, 18])) AS window_start
              FROM keyed_records WHERE volume IS NOT NULL)
        GROUP BY window_start, market_id QUALIFY rank <= 10""",
)

STREAM_PROBABILITY_ALERTS = statement(
    PRICES,
    """steps AS (
        SELECT market_id, outcome_id, snapshot_ts, lag(probability) OVER series AS previous_probability,
               probability, probability - previous_probability AS change
        FROM prices WINDOW series AS (PARTITION BY market_id, outcome_id ORDER BY snapshot_ts)
        QUALIFY lag(snapshot_ts) OVER series = snapshot_ts - INTERVAL 1 HOUR)""",
    f"""SELECT * REPLACE ({cast_to_doubles("previous_probability", "probability", "change")})
        FROM steps WHERE abs(change) >= 0.10""",
)

STREAM_NEW_STORIES = statement(
    ITEMS,
    """SELECT source, first_date, count(*) AS stories
       FROM (SELECT source, CAST(min(fetched_at) AS DATE) AS first_date FROM items WHERE url <> '' GROUP BY source, url)
       GROUP BY source, first_date""",
)

STREAM_ROUTE_COUNTS = statement(
    ROUTED,
    """SELECT CAST(asked_at AS DATE) AS asked_date, route, count(*) AS questions,
              count(*) FILTER (wants_news) AS with_news
       FROM routed GROUP BY 1, 2""",
)

STREAM_QUESTION_SESSIONS = statement(
    ROUTED,
    """flagged AS (
        SELECT session_id, asked_at, route,
               asked_at > lag(asked_at) OVER (PARTITION BY session_id ORDER BY asked_at) + INTERVAL 30 MINUTES AS opens
        FROM routed WHERE session_id IS NOT NULL)""",
    """SELECT session_id, min(asked_at) AS started_at, max(asked_at) AS ended_at, count(*) AS questions,
              count(*) FILTER (route = 'unmatched') AS unmatched
       FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY session_id ORDER BY asked_at) AS conversation
             FROM flagged)
       GROUP BY session_id, conversation""",
)

STREAM_NEWS_LINKS = statement(
    ITEMS,
    STORIES,
    FACTS,
    "flagged AS (SELECT * FROM dim_market WHERE active AND closed IS NOT TRUE AND archived IS NOT TRUE)",
    terms("flagged", "market_id", "market_id", 10),
    """SELECT url, market_id, title, first_fetched_at, arg_min(term, rank) AS term
       FROM terms JOIN stories ON contains(lower(title), lower(term))
       WHERE EXISTS (SELECT 1 FROM facts WHERE market_id = terms.market_id
                         AND snapshot_ts BETWEEN first_fetched_at - INTERVAL 24 HOURS AND first_fetched_at)
       GROUP BY url, market_id, title, first_fetched_at""",
)
