"""DuckDB reference SQL for the ranking queries."""

from marketlake.plans.settings import LAKE_NOW
from marketlake.plans.shared_sql import (
    FACTS,
    LAKE_RECORDS,
    MARKETS,
    NOW,
    PRICES,
    TITLE,
    double,
    cast_to_doubles,
    build_merge_ctes,
    timestamp_literal,
    statement,
)

_TRIMMED_TITLE = (
    "coalesce(nullif(trim(title, ' '), ''), nullif(trim(question, ' '), ''), market_id)"
)


def _top_markets(
    measure: str,
    hours: int,
    limit: int,
    change_name: str,
    table_prefix: str = "",
    now: str = NOW,
) -> str:
    change = f"max({measure}) - min({measure})"
    return f"""
        SELECT CAST(row_number() OVER (ORDER BY {change} DESC, market_id) AS INTEGER) AS rank, market_id,
               any_value({TITLE}) AS title, {double(change)} AS {change_name}, {double(f"max({measure})")} AS {measure}_latest
        FROM {table_prefix}facts JOIN {table_prefix}markets USING (market_id)
        WHERE {measure} IS NOT NULL AND snapshot_ts >= {now} - INTERVAL {hours} HOURS
        GROUP BY market_id QUALIFY rank <= {limit}"""


TOP_VOLUME_24H = statement(FACTS, MARKETS, _top_markets("volume", 24, 5, "volume_24h"))
TOP_VOLUME_DEFAULT = statement(
    FACTS, MARKETS, _top_markets("volume", 24, 10, "volume_24h")
)
TOP_VOLUME_7D = statement(FACTS, MARKETS, _top_markets("volume", 168, 5, "volume_7d"))
TOP_LIQUIDITY_CHANGE_24H = statement(
    FACTS, MARKETS, _top_markets("liquidity", 24, 10, "liquidity_change_24h")
)
TOP_LIQUIDITY_CHANGE_7D = statement(
    FACTS, MARKETS, _top_markets("liquidity", 168, 10, "liquidity_change_7d")
)

LAKE_TO_WEEKLY_RANKING = statement(
    LAKE_RECORDS,
    build_merge_ctes("marked_records"),
    _top_markets("volume", 168, 5, "volume_7d", "merged_", timestamp_literal(LAKE_NOW)),
)

_OUTCOME_RANGES = f"""ranges AS (
    SELECT market_id, outcome_id, count(probability) AS observations, min(probability) AS low,
           max(probability) AS high, high - low AS prob_range,
           arg_max(probability, snapshot_ts) - arg_min(probability, snapshot_ts) AS net_change
    FROM prices WHERE snapshot_ts >= {NOW} - INTERVAL 24 HOURS GROUP BY market_id, outcome_id),
labelled AS (
    SELECT ranges.market_id, outcome_id, title, outcome_label, prob_range
    FROM ranges JOIN dim_market USING (market_id) JOIN dim_outcome USING (outcome_id))"""

OUTCOME_RANGE = statement(
    PRICES,
    _OUTCOME_RANGES,
    f"SELECT * REPLACE ({cast_to_doubles('low', 'high', 'prob_range', 'net_change')}) FROM ranges",
)

JOIN_OUTCOME_STAR = statement(
    PRICES,
    _OUTCOME_RANGES,
    f"SELECT * REPLACE ({cast_to_doubles('prob_range')}) FROM labelled",
)

TOP_PROBABILITY_CHANGE_24H = statement(
    PRICES,
    _OUTCOME_RANGES,
    f"""SELECT CAST(row_number() OVER (ORDER BY prob_range DESC NULLS LAST, market_id, outcome_id) AS INTEGER) AS rank,
               market_id, outcome_id, title, outcome_label, {double("prob_range")} AS prob_change_24h
        FROM labelled QUALIFY rank <= 10""",
)

MOST_ACTIVE_MARKETS = statement(
    MARKETS,
    f"""SELECT CAST(row_number() OVER (ORDER BY updated_at DESC NULLS LAST, market_id) AS INTEGER) AS rank,
               market_id, {_TRIMMED_TITLE} AS title, updated_at
        FROM markets WHERE active QUALIFY rank <= 20""",
)

RECENT_SNAPSHOTS = statement(
    FACTS,
    f"""SELECT CAST(row_number() OVER (ORDER BY snapshot_ts DESC, market_id) AS INTEGER) AS rank,
               market_id, snapshot_ts, {cast_to_doubles("volume", "liquidity")}
        FROM facts QUALIFY rank <= 10""",
)

MARKET_COUNT = "SELECT count(*) AS markets FROM dim_market"

_RANKING_ALIAS = "AS ranking(rank, market_id, title, change, latest)"

# Union of the seven rankings, before report filtering and formatting.
ALL_RANKINGS = "\nUNION ALL BY NAME\n".join(
    f"SELECT '{report_name}' AS report, * FROM {subquery}"
    for report_name, subquery in {
        "top_volume_24h": f"({TOP_VOLUME_24H}) {_RANKING_ALIAS}",
        "top_volume_default": f"({TOP_VOLUME_DEFAULT}) {_RANKING_ALIAS}",
        "top_volume_7d": f"({TOP_VOLUME_7D}) {_RANKING_ALIAS}",
        "top_liquidity_change_24h": f"({TOP_LIQUIDITY_CHANGE_24H}) {_RANKING_ALIAS}",
        "top_liquidity_change_7d": f"({TOP_LIQUIDITY_CHANGE_7D}) {_RANKING_ALIAS}",
        "top_probability_change_24h": (
            f"(SELECT rank, market_id, title, prob_change_24h AS change FROM ({TOP_PROBABILITY_CHANGE_24H}))"
        ),
        "most_active_markets": f"({MOST_ACTIVE_MARKETS})",
    }.items()
)

FAVOURED_OUTCOMES = f"""
    SELECT outcome_label, count(DISTINCT price.market_id) AS markets, count(*) AS snapshots,
           {double("max(liquidity)")} AS max_liquidity
    FROM fact_outcome_snapshot AS price
    JOIN fact_market_snapshot USING (snapshot_ts, market_id)
    JOIN dim_market USING (market_id)
    JOIN dim_outcome USING (outcome_id)
    WHERE active AND probability >= 0.5 GROUP BY outcome_label"""

MARKET_RANGE = statement(
    FACTS,
    "\nUNION ALL\n".join(
        f"""SELECT market_id, '{measure}' AS measure, {hours} AS window_hours, count(*) AS observations,
                   {double(f"min({measure})")} AS low, {double(f"max({measure})")} AS high,
                   {double(f"max({measure}) - min({measure})")} AS change
            FROM facts WHERE {measure} IS NOT NULL AND snapshot_ts >= {NOW} - INTERVAL {hours} HOURS
            GROUP BY market_id"""
        for measure in ("volume", "liquidity")
        for hours in (24, 168)
    ),
)

TRAILING_WINDOW = statement(
    FACTS,
    f"""SELECT snapshot_ts, market_id, {cast_to_doubles("volume", "liquidity")}
        FROM facts WHERE snapshot_ts >= {NOW} - INTERVAL 7 DAYS""",
)

VALID_MEASURE = statement(
    FACTS,
    f"SELECT snapshot_ts, market_id, {cast_to_doubles('volume')} FROM facts WHERE volume IS NOT NULL",
)

DISPLAY_TITLE = f"SELECT market_id, {TITLE} AS title, {_TRIMMED_TITLE} AS tidy_title FROM dim_market"

JOIN_MARKET = statement(
    FACTS,
    f"""SELECT market_id, {TITLE} AS title, {double("max(volume) - min(volume)")} AS volume_7d
        FROM facts JOIN dim_market USING (market_id)
        WHERE volume IS NOT NULL AND snapshot_ts >= {NOW} - INTERVAL 7 DAYS GROUP BY 1, 2""",
)
