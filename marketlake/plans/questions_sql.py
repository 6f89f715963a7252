"""DuckDB reference SQL for the question queries."""

from marketlake.plans.news_sql import ITEMS, terms
from marketlake.plans.rankings_sql import ALL_RANKINGS
from marketlake.plans.shared_sql import (
    FACTS,
    double,
    normalize_whitespace,
    statement,
    to_utc,
)

_START = r"(^|[^\pL\pN_])"
_END = r"($|[^\pL\pN_])"

# Keywords that indicate a request for market metrics.
_ANALYTICS_PATTERN = f"volume|probabilidad|prob{_END}|liquidez|liquidity|más activo|mas activo|activos actualmente|mercados con mayor"


def _text_matches(pattern: str) -> str:
    return f"regexp_matches(text, '{pattern}')"


ROUTED = f"""routed AS (
    SELECT *, {_text_matches("24|últim|ultim")} AS about_day, {_text_matches("semana|7")} AS about_week,
           {_text_matches("liquidez|liquidity")} AND {_text_matches("cambio|change")} AS about_liquidity,
           {_text_matches("noticia|news|hltv")} AS wants_news,
           wants_news AND NOT {_text_matches(_ANALYTICS_PATTERN)} AS news_only,
           {normalize_whitespace("regexp_replace(text, '[¡!¿?.…,:;''-]', ' ', 'g')")} AS words,
           CASE WHEN words SIMILAR TO '(muchas )?gracias|thanks|thank you' THEN 'thanks'
                WHEN words SIMILAR TO 'adi[óo]s|chao|bye|hasta luego|nos vemos' THEN 'farewell'
                WHEN words SIMILAR TO 'ok|vale|genial|perfecto' THEN 'acknowledgement'
                WHEN words = 'cómo estas' OR {normalize_whitespace("text")} = '' THEN 'other'
                WHEN words SIMILAR TO '(hola|hi|hello|hey|buenas)( c[óo]mo (est[áa]s|te va|va))?'
                  OR words SIMILAR TO 'buenos d[íi]as|buenas (tardes|noches)|qu[ée] tal|c[óo]mo est[áa]s'
                    THEN 'greeting' END AS kind,
           CASE WHEN news_only THEN 'news_only'
                WHEN kind IS NOT NULL THEN 'small_talk'
                WHEN {_text_matches("volumen")} AND about_day THEN 'top_volume_24h'
                WHEN {_text_matches("volumen")} AND about_week THEN 'top_volume_7d'
                WHEN {_text_matches("volumen")} AND {_text_matches("m[áa]s")} THEN 'top_volume_default'
                WHEN {_text_matches("prob")} AND about_day THEN 'top_probability_change_24h'
                WHEN about_liquidity AND about_day THEN 'top_liquidity_change_24h'
                WHEN about_liquidity AND about_week THEN 'top_liquidity_change_7d'
                WHEN {_text_matches(f"m[áa]s activo|{_START}activos actualmente{_END}")} THEN 'most_active_markets'
                ELSE 'unmatched' END AS route
    FROM (SELECT DISTINCT question_id, session_id, {to_utc("asked_at")} AS asked_at, lower(coalesce(question, '')) AS text
          FROM question_log))"""

QUESTION_TOPICS = statement(
    ROUTED,
    f"""SELECT question_id, {_text_matches("m[áa]s activo|mercados? activos|activos actualmente")} AS about_active,
               about_liquidity AND (about_day OR about_week) AS about_liquidity_change,
               {_text_matches(f"{_START}volumen?{_END}")} AS about_volume, wants_news, news_only
        FROM routed""",
)

QUESTION_NEWS_FLAGS = statement(
    ROUTED, "SELECT question_id, wants_news, news_only FROM routed"
)

QUESTION_SMALL_TALK = statement(
    ROUTED, "SELECT question_id, kind IS NOT NULL AS is_small_talk, kind FROM routed"
)

ROUTE_QUESTIONS = statement(ROUTED, "SELECT question_id, route FROM routed")

FREQUENT_UNMATCHED_QUESTIONS = statement(
    ROUTED,
    f"""SELECT {normalize_whitespace("text")} AS wording, count(*) AS questions,
               CAST(sum(count(*)) OVER () AS BIGINT) AS unmatched_total
        FROM routed WHERE route = 'unmatched' GROUP BY 1 QUALIFY questions >= 0.005 * unmatched_total""",
)

ANSWER_QUESTIONS = statement(
    ROUTED,
    ITEMS,
    f"""ranked AS (
        SELECT report AS route, rank AS pos, title, CAST(NULL AS VARCHAR) AS question, change
        FROM ({ALL_RANKINGS}))""",
    terms("ranked", "route", "pos", 10),
    "newest AS (SELECT * FROM items WHERE pos < 40 QUALIFY rank() OVER (ORDER BY fetched_at DESC, feed_id DESC) = 1)",
    """kept AS (
        SELECT * FROM (
            SELECT question_id, route, pos, title,
                   EXISTS (SELECT 1 FROM terms
                           WHERE route = routed.route AND contains(lower(title), lower(term))) AS hit
            FROM routed JOIN newest ON wants_news)
        QUALIFY hit = bool_or(hit) OVER (PARTITION BY question_id))""",
    """lines AS (
        SELECT question_id, 'market' AS kind, pos, title, change FROM routed JOIN ranked USING (route) WHERE pos <= 15
        UNION ALL
        SELECT question_id, 'news', row_number() OVER (PARTITION BY question_id ORDER BY pos) AS rank, title, NULL
        FROM kept QUALIFY rank <= 8)""",
    """SELECT question_id, coalesce(lines.kind, 'none') AS kind, CAST(coalesce(pos, 0) AS INTEGER) AS pos, route,
              title, change
       FROM routed LEFT JOIN lines USING (question_id)""",
)

ANSWERS_AS_ASKED = statement(
    ROUTED,
    FACTS,
    "\nUNION ALL\n".join(
        f"""SELECT question_id,
                   CAST(row_number() OVER (PARTITION BY question_id
                        ORDER BY max({measure}) - min({measure}) DESC, market_id) AS INTEGER) AS rank,
                   route, market_id, {double(f"max({measure}) - min({measure})")} AS change,
                   {double(f"max({measure})")} AS latest
            FROM routed JOIN facts ON snapshot_ts BETWEEN asked_at - INTERVAL {hours} HOURS AND asked_at
            SEMI JOIN dim_market USING (market_id)
            WHERE route = '{route}' AND {measure} IS NOT NULL
            GROUP BY question_id, route, market_id QUALIFY rank <= {limit}"""
        for route, measure, hours, limit in [
            ("top_volume_24h", "volume", 24, 5),
            ("top_volume_default", "volume", 24, 10),
            ("top_volume_7d", "volume", 168, 5),
            ("top_liquidity_change_24h", "liquidity", 24, 10),
            ("top_liquidity_change_7d", "liquidity", 168, 10),
        ]
    ),
)
