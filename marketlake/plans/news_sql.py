"""DuckDB reference SQL for the news queries.

DuckDB has no XML parser, so feeds are parsed with regular expressions, which suffice for simple RSS.
"""

from marketlake.plans.shared_sql import (
    MATCHES,
    PRICES,
    WHITESPACE_PATTERN,
    double,
    statement,
    strip,
    to_utc,
)


def _extract_xml_element(tag: str) -> str:
    content = f"regexp_extract(item, '(?s)<{tag}>(.*?)</{tag}>', 1)"
    decoded = content
    for entity, character in [
        ("lt", "<"),
        ("gt", ">"),
        ("quot", '"'),
        ("apos", "''"),
        ("#x27", "''"),
        ("amp", "&"),
    ]:
        decoded = f"replace({decoded}, '&{entity};', '{character}')"
    return strip(
        f"CASE WHEN starts_with({content}, '<![CDATA[') THEN {content}[10:-4] ELSE {decoded} END"
    )


ITEMS = rf"""items AS (
    SELECT feed_id, list_id, {to_utc("fetched_at")} AS fetched_at, source, pos,
           {_extract_xml_element("title")} AS title, {_extract_xml_element("link")} AS url, {_extract_xml_element("pubDate")} AS published
    FROM (SELECT * EXCLUDE (found), unnest(found) AS item, CAST(generate_subscripts(found, 1) - 1 AS INTEGER) AS pos
          FROM (SELECT * EXCLUDE (xml), regexp_extract_all(xml, '(?s)<item>(.*?)</item>', 1) AS found
                FROM news_feeds WHERE regexp_matches(xml, '</rss>\s*$'))))"""

_PUBLISHED_AT = """try_strptime(replace(arg_min(published, appearance)[6:], 'GMT', '+0000'), '%d %b %Y %H:%M:%S %z')"""

STORIES = f"""stories AS (
    SELECT url, arg_min(title, appearance) AS title, arg_max(title, appearance) AS latest_title,
           arg_min(source, appearance) AS source, {to_utc(_PUBLISHED_AT)} AS published_at,
           min(fetched_at) AS first_fetched_at, count(DISTINCT feed_id) AS fetches
    FROM (SELECT *, (fetched_at, feed_id, pos) AS appearance FROM items WHERE url <> '') GROUP BY url)"""


def terms(table: str, group_key: str, order_by: str, limit: int) -> str:
    """Build a CTE of the first ``limit`` title and question terms per ``group_key``, ordered by ``order_by``."""
    separator = rf"(?i){WHITESPACE_PATTERN}+vs?\.?{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}*-{WHITESPACE_PATTERN}*"
    segments = " || ".join(
        f"""string_split_regex({strip(f"coalesce({column}, '')")}, '{separator}')"""
        for column in ("title", "question")
    )
    return f"""terms AS (
        SELECT {group_key}, CAST(row_number() OVER (PARTITION BY {group_key} ORDER BY min((place, nth))) AS INTEGER) AS rank,
               term
        FROM (SELECT {group_key}, place, generate_subscripts(pieces, 1) AS nth,
                     trim(regexp_replace(unnest(pieces), '[^0-9A-Za-zÁÉÍÓÚÜÑáéíóúüñ._'']+', ' ', 'g')) AS term
              FROM (SELECT {group_key}, row_number() OVER (PARTITION BY {group_key} ORDER BY {order_by}) AS place,
                           {segments} AS pieces
                    FROM {table} QUALIFY place <= 50))
        WHERE length(term) BETWEEN 2 AND 40 AND len(string_split(term, ' ')) <= 5
          AND NOT regexp_matches(lower(term), '^[0-9]+$|yes|no|over|under')
          AND lower(term) NOT IN ('csgo', 'cs2', 'counter strike', 'match', 'map', 'bo1', 'bo3', 'bo5',
                                  'winner', 'win', 'who wins', 'will')
        GROUP BY {group_key}, term QUALIFY rank <= {limit})"""


FEED_ITEMS = statement(
    ITEMS,
    "SELECT feed_id, pos, title, url, published, source FROM items WHERE pos < 20",
)

TEAM_TERMS = statement(terms("title_lists", "list_id", "pos", 8), "SELECT * FROM terms")

NEWS_SEARCH_TERMS = statement(
    terms("title_lists", "list_id", "pos", 8),
    """SELECT list_id,
              concat(
                  '"Counter-Strike" OR CSGO OR CS2 OR "Counter Strike" OR HLTV OR ESL OR BLAST OR IEM OR PGL OR Major',
                  string_agg(' OR ' || if(contains(term, ' '), '"' || term || '"', term), '' ORDER BY rank)
              ) AS search_query
       FROM (SELECT DISTINCT list_id FROM title_lists) LEFT JOIN terms USING (list_id) GROUP BY list_id""",
)

MATCH_NEWS = statement(
    ITEMS,
    terms("title_lists", "list_id", "pos", 10),
    """kept AS (
        SELECT * FROM (
            SELECT *, EXISTS (SELECT 1 FROM terms
                              WHERE list_id = items.list_id AND contains(lower(title), lower(term))) AS matched
            FROM items WHERE pos < 40)
        QUALIFY matched = bool_or(matched) OVER (PARTITION BY feed_id))""",
    """SELECT feed_id, CAST(row_number() OVER (PARTITION BY feed_id ORDER BY pos) AS INTEGER) AS rank,
              pos, title, url, published, matched
       FROM kept QUALIFY rank <= 8""",
)

NEWS_ARCHIVE = statement(ITEMS, STORIES, "SELECT * FROM stories")

MARKET_NEWS_LINKS = statement(
    ITEMS,
    STORIES,
    terms("dim_market", "market_id", "market_id", 10),
    """SELECT market_id,
              CAST(row_number() OVER (PARTITION BY market_id ORDER BY first_fetched_at DESC, url) AS INTEGER) AS rank,
              url, title, first_fetched_at
       FROM (SELECT DISTINCT market_id, stories.* FROM terms JOIN stories ON contains(lower(title), lower(term)))
       QUALIFY rank <= 8""",
)

NEWS_PRICE_IMPACT = statement(
    ITEMS,
    STORIES,
    MATCHES,
    PRICES,
    f"""SELECT url, team, published_at, count(*) AS matches,
               {double("sum(earlier.probability)")} / count(*) AS probability_before,
               {double("sum(later.probability)")} / count(*) AS probability_after,
               count(*) FILTER (later.probability > earlier.probability) AS risen
        FROM sides
        JOIN prices AS earlier USING (market_id, outcome_id)
        JOIN prices AS later USING (market_id, outcome_id)
        JOIN stories ON earlier.snapshot_ts = date_trunc('hour', published_at)
        WHERE later.snapshot_ts = earlier.snapshot_ts + INTERVAL 3 HOURS AND contains(lower(title), lower(team))
          AND earlier.probability IS NOT NULL AND later.probability IS NOT NULL
        GROUP BY url, team, published_at""",
)
