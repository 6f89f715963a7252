"""DuckDB reference SQL for the ingestion queries."""

from marketlake.plans.settings import LOAD_DATE, LOAD_HOUR
from marketlake.plans.shared_sql import (
    PAGE_RECORDS,
    format_iso_timestamp,
    lake_field,
    statement,
    strip,
    to_utc,
)


def _partition_columns(timestamp_expr: str) -> str:
    return f"strftime({timestamp_expr}, '%Y-%m-%d') AS lake_date, CAST(hour({timestamp_expr}) AS INTEGER) AS lake_hour"


PAGED_SOURCE = statement(
    PAGE_RECORDS,
    """sized AS (
        SELECT extracted_at, page_offset, len(elements) AS size,
               json_type(page) = 'OBJECT' AND json_type(page, '$.data') IS DISTINCT FROM 'ARRAY' AS is_bare
        FROM page_elements WHERE json_type(page) IN ('ARRAY', 'OBJECT') AND len(elements) > 0)""",
    """reached AS (
        SELECT *, least(size, 500) AS expected FROM sized WHERE page_offset = 0
        UNION ALL
        SELECT next.*, CASE WHEN expected < 500 THEN expected ELSE least(next.size, 500) END
        FROM reached JOIN sized AS next
          ON next.extracted_at = reached.extracted_at AND next.page_offset = reached.page_offset + reached.size
        WHERE NOT reached.is_bare AND reached.size >= expected)""",
    """SELECT extracted_at, page_offset + pos AS seq, id, slug
       FROM page_records SEMI JOIN reached USING (extracted_at, page_offset)""",
)

UNWRAP_PAGES = statement(
    PAGE_RECORDS,
    """SELECT extracted_at, page_offset, pos, id, slug, CAST(len(json_keys(record)) AS INTEGER) AS field_count
       FROM page_records""",
)

_FIELDS = """fields AS (
    SELECT extracted_at, unnest(json_keys(record)) AS field_name, unnest(json_extract(record, '$.*')) AS value
    FROM page_records)"""

SCHEMA_DRIFT = statement(
    PAGE_RECORDS,
    _FIELDS,
    """SELECT field_name,
              CASE WHEN kind IN ('null', 'boolean', 'array', 'object') THEN kind
                   WHEN kind = 'varchar' THEN 'string' ELSE 'number' END AS json_type,
              count(*) AS records, min(extracted_at) AS first_seen, max(extracted_at) AS last_seen
       FROM (SELECT *, lower(coalesce(json_type(value), 'null')) AS kind FROM fields) GROUP BY 1, 2""",
)

FILTER_ACTIVE = statement(
    PAGE_RECORDS,
    "SELECT extracted_at, page_offset, pos, id, slug FROM page_records WHERE is_open",
)

FILTER_KEYWORDS = statement(
    PAGE_RECORDS,
    f"""settings AS (
        SELECT set_id, [lower({strip("piece")}) FOR piece IN string_split(coalesce(keywords, ''), ',')
                        IF {strip("piece")} <> ''] AS words
        FROM keyword_sets)""",
    """SELECT set_id, extracted_at, page_offset, pos, slug, is_open
       FROM settings JOIN page_records
         ON len(words) = 0 OR len([word FOR word IN words IF contains(text, word)]) > 0""",
)

STAMP_SNAPSHOT = f"""
    SELECT record_id, {format_iso_timestamp("instant")} AS extracted_at, epoch_us(instant) // 1000 AS epoch_ms,
           {_partition_columns("instant")}
    FROM (SELECT record_id, {to_utc("extracted_at")} AS instant FROM market_records)"""

EXTRACT_TO_LAKE = statement(
    PAGE_RECORDS,
    f"""SELECT {format_iso_timestamp("kept.extracted_at")} AS extracted_at, page_offset + pos AS seq,
               epoch_us(kept.extracted_at) // 1000 AS epoch_ms, {_partition_columns("kept.extracted_at")},
               {lake_field("id")} AS id, {lake_field("slug")} AS slug
        FROM page_records AS kept WHERE is_wanted""",
)

BATCH_MANIFEST = statement(
    PAGE_RECORDS,
    f"""SELECT {_partition_columns("latest")}, {format_iso_timestamp("latest")} AS extracted_at,
               (SELECT count(*) FROM page_records WHERE is_wanted AND page_records.extracted_at = latest) AS row_count
        FROM (SELECT max(extracted_at) AS latest FROM runs GROUP BY snapshot_ts)""",
)

LAKE_WRITE = """
    SELECT _dt AS lake_date, _hour AS lake_hour,
           count(*) * CASE WHEN _dt < '2026-03-30' AND (SELECT max(_dt) FROM raw_markets) >= '2026-03-30'
                           THEN 1 ELSE 2 END AS row_count,
           count(DISTINCT (_extracted_at_epoch_ms, _seq)) AS distinct_rows
    FROM raw_markets GROUP BY _dt, _hour"""

LAKE_EVOLVE_SCHEMA = statement(
    PAGE_RECORDS,
    _FIELDS,
    "stored AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM raw_markets) ON COLUMNS(*) INTO NAME column_name VALUE filled)",
    """appended AS (
        SELECT lower(field_name) AS column_name,
               count(*) FILTER (CASE WHEN lower(field_name) IN ('active', 'closed', 'archived')
                                     THEN json_type(value) = 'BOOLEAN'
                                     ELSE CAST(value AS VARCHAR) NOT IN ('null', '[]', '{}') END) AS filled
        FROM fields GROUP BY 1
        UNION ALL
        SELECT unnest(['_extracted_at', '_extracted_at_epoch_ms', '_dt', '_hour', '_seq']), count(*)
        FROM page_records)""",
    """SELECT column_name, stored.filled IS NULL AS is_new,
              coalesce(stored.filled, 0) + coalesce(appended.filled, 0) AS filled_rows,
              (SELECT count(*) FROM raw_markets) + (SELECT count(*) FROM page_records) AS total_rows
       FROM stored FULL JOIN appended USING (column_name)""",
)

LAKE_SCAN_HOUR = (
    f"SELECT * FROM raw_markets WHERE _dt = '{LOAD_DATE}' AND _hour = {LOAD_HOUR}"
)

COMPACT_LAKE = """
    SELECT _dt AS lake_date, _hour AS lake_hour, CAST(sum(copies) AS BIGINT) AS rows_before,
           count(*) AS rows_after, count(DISTINCT _extracted_at) AS runs
    FROM (SELECT *, count(*) AS copies FROM raw_markets GROUP BY ALL) GROUP BY _dt, _hour"""

CRAWL_TO_LAKE = statement(
    PAGE_RECORDS,
    """sized AS (
        SELECT extracted_at, page_offset, if(json_type(page) IN ('ARRAY', 'OBJECT'), len(elements), 0) AS size,
               json_type(page) = 'OBJECT' AND json_type(page, '$.data') IS DISTINCT FROM 'ARRAY' AS is_bare
        FROM page_elements WHERE page IS NOT NULL)""",
    """asked AS (
        SELECT runs.extracted_at, CAST(0 AS BIGINT) AS page_offset, size, is_bare, least(size, 500) AS expected
        FROM runs LEFT JOIN sized ON sized.extracted_at = runs.extracted_at AND sized.page_offset = 0
        UNION ALL
        SELECT asked.extracted_at, asked.page_offset + asked.size, next.size, next.is_bare,
               CASE WHEN expected < 500 THEN expected ELSE least(next.size, 500) END
        FROM asked LEFT JOIN sized AS next
          ON next.extracted_at = asked.extracted_at AND next.page_offset = asked.page_offset + asked.size
        WHERE NOT asked.is_bare AND asked.size >= greatest(expected, 1))""",
    """SELECT extracted_at, if(bool_or(size IS NULL), 'failed', 'complete') AS status,
              max(page_offset) FILTER (size IS NULL) AS failed_offset,
              count(DISTINCT page_offset) FILTER (size IS NOT NULL) AS pages, count(record) AS records,
              if(status = 'failed', 0, count(*) FILTER (is_wanted)) AS lake_rows,
              if(status = 'failed', NULL, lake_rows) AS marker_rows
       FROM asked LEFT JOIN page_records USING (extracted_at, page_offset) GROUP BY extracted_at""",
)
