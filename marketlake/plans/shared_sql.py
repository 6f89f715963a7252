"""DuckDB SQL fragments shared across queries. Timestamps are timezone-naive UTC."""

from marketlake.plans.settings import WAREHOUSE_NOW

WHITESPACE_PATTERN = r"[\s\x0b\x1c-\x1f\x{85}\pZ]"


def statement(*parts: str) -> str:
    """Build a SQL statement from deduplicated CTEs followed by the final SELECT."""
    *ctes, final_select = parts
    return "WITH RECURSIVE " + ",\n".join(dict.fromkeys(ctes)) + "\n" + final_select


def strip(text: str) -> str:
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def normalize_whitespace(text: str) -> str:
    return f"trim(regexp_replace({text}, '{WHITESPACE_PATTERN}+', ' ', 'g'), ' ')"


def double(decimal_expr: str) -> str:
    """Cast a decimal to the nearest double via VARCHAR, as DuckDB's direct cast can be one bit off."""
    return f"CAST(CAST({decimal_expr} AS VARCHAR) AS DOUBLE)"


def to_utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def timestamp_literal(value) -> str:
    return f"TIMESTAMP '{value:%Y-%m-%d %H:%M:%S}'"


def number(text: str) -> str:
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"TRY_CAST(regexp_extract({text}, '^{WHITESPACE_PATTERN}*({pattern}){WHITESPACE_PATTERN}*$', 1) AS DECIMAL(28, 10))"


def parse_iso_timestamp(text: str) -> str:
    date_pattern = r"\d{4}-\d\d-\d\d"
    time_pattern = r"[T ]\d\d:\d\d(:\d\d(\.\d+)?)?"
    return f"""CASE
        WHEN regexp_full_match({text}, '{date_pattern}({time_pattern})?') THEN TRY_CAST({text} AS TIMESTAMP)
        WHEN regexp_full_match({text}, '{date_pattern}{time_pattern}(Z|[+-][0-9:]+)')
            THEN {to_utc(f"TRY_CAST({text} AS TIMESTAMPTZ)")} END"""


def format_iso_timestamp(timestamp: str) -> str:
    return f"replace(strftime({timestamp}, '%Y-%m-%dT%H:%M:%S.%fZ'), '.000000Z', 'Z')"


def json_array(text: str) -> str:
    return f"CASE WHEN json_type(TRY_CAST({text} AS JSON)) = 'ARRAY' THEN TRY_CAST({text} AS JSON) END"


def lake_field(name: str) -> str:
    """Extract a field from a page's ``record`` in lake format: a string, or null for an empty array or object."""
    return f"CASE WHEN CAST(record -> '{name}' AS VARCHAR) NOT IN ('[]', '{{}}') THEN record ->> '{name}' END"


def coalesce_non_empty(preferred: str, fallback: str) -> str:
    return f"coalesce(nullif({preferred}, ''), {fallback})"


NOW = timestamp_literal(WAREHOUSE_NOW)
LAKE_HOUR = "CAST(_dt AS TIMESTAMP) + to_hours(_hour)"
MARKET_KEY = "coalesce(nullif(id, ''), nullif(marketid, ''), nullif(market_id, ''))"
TITLE = "coalesce(title, question, market_id)"

FACTS = f"facts AS (SELECT * REPLACE ({to_utc('snapshot_ts')} AS snapshot_ts) FROM fact_market_snapshot)"
PRICES = f"prices AS (SELECT * REPLACE ({to_utc('snapshot_ts')} AS snapshot_ts) FROM fact_outcome_snapshot)"
MARKETS = f"""markets AS (
    SELECT * REPLACE ({to_utc("created_at")} AS created_at, {to_utc("updated_at")} AS updated_at) FROM dim_market)"""

PAGE_RECORDS = f"""
page_elements AS (
    SELECT {to_utc("extracted_at")} AS extracted_at, page_offset, TRY_CAST(body AS JSON) AS page,
           CASE WHEN json_type(page) = 'ARRAY' THEN json_extract(page, '$[*]')
                WHEN json_type(page, '$.data') = 'ARRAY' THEN json_extract(page, '$.data[*]')
                ELSE [page] END AS elements
    FROM api_pages),
page_records AS (
    SELECT *, record ->> 'id' AS id, record ->> 'slug' AS slug,
           coalesce((record -> 'active') = 'true', false)
               AND (record -> 'closed') IS DISTINCT FROM 'true'
               AND (record -> 'archived') IS DISTINCT FROM 'true' AS is_open,
           lower(concat(record ->> 'title', ' ', record ->> 'question', ' ', record ->> 'slug')) AS text,
           is_open AND (contains(text, 'csgo') OR contains(text, 'counter-strike')) AS is_wanted
    FROM (SELECT extracted_at, page_offset, unnest(elements) AS record,
                 CAST(generate_subscripts(elements, 1) - 1 AS INTEGER) AS pos
          FROM page_elements)
    WHERE json_type(record) = 'OBJECT'),
runs AS (SELECT DISTINCT extracted_at, date_trunc('hour', extracted_at) AS snapshot_ts FROM page_elements)"""

LAKE_RECORDS = f"""lake_records AS (
    SELECT _extracted_at_epoch_ms AS epoch_ms, _seq AS seq, _extracted_at AS extracted_at,
           {LAKE_HOUR} AS snapshot_ts, {MARKET_KEY} AS market_id, title, question, slug, active, closed, archived,
           {parse_iso_timestamp(coalesce_non_empty("createdat", "created_at"))} AS created_at,
           {parse_iso_timestamp(coalesce_non_empty("updatedat", "updated_at"))} AS updated_at,
           {number("volume")} AS volume, {number("liquidity")} AS liquidity,
           {number(coalesce_non_empty("bestbid", "best_bid"))} AS best_bid,
           {number(coalesce_non_empty("bestask", "best_ask"))} AS best_ask,
           outcomes, {coalesce_non_empty("outcomeprices", "outcome_prices")} AS outcome_prices
    FROM raw_markets),
keyed_records AS (SELECT * FROM lake_records WHERE market_id IS NOT NULL),
marked_hours AS (SELECT DISTINCT {LAKE_HOUR} AS snapshot_ts FROM lake_markers),
marked_records AS (SELECT * FROM keyed_records SEMI JOIN marked_hours USING (snapshot_ts))"""

MATCHES = """matches AS (
    SELECT market_id, home.outcome_label AS home, away.outcome_label AS away
    FROM dim_outcome AS home JOIN dim_outcome AS away USING (market_id)
    WHERE home.outcome_index = 0 AND away.outcome_index = 1 AND home.outcome_label <> away.outcome_label
      AND NOT list_has_any([home.outcome_label, away.outcome_label], ['', 'Yes', 'No', 'Over', 'Under'])
      AND market_id IN (SELECT market_id FROM dim_outcome GROUP BY market_id HAVING count(*) = 2)),
sides AS (SELECT market_id, outcome_id, outcome_label AS team FROM dim_outcome SEMI JOIN matches USING (market_id))"""


def unnest_outcomes(relation: str) -> str:
    """Build a subquery that unnests ``relation`` into one row per outcome."""
    return f"""(
        SELECT *, market_id || ':' || outcome_index AS outcome_id, labels ->> outcome_index AS outcome_label,
               {number("(price_list ->> outcome_index)")} AS probability
        FROM (SELECT *, CAST(unnest(range(CAST(json_array_length(labels) AS BIGINT))) AS INTEGER) AS outcome_index
              FROM (SELECT *, {json_array("outcomes")} AS labels, {json_array("outcome_prices")} AS price_list
                    FROM {relation})
              WHERE price_list IS NOT NULL))"""


def build_merge_ctes(batch: str, stored_rows: str = "true") -> str:
    """Build the ``merged_*`` CTEs that upsert the keyed records in ``batch`` into the four warehouse tables."""

    def build_upsert_cte(
        cte_name: str, target: str, source: str, key: str, columns: str
    ) -> str:
        return f"""{cte_name} AS (
            SELECT {key}, {columns}
            FROM (SELECT * FROM {target} WHERE {stored_rows} UNION ALL BY NAME SELECT * FROM {source})
            WINDOW history AS (PARTITION BY {key} ORDER BY epoch_ms DESC NULLS LAST, seq DESC
                               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
            QUALIFY row_number() OVER history = 1)"""

    market_columns = """title, question, slug, active, closed, archived,
        first_value(created_at IGNORE NULLS) OVER history AS created_at,
        first_value(updated_at IGNORE NULLS) OVER history AS updated_at,
        coalesce(extracted_at, TRY_CAST(raw AS JSON) ->> '_extracted_at') AS raw_extracted_at"""
    measures = "extracted_at, volume, liquidity, best_bid, best_ask"
    outcome_columns = "market_id, outcome_index, outcome_label"
    outcome_key = "snapshot_ts, market_id, outcome_id"
    return ",\n".join(
        [
            MARKETS,
            FACTS,
            PRICES,
            f"new_outcomes AS {unnest_outcomes(batch)}",
            build_upsert_cte(
                "merged_markets", "markets", batch, "market_id", market_columns
            ),
            build_upsert_cte(
                "merged_facts", "facts", batch, "snapshot_ts, market_id", measures
            ),
            build_upsert_cte(
                "merged_outcomes",
                "dim_outcome",
                "new_outcomes",
                "outcome_id",
                outcome_columns,
            ),
            build_upsert_cte(
                "merged_prices",
                "prices",
                "new_outcomes",
                outcome_key,
                "extracted_at, probability",
            ),
        ]
    )


def cast_to_doubles(*columns: str) -> str:
    return ", ".join(f"{double(column)} AS {column}" for column in columns)
