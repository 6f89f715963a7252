"""DuckDB reference SQL for the loading queries."""

from marketlake import schemas
from marketlake.plans.settings import LOAD_DATE, LOAD_HOUR
from marketlake.plans.shared_sql import (
    FACTS,
    LAKE_RECORDS,
    MARKETS,
    PAGE_RECORDS,
    PRICES,
    double,
    cast_to_doubles,
    coalesce_non_empty,
    lake_field,
    build_merge_ctes,
    number,
    unnest_outcomes,
    statement,
    to_utc,
)
from marketlake.sources.warehouse import StarSchema

UPSERT_MARKET = statement(
    LAKE_RECORDS, build_merge_ctes("keyed_records"), "SELECT * FROM merged_markets"
)

UPSERT_MARKET_SNAPSHOT = statement(
    LAKE_RECORDS,
    build_merge_ctes("keyed_records"),
    f"""SELECT snapshot_ts, market_id, extracted_at, {cast_to_doubles("volume", "liquidity", "best_bid", "best_ask")}
        FROM merged_facts""",
)

UPSERT_OUTCOME = statement(
    LAKE_RECORDS, build_merge_ctes("keyed_records"), "SELECT * FROM merged_outcomes"
)

UPSERT_OUTCOME_SNAPSHOT = statement(
    LAKE_RECORDS,
    build_merge_ctes("keyed_records"),
    f"SELECT * REPLACE ({cast_to_doubles('probability')}) FROM merged_prices",
)


def _fact_totals(join_key: str) -> str:
    """Build subqueries that aggregate both merged fact tables, correlated with ``this`` on ``join_key``."""
    return f"""
        (SELECT count(*) FROM merged_facts WHERE {join_key} = this.{join_key}) AS market_facts,
        (SELECT count(*) FROM merged_prices WHERE {join_key} = this.{join_key}) AS outcome_facts,
        (SELECT {double("sum(volume)")} FROM merged_facts WHERE {join_key} = this.{join_key}) AS volume_sum,
        (SELECT {double("sum(probability)")} FROM merged_prices WHERE {join_key} = this.{join_key}) AS probability_sum"""


LOAD_WAREHOUSE = statement(
    LAKE_RECORDS,
    build_merge_ctes("marked_records"),
    f"""SELECT market_id, title, created_at, updated_at, market_facts, last_snapshot_ts, volume_sum, outcomes,
               outcome_facts, probability_sum
        FROM (SELECT *, {_fact_totals("market_id")},
                  (SELECT max(snapshot_ts) FROM merged_facts WHERE market_id = this.market_id) AS last_snapshot_ts,
                  (SELECT count(*) FROM merged_outcomes WHERE market_id = this.market_id) AS outcomes
              FROM merged_markets AS this)""",
)

_LOAD_HOUR_FILTER = f"snapshot_ts = TIMESTAMP '{LOAD_DATE} {LOAD_HOUR}:00:00'"

LOAD_ONE_HOUR = statement(
    LAKE_RECORDS,
    f"batch AS (SELECT * FROM marked_records WHERE {_LOAD_HOUR_FILTER})",
    build_merge_ctes("batch"),
    f"""SELECT market_id, outcome_id, price.extracted_at, {cast_to_doubles("probability")}, outcome_label, title,
               {cast_to_doubles("volume")}
        FROM merged_prices AS price
        LEFT JOIN merged_facts USING (snapshot_ts, market_id)
        LEFT JOIN merged_markets USING (market_id)
        LEFT JOIN (SELECT outcome_id, outcome_label FROM merged_outcomes) USING (outcome_id)
        WHERE {_LOAD_HOUR_FILTER}""",
)

BACKFILL_MISSING_HOURS = statement(
    LAKE_RECORDS,
    f"loaded AS (SELECT DISTINCT {to_utc('snapshot_ts')} AS snapshot_ts FROM fact_market_snapshot)",
    """batch AS (
        SELECT * FROM marked_records ANTI JOIN loaded USING (snapshot_ts)
        WHERE snapshot_ts < (SELECT max(snapshot_ts) FROM loaded))""",
    build_merge_ctes("batch"),
    """dimension AS (
        SELECT market_id, title, updated_at FROM markets
        UNION ALL
        SELECT market_id, title, updated_at FROM merged_markets ANTI JOIN markets USING (market_id))""",
    f"""SELECT snapshot_ts, market_id, {cast_to_doubles("volume")},
               (SELECT count(*) FROM merged_prices
                WHERE snapshot_ts = fact.snapshot_ts AND market_id = fact.market_id) AS outcome_facts,
               title, updated_at
        FROM merged_facts AS fact SEMI JOIN batch USING (snapshot_ts) JOIN dimension USING (market_id)""",
)

EXTRACTED_ROWS = f"""extracted AS (
    SELECT date_trunc('hour', kept.extracted_at) AS snapshot_ts, kept.extracted_at AS run,
           epoch_us(kept.extracted_at) // 1000 AS epoch_ms, page_offset + pos AS seq, '' AS extracted_at,
           coalesce(nullif({lake_field("id")}, ''), nullif({lake_field("marketId")}, ''),
                    nullif({lake_field("market_id")}, '')) AS market_id,
           {number("(record ->> 'volume')")} AS volume, {lake_field("outcomes")} AS outcomes,
           {coalesce_non_empty(lake_field("outcomePrices"), lake_field("outcome_prices"))} AS outcome_prices
    FROM page_records AS kept WHERE is_wanted)"""

HOURLY_RUN = statement(
    PAGE_RECORDS,
    EXTRACTED_ROWS,
    "batch AS (SELECT * FROM extracted WHERE market_id IS NOT NULL)",
    build_merge_ctes("batch"),
    """debuts AS (
        SELECT min(snapshot_ts) AS snapshot_ts FROM batch ANTI JOIN markets USING (market_id) GROUP BY market_id)""",
    f"""SELECT *, (SELECT count(*) FROM extracted WHERE snapshot_ts = this.snapshot_ts) AS lake_rows,
               (SELECT count(*) FROM debuts WHERE snapshot_ts = this.snapshot_ts) AS new_markets,
               {_fact_totals("snapshot_ts")}
        FROM (SELECT snapshot_ts, count(*) AS runs FROM runs GROUP BY snapshot_ts) AS this""",
)

WAREHOUSE_TABLES = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, '{field.name}' AS column_name, {pos} AS pos,
               '{field.dataType.simpleString()}' AS data_type, count({field.name}) AS filled_rows,
               count(*) AS total_rows FROM {table}"""
    for table in StarSchema._fields
    for pos, field in enumerate(schemas.TABLES[table], start=1)
)

JDBC_PUBLISH = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count, count(DISTINCT market_id) AS markets,
               {double(f"sum({measure})")} AS measure_sum,
               CAST(coalesce(sum(length({text_column})), 0) AS BIGINT) AS text_chars FROM {table}"""
    for table, measure, text_column in [
        ("dim_market", "NULL", "raw"),
        ("dim_outcome", "NULL", "outcome_label"),
        ("fact_market_snapshot", "volume", "raw"),
        ("fact_outcome_snapshot", "probability", "raw"),
    ]
)

REPAIR_WAREHOUSE = statement(
    FACTS,
    PRICES,
    f"listed AS {unnest_outcomes('facts')}",
    """new_markets AS (
        SELECT DISTINCT ON (market_id) market_id, TRY_CAST(raw AS JSON) AS record,
               if(json_type(record, '$.title') = 'VARCHAR', record ->> 'title', NULL) AS label
        FROM facts ANTI JOIN dim_market USING (market_id)
        WHERE json_type(record) = 'OBJECT' ORDER BY snapshot_ts DESC)""",
    "known_markets AS (SELECT market_id FROM dim_market UNION SELECT market_id FROM new_markets)",
    """all_outcomes AS (
        SELECT outcome_id, market_id, outcome_label AS label, CAST(NULL AS VARCHAR) AS done FROM dim_outcome
        UNION ALL
        (SELECT DISTINCT ON (outcome_id) outcome_id, market_id, outcome_label, 'inserted'
         FROM listed ANTI JOIN dim_outcome USING (outcome_id) ORDER BY snapshot_ts DESC))""",
    """all_rows AS (
        SELECT 'dim_market' AS table_name, market_id, label, 'inserted' AS done FROM new_markets
        UNION ALL BY NAME SELECT 'dim_outcome' AS table_name, * FROM all_outcomes
        UNION ALL BY NAME SELECT 'fact_market_snapshot' AS table_name, market_id, snapshot_ts FROM facts
        UNION ALL BY NAME
        SELECT 'fact_outcome_snapshot' AS table_name, market_id, outcome_id, snapshot_ts,
               if(listed.market_id IS NULL, prices.probability, listed.probability) AS probability,
               CASE WHEN prices.market_id IS NULL THEN 'inserted' WHEN listed.market_id IS NULL THEN NULL
                    WHEN listed.probability IS DISTINCT FROM prices.probability THEN 'corrected' END AS done
        FROM listed FULL JOIN prices USING (snapshot_ts, market_id, outcome_id))""",
    f"""SELECT * FROM (
            SELECT table_name, market_id, outcome_id, snapshot_ts,
                   if(market_id NOT IN (FROM known_markets) OR outcome_id IS NOT NULL AND outcome_id NOT IN
                          (SELECT outcome_id FROM all_outcomes SEMI JOIN known_markets USING (market_id)),
                      'quarantined', done) AS action,
                   label, {cast_to_doubles("probability")}
            FROM all_rows)
        WHERE action IS NOT NULL""",
)


def _table_stats_per_load(
    table_name: str,
    target: str,
    source: str,
    key_columns: str,
    text_column: str,
    measure: str,
    has_timestamps_expr: str = "NULL",
) -> str:
    """Build SQL for a table's statistics after each daily load. Existing rows have no sequence number or load date."""
    latest_first = "ORDER BY epoch_ms DESC NULLS LAST, seq DESC"
    return f"""SELECT CAST(day AS VARCHAR) AS lake_date, '{table_name}' AS table_name,
            count(*) FILTER (is_loaded AND NOT was_held) AS inserted,
            count(*) FILTER (is_loaded AND was_held) AS updated, count(was_held) AS row_count,
            {double("sum(amount)")} AS measure_sum, CAST(coalesce(sum(length(wording)), 0) AS BIGINT) AS text_chars,
            if('{table_name}' = 'dim_market', count(*) FILTER (is_dated), NULL) AS dated_rows
        FROM days LEFT JOIN (
            SELECT day, bool_or(loaded = day) AS is_loaded, bool_or(loaded IS DISTINCT FROM day) AS was_held,
                   first({text_column} {latest_first}) AS wording, first({measure} {latest_first}) AS amount, {has_timestamps_expr} AS is_dated
            FROM (FROM {target} UNION ALL BY NAME SELECT *, CAST(snapshot_ts AS DATE) AS loaded FROM {source})
            JOIN days ON loaded IS NULL OR loaded <= day GROUP BY day, {key_columns}) USING (day)
        GROUP BY day"""


_NO_MEASURE = "CAST(NULL AS DECIMAL)"
_FACT_KEY = "snapshot_ts, market_id"
_HAS_TIMES = "count(created_at) > 0 AND count(updated_at) > 0"
_LOADED_TABLES = [
    (
        "dim_market",
        "markets",
        "marked_records",
        "market_id",
        "title",
        _NO_MEASURE,
        _HAS_TIMES,
    ),
    (
        "dim_outcome",
        "dim_outcome",
        "new_outcomes",
        "outcome_id",
        "outcome_label",
        _NO_MEASURE,
    ),
    (
        "fact_market_snapshot",
        "facts",
        "marked_records",
        _FACT_KEY,
        "extracted_at",
        "volume",
    ),
    (
        "fact_outcome_snapshot",
        "prices",
        "new_outcomes",
        f"{_FACT_KEY}, outcome_id",
        "extracted_at",
        "probability",
    ),
]

INCREMENTAL_DATABASE_LOAD = statement(
    LAKE_RECORDS,
    MARKETS,
    FACTS,
    PRICES,
    f"new_outcomes AS {unnest_outcomes('marked_records')}",
    "days AS (SELECT DISTINCT CAST(snapshot_ts AS DATE) AS day FROM marked_hours)",
    " UNION ALL ".join(
        _table_stats_per_load(*table_spec) for table_spec in _LOADED_TABLES
    ),
)
