"""DuckDB reference SQL for the audit queries."""

from marketlake.plans.shared_sql import (
    FACTS,
    LAKE_HOUR,
    LAKE_RECORDS,
    NOW,
    PRICES,
    TITLE,
    double,
    cast_to_doubles,
    parse_iso_timestamp,
    json_array,
    unnest_outcomes,
    statement,
)

READY_PARTITIONS = statement(
    f"held AS (SELECT {LAKE_HOUR} AS snapshot_ts, count(*) AS raw_rows FROM raw_markets GROUP BY 1)",
    f"""marked AS (
        SELECT DISTINCT ON (_dt, _hour) {LAKE_HOUR} AS snapshot_ts, {parse_iso_timestamp("extracted_at")} AS marked_at, row_count
        FROM lake_markers ORDER BY marked_at DESC)""",
    """SELECT snapshot_ts, row_count IS NOT NULL AS ready, coalesce(raw_rows, 0) AS raw_rows, marked_at,
              row_count AS marker_rows
       FROM held FULL JOIN marked USING (snapshot_ts)""",
)

RECONCILE_MARKERS = """
    SELECT coalesce(extracted_at, _extracted_at) AS extracted_at, max(row_count) AS marker_rows,
           count(_seq) AS lake_rows, count(DISTINCT _seq) AS distinct_rows,
           CASE WHEN marker_rows IS NULL THEN 'unmarked' WHEN distinct_rows < marker_rows THEN 'short'
                WHEN distinct_rows > marker_rows THEN 'excess' WHEN lake_rows > distinct_rows THEN 'replayed'
                ELSE 'ok' END AS status
    FROM (SELECT DISTINCT extracted_at, row_count FROM lake_markers)
    FULL JOIN raw_markets ON extracted_at = _extracted_at
    GROUP BY 1"""

LOAD_SUMMARY = statement(
    LAKE_RECORDS,
    f"""SELECT snapshot_ts, count(*) AS raw_rows, count(*) - count(market_id) AS keyless_rows,
               count(DISTINCT market_id) AS markets, raw_rows - keyless_rows - markets AS replaced_rows,
               count(market_id) FILTER (volume IS NULL) AS no_volume_rows,
               count(market_id) FILTER ({json_array("outcome_prices")} IS NULL
                   OR coalesce(json_array_length({json_array("outcomes")}), 0) = 0) AS no_outcome_rows
        FROM lake_records GROUP BY snapshot_ts""",
)

VOLUME_REGRESSIONS = statement(
    LAKE_RECORDS,
    """peaks AS (
        SELECT *, max(volume) OVER (PARTITION BY market_id ORDER BY epoch_ms, seq) AS earlier_peak,
               earlier_peak - volume AS shortfall
        FROM (SELECT DISTINCT epoch_ms, seq, market_id, volume FROM keyed_records))""",
    f"SELECT * REPLACE ({cast_to_doubles('volume', 'earlier_peak', 'shortfall')}) FROM peaks WHERE shortfall > 0",
)

AUDIT_KEYS = statement(
    LAKE_RECORDS,
    f"lake_outcomes AS {unnest_outcomes('keyed_records')}",
    "\nUNION ALL\n".join(
        f"""SELECT '{origin}' AS origin, '{name}' AS key_name, count(*) AS total_rows,
                   count(*) - count(market_id) AS null_key_rows,
                   count(market_id) FILTER (copy = 2) AS duplicate_keys,
                   count(market_id) FILTER (copy > 1) AS surplus_rows
            FROM (SELECT market_id, row_number() OVER (PARTITION BY {key}) AS copy FROM {table})"""
        for name, key, stored, staged in [
            ("market", "market_id", "dim_market", "lake_records"),
            (
                "market_fact",
                "snapshot_ts, market_id",
                "fact_market_snapshot",
                "lake_records",
            ),
            ("outcome", "outcome_id", "dim_outcome", "lake_outcomes"),
            (
                "outcome_position",
                "market_id, outcome_index",
                "dim_outcome",
                "lake_outcomes",
            ),
            (
                "outcome_fact",
                "snapshot_ts, market_id, outcome_id",
                "fact_outcome_snapshot",
                "lake_outcomes",
            ),
        ]
        for origin, table in [("stored", stored), ("staged", staged)]
    ),
)

AUDIT_FOREIGN_KEYS = "\nUNION ALL\n".join(
    f"""SELECT '{child}' AS child_table, '{key}' AS key_column, {key} AS missing_key, count(*) AS orphan_rows
        FROM {child} WHERE {key} NOT IN (SELECT {key} FROM {parent}) GROUP BY {key}"""
    for child, key, parent in [
        ("fact_market_snapshot", "market_id", "dim_market"),
        ("dim_outcome", "market_id", "dim_market"),
        ("fact_outcome_snapshot", "market_id", "dim_market"),
        ("fact_outcome_snapshot", "outcome_id", "dim_outcome"),
    ]
)

AUDIT_OUTCOME_FACTS = statement(
    FACTS,
    PRICES,
    f"""SELECT snapshot_ts, market_id, outcome_id,
               CASE WHEN prices.market_id IS NULL THEN 'missing' WHEN listed.market_id IS NULL THEN 'unexpected'
                    WHEN listed.probability IS DISTINCT FROM prices.probability THEN 'differs' END AS problem,
               {double("listed.probability")} AS expected_probability,
               {double("prices.probability")} AS stored_probability
        FROM {unnest_outcomes("facts")} AS listed FULL JOIN prices USING (snapshot_ts, market_id, outcome_id)
        WHERE problem IS NOT NULL""",
)

QUOTE_ANOMALIES = statement(
    FACTS,
    PRICES,
    f"""SELECT snapshot_ts, market_id, 'crossed' AS problem, {double("best_bid - best_ask")} AS amount
        FROM facts WHERE best_bid > best_ask
        UNION ALL
        SELECT snapshot_ts, market_id, 'sum_off', {double("sum(probability) - 1")}
        FROM prices GROUP BY snapshot_ts, market_id
        HAVING count(*) >= 2 AND count(*) = count(probability) AND abs(sum(probability) - 1) > 0.02""",
)

SNAPSHOT_GAPS = statement(
    FACTS,
    """gaps AS (
        SELECT market_id, snapshot_ts + INTERVAL 1 HOUR AS gap_start,
               lead(snapshot_ts) OVER (PARTITION BY market_id ORDER BY snapshot_ts) - INTERVAL 1 HOUR AS gap_end,
               date_diff('hour', gap_start, gap_end) + 1 AS missing_hours
        FROM facts)""",
    """SELECT *, missing_hours - (SELECT count(*) FROM (SELECT DISTINCT snapshot_ts FROM facts)
                                  WHERE snapshot_ts BETWEEN gap_start AND gap_end) AS outage_hours
       FROM gaps WHERE missing_hours > 0""",
)

STALE_ACTIVE_MARKETS = statement(
    FACTS,
    f"""SELECT market_id, {TITLE} AS title, max(snapshot_ts) AS last_snapshot_ts,
               date_diff('hour', last_snapshot_ts, {NOW}) AS silent_hours
        FROM dim_market LEFT JOIN facts USING (market_id) WHERE active
        GROUP BY 1, 2 HAVING count(*) FILTER (snapshot_ts >= {NOW} - INTERVAL 24 HOURS) = 0""",
)
