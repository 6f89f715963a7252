"""DuckDB reference SQL for the cleaning queries, except those that return JSON strings."""

from marketlake.plans.shared_sql import (
    MARKET_KEY,
    LAKE_RECORDS,
    cast_to_doubles,
    coalesce_non_empty,
    unnest_outcomes,
    statement,
    to_utc,
)

RESOLVE_ALIASES = f"""
    SELECT _extracted_at_epoch_ms AS epoch_ms, _seq AS seq, {MARKET_KEY} AS market_id,
           {coalesce_non_empty("createdat", "created_at")} AS created_at, {coalesce_non_empty("updatedat", "updated_at")} AS updated_at,
           {coalesce_non_empty("bestbid", "best_bid")} AS best_bid, {coalesce_non_empty("bestask", "best_ask")} AS best_ask,
           {coalesce_non_empty("outcomeprices", "outcome_prices")} AS outcome_prices
    FROM raw_markets WHERE {MARKET_KEY} IS NOT NULL"""

CLEAN_NUMBERS = statement(
    LAKE_RECORDS,
    f"SELECT epoch_ms, seq, {cast_to_doubles('volume', 'liquidity', 'best_bid', 'best_ask')} FROM lake_records",
)

CLEAN_TIMESTAMPS = statement(
    LAKE_RECORDS, "SELECT epoch_ms, seq, created_at, updated_at FROM lake_records"
)

CLEAN_TYPED_RECORDS = f"""
    SELECT record_id, date_trunc('hour', {to_utc("extracted_at")}) AS snapshot_ts,
           CASE WHEN createdat <> 0 AND createdat >= -62135596800 AND createdat < 253402300800
                THEN make_timestamp(CAST(floor(createdat) AS BIGINT) * 1000000
                                    + CAST((createdat - floor(createdat)) * 1000000 AS BIGINT)) END AS created_at,
           CASE WHEN isfinite(volume) THEN volume END AS volume,
           CASE WHEN isfinite(liquidity) THEN liquidity END AS liquidity
    FROM market_records"""

NAN_TO_NULL = """
    SELECT record_id, nullif(createdat, 'NaN') AS createdat, nullif(volume, 'NaN') AS volume,
           nullif(liquidity, 'NaN') AS liquidity
    FROM market_records"""

SNAPSHOT_HOUR = statement(
    LAKE_RECORDS, "SELECT epoch_ms, seq, snapshot_ts FROM lake_records"
)

EXPLODE_OUTCOMES = statement(
    LAKE_RECORDS,
    f"""SELECT epoch_ms, seq, market_id, outcome_index, outcome_id, outcome_label, {cast_to_doubles("probability")}
        FROM {unnest_outcomes("keyed_records")}""",
)

# Both projections omit their JSON columns, whose exact formatting is unspecified.
MARKET_ATTRIBUTES = statement(
    LAKE_RECORDS,
    """SELECT epoch_ms, seq, market_id, title, question, slug, active, closed, archived, created_at, updated_at
       FROM keyed_records""",
)

MARKET_MEASURES = statement(
    LAKE_RECORDS,
    f"""SELECT epoch_ms, seq, snapshot_ts, market_id, extracted_at,
               {cast_to_doubles("volume", "liquidity", "best_bid", "best_ask")}
        FROM keyed_records""",
)

LAST_WRITE_WINS = statement(
    LAKE_RECORDS,
    """SELECT DISTINCT ON (snapshot_ts, market_id) snapshot_ts, market_id, epoch_ms, seq, title
       FROM keyed_records ORDER BY epoch_ms DESC, seq DESC""",
)
