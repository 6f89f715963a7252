"""DuckDB SQL equivalents of the time-series queries."""

from marketlake.plans.settings import BOARD_AS_OF
from marketlake.plans.shared_sql import (
    FACTS,
    LAKE_RECORDS,
    PRICES,
    TITLE,
    double,
    cast_to_doubles,
    timestamp_literal,
    statement,
)

ROLLING_RANGE_24H = statement(
    FACTS,
    f"""SELECT market_id, snapshot_ts, count(*) OVER day AS observations,
               {double("max(volume) OVER day - min(volume) OVER day")} AS volume_24h,
               {double("max(liquidity) OVER day - min(liquidity) OVER day")} AS liquidity_change_24h
        FROM facts
        WINDOW day AS (PARTITION BY market_id ORDER BY snapshot_ts RANGE INTERVAL 24 HOURS PRECEDING)""",
)

_DAILY_TRADES = """trades AS (
    SELECT market_id, CAST(snapshot_ts AS DATE) AS snapshot_date, max(volume) - min(volume) AS traded
    FROM facts WHERE volume IS NOT NULL GROUP BY 1, 2)"""

DAILY_VOLUME_LEADERS = statement(
    FACTS,
    _DAILY_TRADES,
    f"""SELECT snapshot_date,
               CAST(row_number() OVER (day ORDER BY trades.traded DESC, market_id) AS INTEGER) AS rank,
               market_id, {TITLE} AS title, {cast_to_doubles("traded")},
               {double("trades.traded")} / nullif({double("sum(trades.traded) OVER day")}, 0) AS day_share
        FROM trades JOIN dim_market USING (market_id)
        WINDOW day AS (PARTITION BY snapshot_date) QUALIFY rank <= 10""",
)

EVENT_VOLUME_ROLLUP = statement(
    FACTS,
    _DAILY_TRADES,
    """tournaments AS (
        SELECT market_id, TRY_CAST(TRY_CAST(raw AS JSON) ->> 'events' AS JSON) -> '$[0].slug' AS first_slug,
               CASE WHEN json_type(first_slug) = 'VARCHAR' THEN nullif(first_slug ->> '$', '') END AS tournament
        FROM dim_market)""",
    f"""SELECT CASE grouping(event_slug, snapshot_date) WHEN 0 THEN 'day' WHEN 1 THEN 'event' ELSE 'all' END AS level,
               event_slug, snapshot_date, count(DISTINCT market_id) AS markets, {double("sum(traded)")} AS traded
        FROM (SELECT *, coalesce(tournament, 'unknown') AS event_slug
              FROM trades LEFT JOIN tournaments USING (market_id))
        GROUP BY ROLLUP (event_slug, snapshot_date)""",
)

OUTCOME_DAILY_CANDLES = statement(
    PRICES,
    f"""SELECT market_id, outcome_id, CAST(snapshot_ts AS DATE) AS snapshot_date,
               arg_min(price, snapshot_ts) AS open_price, max(price) AS high_price, min(price) AS low_price,
               arg_max(price, snapshot_ts) AS close_price, count(*) AS observations
        FROM (SELECT *, {double("probability")} AS price FROM prices WHERE probability IS NOT NULL)
        GROUP BY 1, 2, 3""",
)

FAVOURITE_CHANGES = statement(
    PRICES,
    """favourites AS (
        SELECT * FROM prices WHERE probability IS NOT NULL
        WINDOW hourly AS (PARTITION BY market_id, snapshot_ts ORDER BY probability DESC)
        QUALIFY row_number() OVER hourly = 1 AND probability > lead(probability) OVER hourly)""",
    f"""SELECT market_id, snapshot_ts, lag(snapshot_ts) OVER series AS previous_ts,
               lag(outcome_id) OVER series AS previous_outcome_id, outcome_id, {cast_to_doubles("probability")}
        FROM favourites WINDOW series AS (PARTITION BY market_id ORDER BY snapshot_ts)
        QUALIFY outcome_id <> previous_outcome_id""",
)

MARKET_BOARD = statement(
    FACTS,
    PRICES,
    f"""known AS (
        SELECT market_id, max(snapshot_ts) AS last_snapshot_ts, arg_max(volume, snapshot_ts) AS volume,
               arg_max(liquidity, snapshot_ts) AS liquidity
        FROM facts WHERE snapshot_ts <= {timestamp_literal(BOARD_AS_OF)} GROUP BY market_id)""",
    f"""leaders AS (
        SELECT DISTINCT ON (market_id) * FROM prices
        WHERE snapshot_ts <= {timestamp_literal(BOARD_AS_OF)} AND probability IS NOT NULL
        ORDER BY snapshot_ts DESC, probability DESC, outcome_id)""",
    f"""SELECT market_id, {TITLE} AS title, last_snapshot_ts, {cast_to_doubles("volume", "liquidity")},
               outcome_id AS leader_id, outcome_label AS leader_label, {double("probability")} AS leader_probability
        FROM dim_market JOIN known USING (market_id) LEFT JOIN leaders USING (market_id)
        LEFT JOIN (SELECT outcome_id, outcome_label FROM dim_outcome) USING (outcome_id)""",
)

HOURLY_GRID = statement(
    FACTS,
    """grid AS (
        SELECT market_id, unnest(generate_series(min(snapshot_ts), max(snapshot_ts), INTERVAL 1 HOUR)) AS snapshot_ts
        FROM facts GROUP BY market_id)""",
    """filled AS (
        SELECT market_id, snapshot_ts, facts.market_id IS NOT NULL AS observed,
               last_value(volume IGNORE NULLS) OVER series AS volume,
               last_value(liquidity IGNORE NULLS) OVER series AS liquidity
        FROM grid LEFT JOIN facts USING (market_id, snapshot_ts)
        WINDOW series AS (PARTITION BY market_id ORDER BY snapshot_ts))""",
    f"""SELECT * REPLACE ({cast_to_doubles("volume", "liquidity")}),
               {double("volume - lag(volume) OVER (PARTITION BY market_id ORDER BY snapshot_ts)")} AS traded
        FROM filled""",
)

VOLUME_SPIKES = statement(
    FACTS,
    """trades AS (
        SELECT later.market_id, later.snapshot_ts,
               CAST(greatest(later.volume - earlier.volume, 0) AS DECIMAL(32, 11)) AS traded
        FROM facts AS later JOIN facts AS earlier
          ON later.market_id = earlier.market_id AND later.snapshot_ts = earlier.snapshot_ts + INTERVAL 1 HOUR
        WHERE later.volume IS NOT NULL AND earlier.volume IS NOT NULL)""",
    "medians AS (SELECT market_id, median(traded) AS usual FROM trades GROUP BY market_id HAVING count(*) >= 6)",
    f"""SELECT market_id, snapshot_ts, {cast_to_doubles("traded", "usual")}
        FROM trades JOIN medians USING (market_id) WHERE usual > 0 AND traded > 10 * usual""",
)

MARKET_HISTORY = statement(
    LAKE_RECORDS,
    """flagged AS (
        SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY market_id ORDER BY epoch_ms, seq) AS opens
        FROM (SELECT DISTINCT market_id, epoch_ms, seq, title, active, closed, archived,
                     CAST(json_array(title, active, closed, archived) AS VARCHAR) AS state
              FROM keyed_records))""",
    """SELECT market_id, version, title, active, closed, archived, make_timestamp(min(epoch_ms) * 1000) AS valid_from,
              lead(valid_from) OVER (PARTITION BY market_id ORDER BY version) AS valid_to, count(*) AS records
       FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY market_id ORDER BY epoch_ms, seq) AS version
             FROM flagged)
       GROUP BY market_id, version, title, active, closed, archived""",
)

MARKET_RESOLUTIONS = statement(
    PRICES,
    """priced AS (
        SELECT *, rank() OVER (PARTITION BY market_id, snapshot_ts ORDER BY probability DESC) = 1
                  AND count(*) OVER (PARTITION BY market_id, snapshot_ts, probability) = 1 AS leads
        FROM prices WHERE probability IS NOT NULL QUALIFY count(*) OVER (PARTITION BY market_id, snapshot_ts) >= 2)""",
    """finals AS (
        SELECT DISTINCT ON (market_id) market_id, snapshot_ts AS final_ts, probability AS final_probability,
               if(leads, outcome_id, NULL) AS winner_id
        FROM priced ORDER BY snapshot_ts DESC, probability DESC)""",
    """scored AS (
        SELECT market_id, snapshot_ts, sum(pow(probability - if(outcome_id = winner_id, 1, 0), 2)) AS squared_error,
               bool_or(leads AND outcome_id = winner_id) AS hit, max(probability) FILTER (outcome_id = winner_id) AS own
        FROM priced JOIN finals USING (market_id) WHERE snapshot_ts < final_ts
        GROUP BY market_id, snapshot_ts HAVING own IS NOT NULL)""",
    f"""SELECT market_id,
               CASE WHEN final_ts IS NULL THEN 'unpriced' WHEN winner_id IS NULL THEN 'tied' ELSE 'resolved' END
                   AS status,
               final_ts, {cast_to_doubles("final_probability")}, winner_id,
               (SELECT outcome_label FROM dim_outcome WHERE outcome_id = winner_id) AS winner_label,
               count(own) AS scored_hours, avg(squared_error) AS brier, avg(CAST(hit AS INTEGER)) AS hit_rate,
               {double("arg_max(own, snapshot_ts) FILTER (snapshot_ts <= final_ts - INTERVAL 24 HOURS)")}
                   AS day_before_probability
        FROM dim_market LEFT JOIN finals USING (market_id) LEFT JOIN scored USING (market_id) WHERE closed
        GROUP BY market_id, final_ts, finals.final_probability, winner_id""",
)
