"""DuckDB reference SQL that computes the ground truth for the estimation queries."""

from marketlake.plans.settings import FACT_CUTOFF
from marketlake.plans.shared_sql import (
    FACTS,
    MARKET_KEY,
    PRICES,
    double,
    timestamp_literal,
    statement,
)

EXACT_DISTINCT_MARKETS = f"""
    SELECT CASE grouping(_dt, _hour) WHEN 0 THEN 'hour' WHEN 1 THEN 'day' ELSE 'all' END AS level,
           _dt AS lake_date, _hour AS lake_hour, count(*) AS records, count(DISTINCT {MARKET_KEY}) AS markets
    FROM raw_markets WHERE {MARKET_KEY} IS NOT NULL GROUP BY ROLLUP (_dt, _hour)"""

SORTED_DAILY_LIQUIDITY = statement(
    FACTS,
    f"""SELECT CAST(snapshot_ts AS DATE) AS snapshot_date, list({double("liquidity")} ORDER BY liquidity) AS ascending
        FROM facts WHERE liquidity IS NOT NULL GROUP BY 1""",
)

FORECAST_HOURS = statement(
    FACTS,
    f"""trades AS (
        SELECT market_id, later.snapshot_ts, {double("greatest(later.volume - earlier.volume, 0)")} AS traded
        FROM facts AS later JOIN facts AS earlier USING (market_id)
        WHERE later.snapshot_ts = earlier.snapshot_ts + INTERVAL 1 HOUR
          AND later.volume IS NOT NULL AND earlier.volume IS NOT NULL)""",
    f"""SELECT market_id, later.snapshot_ts, later.traded, earlier.traded AS previous_traded
        FROM trades AS later JOIN trades AS earlier USING (market_id)
        WHERE later.snapshot_ts = earlier.snapshot_ts + INTERVAL 1 HOUR
          AND later.snapshot_ts >= {timestamp_literal(FACT_CUTOFF)}""",
)

PRICE_MOVES = statement(
    PRICES,
    f"""SELECT market_id, outcome_id, earlier.snapshot_ts, abs(later.probability - earlier.probability) >= 0.02 AS moved
        FROM prices AS earlier JOIN prices AS later USING (market_id, outcome_id)
        WHERE later.snapshot_ts = earlier.snapshot_ts + INTERVAL 1 HOUR AND moved IS NOT NULL
          AND earlier.snapshot_ts >= {timestamp_literal(FACT_CUTOFF)}""",
)

MARKET_TRAITS = """
    SELECT market_id, ln(1 + (max(volume) - min(volume)) / count(*)) AS activity,
           ln(1 + greatest(avg(liquidity), 0)) AS depth, avg(best_ask - best_bid) AS spread
    FROM fact_market_snapshot GROUP BY market_id
    HAVING count(*) >= 2 AND count(volume) > 0 AND count(liquidity) > 0 AND spread IS NOT NULL"""
