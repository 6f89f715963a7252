"""DuckDB SQL equivalents of the team queries."""

from marketlake.plans.shared_sql import FACTS, MATCHES, NOW, double, statement

TEAM_VOLUME_7D = statement(
    FACTS,
    MATCHES,
    f"""trades AS (
        SELECT market_id, max(volume) - min(volume) AS traded FROM facts
        WHERE volume IS NOT NULL AND snapshot_ts >= {NOW} - INTERVAL 7 DAYS GROUP BY market_id)""",
    f"""SELECT team, count(*) AS matches, {double("sum(traded)")} AS volume_7d,
               first(market_id ORDER BY traded DESC, market_id) AS top_market_id
        FROM sides JOIN trades USING (market_id) GROUP BY team""",
)

TEAM_CIRCUITS = statement(
    MATCHES,
    "links AS (SELECT DISTINCT one.team, two.team AS other FROM sides AS one JOIN sides AS two USING (market_id))",
    """reach AS (
        SELECT * FROM links
        UNION
        SELECT reach.team, links.other FROM reach JOIN links ON links.team = reach.other)""",
    """SELECT team, min(other) AS circuit, count(*) AS circuit_size,
              (SELECT count(*) FROM sides WHERE sides.team = reach.team) AS matches
       FROM reach GROUP BY team""",
)
