"""Rank markets using both warehouse data and lake rows that have not been loaded yet."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.times import add_hours, instant
from marketlake.operators import records
from marketlake.operators.levels import union_all
from marketlake.operators.merges import deduplicate_latest
from marketlake.operators.rankings import (
    Ranking,
    display_title,
    filter_trailing_window,
    filter_valid_measure,
    value_range,
)
from marketlake.operators.topk import top_k
from marketlake.session import checkpoint
from marketlake.sources.lake import RECORD_ORDER


def rank_with_backlog(
    facts: DataFrame,
    dim_market: DataFrame,
    raw: DataFrame,
    ranking: Ranking,
    now: datetime | None = None,
) -> DataFrame:
    """Compute the market ranking as if the lake rows in ``raw`` had been loaded into the warehouse.

    The warehouse is not modified. The lake is scanned once for the measure's values within the window, and once
    for the titles of the top markets.
    """
    backlog = records.filter_keyed_rows(raw)

    def upsert(existing: DataFrame, updates: DataFrame, *keys: str) -> DataFrame:
        # Existing rows have null RECORD_ORDER columns. Nulls sort first, so any lake row takes precedence.
        return deduplicate_latest(union_all([existing, updates]), keys, RECORD_ORDER)

    # Lake rows before the window only establish that a market exists, so they deduplicate to one row per market.
    hour = records.snapshot_hour()
    measure = ranking.measure
    in_window = hour >= add_hours(instant(now), -ranking.hours)
    in_window_cols = [
        F.when(in_window, hour).alias("snapshot_ts"),
        F.when(in_window, records.measure(measure)).alias(measure),
    ]
    merged_facts = upsert(
        filter_valid_measure(
            filter_trailing_window(facts, ranking.hours, now), measure
        ).select("snapshot_ts", "market_id", measure),
        backlog.select(
            "market_id", *in_window_cols, F.lit(True).alias("known"), *RECORD_ORDER
        ),
        "snapshot_ts",
        "market_id",
    )
    markets = union_all(
        [merged_facts, dim_market.select("market_id", F.lit(True).alias("known"))]
    ).groupBy("market_id")
    aggregations = [
        value_range(measure).alias("change"),
        F.max(measure).alias("latest"),
        F.bool_or("known").alias("known"),
    ]
    changes = (
        markets.agg(*aggregations).filter("known AND latest IS NOT NULL").drop("known")
    )
    top_markets = checkpoint(
        top_k(changes, ranking.size, [F.desc("change"), "market_id"])
    )

    def join_top_markets(df: DataFrame, *extra_cols: str) -> DataFrame:
        return df.select("market_id", "title", "question", *extra_cols).join(
            F.broadcast(top_markets), "market_id"
        )

    with_titles = upsert(
        join_top_markets(dim_market),
        join_top_markets(backlog, *RECORD_ORDER),
        "market_id",
    )
    return (
        with_titles.select("rank", "market_id", display_title(), "change", "latest")
        .orderBy("rank")
        .limit(ranking.size)
    )
