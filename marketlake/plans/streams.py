"""Queries that replay a stored table through a streaming job and return the job's final output.

Rows arrive out of order across several batches, and the job is stopped and resumed between batches.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.numbers import decimals_to_doubles
from marketlake.functions.times import from_iso_text, utc_date
from marketlake.operators import records, task_sizes
from marketlake.plans.loading import outcome_totals
from marketlake.session import create_scratch_dir
from marketlake.sources.lake import RECORD_ORDER, Lake
from marketlake.sources.markers import final_markers, read_markers
from marketlake.sources.tables import read_for_parsing, read_table, table_path
from marketlake.sources.warehouse import Warehouse, read_star_schema
from marketlake.streaming import ingestion, markets, news, questions
from marketlake.streaming.runner import replay


def _replay_as_stream(table: DataFrame, job: Callable) -> str:
    """Replay ``table`` through ``job(stream, checkpoint_dir, output_dir)`` and return the output directory."""
    work_dir = create_scratch_dir(table.sparkSession)
    output_dir = f"{work_dir}/output"
    replay(
        table,
        work_dir,
        lambda stream, checkpoint_dir: job(stream, checkpoint_dir, output_dir),
    )
    return output_dir


def _read_lake_records(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "raw_markets").select(
        *records.KEY_ALIASES, *fields, *RECORD_ORDER
    )


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest API pages as a stream and reconcile each run's lake row count with its final marker."""
    pages = read_for_parsing(spark, data_dir, "api_pages")
    lake = Lake(spark, _replay_as_stream(pages, ingestion.ingest_pages))
    by_run = records.with_market_fields(lake.read()).groupBy(
        F.col("_extracted_at").alias("extracted_at")
    )
    lake_counts = by_run.agg(
        F.count("*").alias("lake_rows"),
        F.count_distinct(records.market_key()).alias("markets"),
    )
    return (
        final_markers(read_markers(spark, lake.markers_location))
        .join(lake_counts, "extracted_at", "left")
        .select(
            from_iso_text(F.col("extracted_at")).alias("extracted_at"),
            records.snapshot_hour(),
            "lake_rows",
            F.col("row_count").alias("marker_rows"),
            "markets",
        )
        .fillna(0, ["lake_rows", "markets"])
    )


def stream_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each hour into an empty warehouse when its marker arrives, and return the market facts."""
    work_dir = create_scratch_dir(spark)
    lake = Lake(spark, table_path(data_dir, "raw_markets"))
    warehouse = Warehouse(spark, f"{work_dir}/warehouse")
    job = partial(ingestion.load_marked_hours, lake=lake, warehouse=warehouse)
    replay(read_table(spark, data_dir, "lake_markers"), work_dir, job)
    star = warehouse.read()
    join_keys = ["snapshot_ts", "market_id"]
    row_count = star.fact_market_snapshot.count()
    return decimals_to_doubles(
        task_sizes.repartition_by_key(
            star.fact_market_snapshot.select(
                *join_keys, "extracted_at", "volume", "liquidity"
            ),
            join_keys,
            row_count,
        )
        .join(
            outcome_totals(
                task_sizes.repartition_by_key(
                    star.fact_outcome_snapshot, join_keys, row_count
                ),
                *join_keys,
            ),
            join_keys,
            "left",
        )
        .fillna(0, ["outcome_facts"])
    )


def stream_market_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all lake records and return each market's latest state."""
    raw_records = _read_lake_records(
        spark, data_dir, "title", "active", "volume", "liquidity"
    )
    location = _replay_as_stream(raw_records, markets.keep_market_state)
    return decimals_to_doubles(markets.market_state_table(spark, location).rows())


def stream_sliding_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten markets by traded volume per sliding 24-hour window, updated as records arrive."""
    location = _replay_as_stream(
        _read_lake_records(spark, data_dir, "volume"), markets.keep_volume_leaderboard
    )
    return decimals_to_doubles(markets.leaderboard_table(spark, location).rows())


def stream_probability_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for probabilities that moved by at least ten percentage points within an hour."""
    outcome_facts = read_table(spark, data_dir, "fact_outcome_snapshot")
    location = _replay_as_stream(outcome_facts, markets.raise_probability_alerts)
    return decimals_to_doubles(markets.read_alerts(spark, location))


def stream_new_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new stories per source and day, deduplicated across overlapping fetches."""
    location = _replay_as_stream(
        read_for_parsing(spark, data_dir, "news_feeds"), news.keep_stories
    )
    stories = (
        news.stories_table(spark, location)
        .rows()
        .withColumn("first_date", utc_date("first_fetched_at"))
    )
    return stories.groupBy("source", "first_date").agg(F.count("*").alias("stories"))


def stream_news_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each story to the open markets it mentions, updating the links as feeds arrive."""
    star = read_star_schema(spark, data_dir)
    job = partial(
        news.keep_news_links,
        dim_market=star.dim_market,
        facts=star.fact_market_snapshot,
    )
    return news.links_table(
        spark, _replay_as_stream(read_for_parsing(spark, data_dir, "news_feeds"), job)
    ).rows()


def stream_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily question counts per route, updated as questions arrive."""
    location = _replay_as_stream(
        read_table(spark, data_dir, "question_log"), questions.keep_route_counts
    )
    return questions.route_counts_table(spark, location).rows()


def stream_question_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each chat session's questions into conversations as they arrive."""
    location = _replay_as_stream(
        read_table(spark, data_dir, "question_log"), questions.keep_conversations
    )
    return questions.conversations_table(spark, location).rows()
