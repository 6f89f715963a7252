"""Queries that return estimates from sketches and machine learning models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from marketlake.models import intent, moves, segments, volume
from marketlake.operators import sketches
from marketlake.operators.levels import stack_levels
from marketlake.plans.settings import FACT_CUTOFF, QUESTION_CUTOFF
from marketlake.session import create_scratch_dir
from marketlake.sources.tables import read_table


def approx_distinct_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one sketch per hourly partition, then use them to estimate distinct markets per hour, per day and overall."""
    sketch_path = f"{create_scratch_dir(spark)}/market_sketches"
    hourly_sketches = sketches.build_hourly_market_sketches(
        read_table(spark, data_dir, "raw_markets")
    )
    hourly_sketches.write.parquet(sketch_path)
    stored_sketches = spark.read.schema(hourly_sketches.schema).parquet(sketch_path)
    return stack_levels(
        hour=sketches.estimate_distinct_markets(stored_sketches, "_dt", "_hour"),
        day=sketches.estimate_distinct_markets(stored_sketches, "_dt"),
        all=sketches.estimate_distinct_markets(stored_sketches),
    ).withColumnsRenamed({"_dt": "lake_date", "_hour": "lake_hour"})


def approx_liquidity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median and upper percentiles of liquidity over all market facts."""
    return sketches.estimate_daily_quantiles(
        read_table(spark, data_dir, "fact_market_snapshot"), "liquidity"
    )


def learn_question_intent(
    spark: SparkSession, data_dir: str, cutoff: datetime = QUESTION_CUTOFF
) -> DataFrame:
    """Train on labelled questions before ``cutoff`` and predict the intent of each question from then on."""
    return intent.train_and_predict_intent(
        read_table(spark, data_dir, "question_log"), cutoff
    )


def forecast_hourly_volume(
    spark: SparkSession, data_dir: str, cutoff: datetime = FACT_CUTOFF
) -> DataFrame:
    """Return each market's forecast and actual hourly traded volume from ``cutoff`` on."""
    return volume.forecast_hourly_volume(
        read_table(spark, data_dir, "fact_market_snapshot"), cutoff
    )


def predict_price_moves(
    spark: SparkSession, data_dir: str, cutoff: datetime = FACT_CUTOFF
) -> DataFrame:
    """Predict the probability of a price move per outcome and hour from ``cutoff`` on, alongside the actual label."""
    outcome_facts = read_table(spark, data_dir, "fact_outcome_snapshot")
    return moves.predict_price_moves(
        outcome_facts, read_table(spark, data_dir, "fact_market_snapshot"), cutoff
    )


def segment_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster markets into four segments by trading activity, liquidity and bid-ask spread."""
    return segments.segment_markets(read_table(spark, data_dir, "fact_market_snapshot"))
