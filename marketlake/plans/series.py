"""Time-series queries on market data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from marketlake.functions.numbers import decimals_to_doubles
from marketlake.operators import history, resolutions, series
from marketlake.plans.settings import BOARD_AS_OF
from marketlake.sources.tables import read_table
from marketlake.sources.warehouse import read_star_schema


def rolling_range_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 24-hour volume and liquidity change for each market snapshot."""
    ranges = series.compute_rolling_ranges(
        read_table(spark, data_dir, "fact_market_snapshot"), 24
    )
    column_renames = {
        "volume_change": "volume_24h",
        "liquidity_change": "liquidity_change_24h",
    }
    return decimals_to_doubles(ranges).withColumnsRenamed(column_renames)


def daily_volume_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten markets by traded volume per day, with their share of the daily total."""
    star = read_star_schema(spark, data_dir)
    return decimals_to_doubles(
        series.rank_markets_by_daily_volume(star.fact_market_snapshot, star.dim_market)
    )


def event_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up traded volume by tournament and day, with subtotals."""
    star = read_star_schema(spark, data_dir)
    return decimals_to_doubles(
        series.roll_up_event_volume(star.fact_market_snapshot, star.dim_market)
    )


def outcome_daily_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each outcome's daily open, high, low and close (OHLC) prices for charting."""
    return decimals_to_doubles(
        series.build_outcome_daily_candles(
            read_table(spark, data_dir, "fact_outcome_snapshot")
        )
    )


def favourite_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours in which a market's highest-probability outcome changed."""
    return decimals_to_doubles(
        series.detect_favourite_changes(
            read_table(spark, data_dir, "fact_outcome_snapshot")
        )
    )


def market_board(
    spark: SparkSession, data_dir: str, moment: datetime = BOARD_AS_OF
) -> DataFrame:
    """Return each market's latest volume, liquidity and leading outcome as of ``moment``."""
    return decimals_to_doubles(
        series.get_market_state_as_of(read_star_schema(spark, data_dir), moment)
    )


def hourly_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a continuous hourly series for each market, forward-filling missing hours."""
    return decimals_to_doubles(
        series.forward_fill_hourly(read_table(spark, data_dir, "fact_market_snapshot"))
    )


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours in which a market's traded volume exceeded ten times its hourly median."""
    return decimals_to_doubles(
        series.detect_volume_spikes(read_table(spark, data_dir, "fact_market_snapshot"))
    )


def market_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each market's title and status history (SCD Type 2) from the lake, as the dimension overwrites it."""
    return history.market_history(read_table(spark, data_dir, "raw_markets"))


def market_resolutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each closed market's winner from its final prices and score the forecast accuracy of earlier prices."""
    star = read_star_schema(spark, data_dir)
    return decimals_to_doubles(
        resolutions.infer_market_resolutions(
            star.dim_market, star.dim_outcome, star.fact_outcome_snapshot
        )
    )
