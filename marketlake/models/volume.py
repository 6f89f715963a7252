"""Forecast each market's traded volume for the next hour."""

import math
from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.times import instant
from marketlake.operators.series import with_hourly_volume, adjacent_hour_value
from marketlake.session import checkpoint

RECENT_HOURS = 6
_MAX_LOG_TRADE = math.log(2e18)


def _build_examples(facts: DataFrame) -> DataFrame:
    """Build examples from market hours with a known current and previous volume. Features use only past volumes."""
    market_window = Window.partitionBy("market_id").orderBy("hour")
    hour_of_day_angle = F.col("hour") % 24 * (math.tau / 24)
    hourly_volume = with_hourly_volume(facts).select(
        "market_id", "snapshot_ts", "hour", F.col("traded").cast("double")
    )
    return (
        hourly_volume.withColumns(
            {
                "label": F.log1p("traded"),
                "previous_traded": adjacent_hour_value("traded", -1, "market_id"),
            }
        )
        .withColumn(
            "usual",
            F.avg("label").over(
                market_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .withColumn(
            "recent", F.avg("label").over(market_window.rangeBetween(-RECENT_HOURS, -1))
        )
        .filter(F.col("traded").isNotNull() & F.col("previous_traded").isNotNull())
        .withColumn(
            "features",
            array_to_vector(
                F.array(
                    F.log1p("previous_traded"),
                    "usual",
                    "recent",
                    F.sin(hour_of_day_angle),
                    F.cos(hour_of_day_angle),
                )
            ),
        )
    )


def forecast_hourly_volume(facts: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on the hours before ``cutoff`` and make a one-step-ahead volume forecast for each remaining hour.

    Volume is heavy-tailed, so this fits a linear regression on log volume. The features are the previous hour's
    volume, the market's recent and overall means, and the time of day. With no training data, the forecast falls
    back to the overall mean.
    """
    examples = checkpoint(_build_examples(facts))
    is_training = F.col("snapshot_ts") < instant(cutoff)
    train_df = examples.filter(is_training)
    test_df = examples.filter(~is_training)
    if train_df.isEmpty():
        scored = test_df.withColumn("prediction", F.col("usual"))
    else:
        scored = (
            LinearRegression(solver="normal", regParam=1e-3)
            .fit(train_df)
            .transform(test_df)
        )
    predicted = F.expm1(
        F.least(F.greatest("prediction", F.lit(0.0)), F.lit(_MAX_LOG_TRADE))
    )
    return scored.select(
        "market_id",
        "snapshot_ts",
        "traded",
        "previous_traded",
        predicted.alias("predicted"),
    )
