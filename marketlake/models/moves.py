"""Predict whether an outcome's probability will move by at least a threshold within the next hour."""

from datetime import datetime
from decimal import Decimal

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from marketlake.functions.times import instant
from marketlake.operators.rankings import filter_valid_measure
from marketlake.operators.series import adjacent_hour_value, with_epoch_hour
from marketlake.session import checkpoint

MOVE_THRESHOLD = Decimal("0.02")
RECENT_HOURS = 4

_TYPICAL_STEP = 0.35
_OUTCOME_KEY = ("market_id", "outcome_id")


def _build_examples(
    outcome_facts: DataFrame, facts: DataFrame, threshold: Decimal
) -> DataFrame:
    """Build examples from outcome facts with a probability in this hour and the next. Features use no future data."""
    probability = F.col("probability")
    outcome_window = Window.partitionBy(*_OUTCOME_KEY).orderBy("hour")
    hourly_changes = with_epoch_hour(
        filter_valid_measure(outcome_facts, "probability")
    ).select(
        *_OUTCOME_KEY,
        "snapshot_ts",
        "hour",
        probability.cast("double"),
        (
            F.abs(adjacent_hour_value(probability, 1, *_OUTCOME_KEY) - probability)
            >= threshold
        ).alias("moved"),
        (
            F.abs(
                adjacent_hour_value(probability, -1, *_OUTCOME_KEY) - probability
            ).cast("double")
            / float(threshold)
        ).alias("step"),
    )

    def compute_volatility(window: WindowSpec) -> Column:
        # Log of the mean step. tanh dampens outliers, and a prior of two typical steps smooths new outcomes.
        total = F.coalesce(F.sum(F.tanh(F.col("step") / 2)).over(window), F.lit(0))
        return F.log((total + 2 * _TYPICAL_STEP) / (F.count("step").over(window) + 2))

    log_liquidity = F.log1p(F.greatest(F.col("liquidity").cast("double"), F.lit(0.0)))
    bernoulli_variance = F.greatest(probability * (1 - probability), F.lit(0.0))
    return (
        hourly_changes.withColumn(
            "overall",
            compute_volatility(
                outcome_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .withColumn(
            "recent",
            compute_volatility(outcome_window.rangeBetween(1 - RECENT_HOURS, 0)),
        )
        .filter(F.col("moved").isNotNull())
        .join(
            facts.select("market_id", "snapshot_ts", "liquidity"),
            ["market_id", "snapshot_ts"],
            "left",
        )
        .select(
            *_OUTCOME_KEY,
            "snapshot_ts",
            "moved",
            F.array(
                "overall",
                "recent",
                bernoulli_variance,
                log_liquidity,
                F.isnull("liquidity").cast("double"),
            ).alias("features"),
        )
    )


def predict_price_moves(
    outcome_facts: DataFrame,
    facts: DataFrame,
    cutoff: datetime,
    threshold: Decimal = MOVE_THRESHOLD,
) -> DataFrame:
    """Train on the hours before ``cutoff`` and predict the probability of a move (``score``) for each remaining hour.

    Fits a logistic regression on the outcome's volatility, its variance p * (1 - p) and its market's liquidity.
    If the training data lacks either class, the score is the Laplace-smoothed base rate.
    """
    examples = checkpoint(_build_examples(outcome_facts, facts, threshold))
    is_training = F.col("snapshot_ts") < instant(cutoff)
    train_df = examples.filter(is_training)
    test_df = examples.filter(~is_training)
    train_count, move_count = train_df.agg(F.count("*"), F.count_if("moved")).first()
    if 0 < move_count < train_count:
        labelled = train_df.withColumns(
            {
                "label": F.col("moved").cast("int"),
                "features": array_to_vector(F.col("features")),
            }
        )
        model = LogisticRegression(regParam=1e-3, maxIter=15).fit(labelled)
        terms = (
            F.col("features")[index] * float(weight)
            for index, weight in enumerate(model.coefficients.toArray())
        )
        score = 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    else:
        score = F.lit((move_count + 1) / (train_count + 2))
    return test_df.select(*_OUTCOME_KEY, "snapshot_ts", "moved", score.alias("score"))
