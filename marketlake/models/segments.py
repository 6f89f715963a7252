"""Cluster markets into segments by trading behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.rankings import value_range
from marketlake.session import checkpoint

FEATURES = ("activity", "depth", "spread")


def compute_market_features(facts: DataFrame) -> DataFrame:
    """Compute each market's traded volume per snapshot and mean liquidity (both log-scaled), and mean bid-ask spread.

    Markets with a single snapshot, or with a null in any of the three features, are dropped.
    """
    mean_liquidity = F.avg("liquidity").cast("double")
    return (
        facts.groupBy("market_id")
        .agg(
            F.when(
                F.count("*") >= 2,
                F.log1p(value_range("volume").cast("double") / F.count("*")),
            ).alias("activity"),
            F.log1p(F.when(mean_liquidity < 0, 0.0).otherwise(mean_liquidity)).alias(
                "depth"
            ),
            F.avg(F.col("best_ask") - F.col("best_bid")).cast("double").alias("spread"),
        )
        .dropna()
    )


def segment_markets(
    facts: DataFrame, num_segments: int = 4, seed: int = 1
) -> DataFrame:
    """Assign each market a zero-based ``segment`` using k-means on standardised :func:`compute_market_features`."""
    features = checkpoint(compute_market_features(facts))
    if features.isEmpty():
        return features.withColumn("segment", F.lit(0))
    vectors = features.withColumn("point", array_to_vector(F.array(*FEATURES)))
    scaled = (
        StandardScaler(inputCol="point", outputCol="features", withMean=True)
        .fit(vectors)
        .transform(vectors)
    )
    model = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=5e-3, predictionCol="segment"
    ).fit(scaled)
    return model.transform(scaled).select("market_id", *FEATURES, "segment")
