"""Infer the winning outcome of each closed market and score how well earlier prices predicted it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.times import add_hours
from marketlake.operators.rankings import DAY, filter_valid_measure
from marketlake.operators.skew import join_skewed
from marketlake.session import materialize_as_parquet


def infer_market_resolutions(
    dim_market: DataFrame, dim_outcome: DataFrame, outcome_facts: DataFrame
) -> DataFrame:
    """Return one resolution per closed market, using only hours in which at least two outcomes have a probability.

    The winner is the most likely outcome in the last such hour, unless the market is ``tied`` or ``unpriced``. Over
    the earlier hours in which the winner has a price, ``brier`` is the mean of the summed squared errors and
    ``hit_rate`` is the fraction in which the winner was the sole leader. All metrics are aggregates, so a market
    with a long history is partially aggregated within each task.
    """
    closed_df = dim_market.filter("closed").select("market_id")
    prices_df = filter_valid_measure(outcome_facts, "probability").join(
        closed_df, "market_id", "left_semi"
    )
    probability = F.col("probability")
    is_priced = F.col("outcomes") >= 2

    # The max and min ids among the most likely outcomes are equal if and only if there is no tie.
    leaders_df = prices_df.groupBy("market_id", "snapshot_ts").agg(
        F.count("*").alias("outcomes"),
        F.max(F.struct(probability, "outcome_id")).alias("top"),
        F.min(F.struct(-probability, "outcome_id"))["outcome_id"].alias("rival"),
    )
    latest_df = (
        leaders_df.filter(is_priced)
        .groupBy("market_id")
        .agg(F.max(F.struct("snapshot_ts", "top", "rival")).alias("at"))
    )
    resolutions_df = materialize_as_parquet(
        latest_df.selectExpr(
            "market_id",
            "at.snapshot_ts AS final_ts",
            "at.top.probability AS final_probability",
            "if(at.top.outcome_id = at.rival, at.rival, NULL) AS winner_id",
        )
    )

    is_winner = F.col("outcome_id") == F.col("winner_id")
    history_df = (
        prices_df.join(resolutions_df.dropna(subset="winner_id"), "market_id")
        .filter("snapshot_ts < final_ts")
        .groupBy("market_id", "snapshot_ts", "final_ts")
        .agg(
            F.count("*").alias("outcomes"),
            F.sum(F.pow(probability - is_winner.cast("int"), 2)).alias("squared_error"),
            F.max(F.when(is_winner, probability)).alias("own"),
            F.max(F.when(~is_winner, probability)).alias("other"),
        )
    )
    day_before_ts = F.when(
        F.col("snapshot_ts") <= add_hours(F.col("final_ts"), -DAY), F.col("snapshot_ts")
    )
    scores_df = (
        history_df.filter(is_priced & F.isnotnull("own"))
        .groupBy("market_id")
        .agg(
            F.count("*").alias("scored_hours"),
            F.avg("squared_error").alias("brier"),
            F.avg((F.col("own") > F.col("other")).cast("int")).alias("hit_rate"),
            F.max_by("own", day_before_ts).alias("day_before_probability"),
        )
    )

    labels_df = dim_outcome.selectExpr(
        "outcome_id AS winner_id", "outcome_label AS winner_label"
    )
    status = (
        F.when(F.isnull("final_ts"), "unpriced")
        .when(F.isnull("winner_id"), "tied")
        .otherwise("resolved")
    )
    return (
        closed_df.join(
            join_skewed(resolutions_df, labels_df, ["winner_id"], "left"),
            "market_id",
            "left",
        )
        .join(scores_df, "market_id", "left")
        .select(
            "market_id",
            status.alias("status"),
            *resolutions_df.columns[1:],
            "winner_label",
            *scores_df.columns[1:]
        )
        .fillna(0, ["scored_hours"])
    )
