"""Team metrics and match graph analysis, derived from outcome labels."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.operators.graphs import connected_components, solve_laplacian
from marketlake.operators.rankings import (
    WEEK,
    compute_market_ranges,
    filter_valid_measure,
)
from marketlake.operators.skew import join_skewed
from marketlake.session import checkpoint

# Outcome labels of binary markets that are not team names.
NON_TEAM_LABELS = ("", "Yes", "No", "Over", "Under")

# Clamp win probabilities to these bounds so that settled matches do not produce infinite log odds.
PROBABILITY_BOUNDS = (0.01, 0.99)


def matches(dim_outcome: DataFrame) -> DataFrame:
    """Return markets with exactly two outcomes naming different teams, pivoted to ``team_0`` and ``team_1``."""

    def get_outcome_field(index: int, column: str) -> Column:
        return F.max(F.when(F.col("outcome_index") == index, F.col(column)))

    home, away = F.col("team_0"), F.col("team_1")
    return (
        dim_outcome.groupBy("market_id")
        .agg(
            F.count("*").alias("outcomes"),
            *(
                get_outcome_field(index, "outcome_label").alias(f"team_{index}")
                for index in (0, 1)
            ),
            *(
                get_outcome_field(index, "outcome_id").alias(f"outcome_{index}")
                for index in (0, 1)
            ),
        )
        .filter(
            (F.col("outcomes") == 2)
            & (home != away)
            & ~home.isin(*NON_TEAM_LABELS)
            & ~away.isin(*NON_TEAM_LABELS)
        )
        .drop("outcomes")
    )


def explode_match_sides(matches_df: DataFrame) -> DataFrame:
    """Explode each match into one row per ``team``, with its ``side``, ``opponent`` and ``outcome_id``."""
    side_structs = [
        F.struct(
            F.lit(side).alias("side"),
            F.col(f"team_{side}").alias("team"),
            F.col(f"team_{1 - side}").alias("opponent"),
            F.col(f"outcome_{side}").alias("outcome_id"),
        )
        for side in (0, 1)
    ]
    return matches_df.select("*", F.inline(F.array(*side_structs))).drop(
        "team_0", "team_1", "outcome_0", "outcome_1"
    )


def compute_team_volume(
    dim_outcome: DataFrame,
    facts: DataFrame,
    hours: int = WEEK,
    now: datetime | None = None,
) -> DataFrame:
    """Return each team's traded volume over the last ``hours`` and its highest-volume match."""
    volume_changes = compute_market_ranges(facts, [("volume", hours)], now).select(
        "market_id", "change"
    )
    top_market = F.min(F.struct(-F.col("change"), "market_id"))
    return (
        explode_match_sides(matches(dim_outcome).join(volume_changes, "market_id"))
        .groupBy("team")
        .agg(
            F.count("*").alias("matches"),
            F.sum("change").alias("volume"),
            top_market["market_id"].alias("top_market_id"),
        )
    )


def find_team_components(dim_outcome: DataFrame) -> DataFrame:
    """Find each team's connected component (``circuit``) in the match graph, labelled by its minimum team name."""
    matches_df = checkpoint(matches(dim_outcome))
    components = connected_components(
        matches_df.select(F.col("team_0").alias("node"), F.col("team_1").alias("other"))
    )
    teams = (
        explode_match_sides(matches_df)
        .groupBy("team")
        .agg(F.count("*").alias("matches"))
    )
    members = checkpoint(
        teams.join(components.withColumnRenamed("node", "team"), "team")
    )
    # Aggregate and join back, because a window would put the largest component in a single partition.
    component_stats = members.groupBy("component").agg(
        F.min("team").alias("circuit"), F.count("*").alias("circuit_size")
    )
    return join_skewed(members, component_stats, ["component"]).select(
        "team", "circuit", "circuit_size", "matches"
    )


def team_strength(
    dim_outcome: DataFrame, outcome_facts: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Fit a ``strength`` per team, such that the ratio of two strengths estimates the odds between the teams.

    Log strengths are fitted by ridge regression: their differences approximate each match's latest log odds,
    subject to an L2 penalty. Each log strength is within ``tolerance`` of the optimum.
    """
    latest_probabilities = (
        filter_valid_measure(outcome_facts, "probability")
        .groupBy("market_id", F.col("outcome_id").alias("outcome_0"))
        .agg(F.max_by("probability", "snapshot_ts").cast("double").alias("probability"))
    )
    low, high = PROBABILITY_BOUNDS
    clamped_probability = F.least(F.greatest("probability", F.lit(low)), F.lit(high))
    log_odds = (1 - 2 * F.col("side")) * F.log(
        clamped_probability / (1 - clamped_probability)
    )
    edges = checkpoint(
        explode_match_sides(
            matches(dim_outcome).join(latest_probabilities, ["market_id", "outcome_0"])
        )
        .groupBy(F.col("team").alias("node"), F.col("opponent").alias("other"))
        .agg(F.count("*").alias("weight"), F.sum(log_odds).alias("pull"))
    )
    return solve_laplacian(edges, tolerance).select(
        F.col("node").alias("team"),
        F.col("degree").alias("matches"),
        F.exp("value").alias("strength"),
    )
