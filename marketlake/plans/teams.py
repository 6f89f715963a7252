"""Queries on teams and the matches between them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from marketlake.functions.numbers import decimals_to_doubles
from marketlake.operators import teams
from marketlake.plans.settings import WAREHOUSE_NOW
from marketlake.sources.tables import read_table


def team_volume_7d(
    spark: SparkSession, data_dir: str, now: datetime = WAREHOUSE_NOW
) -> DataFrame:
    """Return each team's traded volume and highest-volume match over the last seven days."""
    outcomes = read_table(spark, data_dir, "dim_outcome")
    facts = read_table(spark, data_dir, "fact_market_snapshot")
    return decimals_to_doubles(
        teams.compute_team_volume(outcomes, facts, now=now)
    ).withColumnRenamed("volume", "volume_7d")


def team_circuits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the match graph, within which teams' odds are comparable."""
    return teams.find_team_components(read_table(spark, data_dir, "dim_outcome"))


def team_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each team from its win probabilities, adjusting for opponent strength."""
    outcomes = read_table(spark, data_dir, "dim_outcome")
    facts = read_table(spark, data_dir, "fact_outcome_snapshot")
    return teams.team_strength(outcomes, facts)
