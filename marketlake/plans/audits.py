"""Data quality queries for the lake and the warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from marketlake.functions.numbers import decimals_to_doubles
from marketlake.operators import audits, history, lake_health
from marketlake.plans.settings import WAREHOUSE_NOW
from marketlake.sources.tables import read_for_parsing, read_table
from marketlake.sources.warehouse import read_star_schema


def ready_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which hourly partitions are ready to load and which still lack a completion marker."""
    raw = read_table(spark, data_dir, "raw_markets")
    markers = read_table(spark, data_dir, "lake_markers")
    return lake_health.get_partition_readiness(raw, markers)


def reconcile_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run's marker row count with the lake to detect lost and replayed runs."""
    raw = read_table(spark, data_dir, "raw_markets")
    markers = read_table(spark, data_dir, "lake_markers")
    return lake_health.reconcile_markers(raw, markers)


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that a load reads, drops, replaces or leaves with missing values, per hourly partition."""
    return lake_health.summarize_load(read_for_parsing(spark, data_dir, "raw_markets"))


def volume_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lake records whose cumulative volume decreased, which the volume rankings assume never happens."""
    return decimals_to_doubles(
        history.volume_regressions(read_table(spark, data_dir, "raw_markets"))
    )


def audit_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and duplicate keys in the warehouse and in the staged lake rows."""
    staged = audits.staged_keys(read_for_parsing(spark, data_dir, "raw_markets"))
    return audits.audit_keys(
        {"stored": read_star_schema(spark, data_dir), "staged": staged}
    )


def audit_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find market and outcome foreign keys with no matching dimension row."""
    return audits.audit_foreign_keys(read_star_schema(spark, data_dir))


def audit_outcome_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the outcome facts and the price arrays, such as those left by a partial load."""
    facts = read_for_parsing(spark, data_dir, "fact_market_snapshot")
    return decimals_to_doubles(
        audits.audit_outcome_facts(
            facts, read_table(spark, data_dir, "fact_outcome_snapshot")
        )
    )


def quote_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find market snapshots with a bid above the ask, or with probabilities that do not sum to one."""
    star = read_star_schema(spark, data_dir)
    return decimals_to_doubles(
        audits.quote_anomalies(star.fact_market_snapshot, star.fact_outcome_snapshot)
    )


def snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each market's hourly series, and count the hours of each due to a pipeline-wide outage."""
    return audits.snapshot_gaps(read_table(spark, data_dir, "fact_market_snapshot"))


def stale_active_markets(
    spark: SparkSession, data_dir: str, now: datetime = WAREHOUSE_NOW
) -> DataFrame:
    """Find markets that are still flagged active but have had no snapshot for over a day."""
    star = read_star_schema(spark, data_dir)
    return audits.stale_active_markets(
        star.dim_market, star.fact_market_snapshot, now=now
    )
