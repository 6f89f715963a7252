"""Repair broken foreign keys left in a warehouse by interrupted loads or partial copies.

Each market fact stores its full raw record, so missing dimension rows and outcome facts can be restored from it.
Rows that are still orphaned after that are quarantined.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.functions.columns import once
from marketlake.functions.json_text import json_boolean, json_string, parse_json
from marketlake.operators import merges, records, task_sizes
from marketlake.operators.audits import audit_foreign_keys
from marketlake.session import (
    broadcast_if_small,
    materialize_as_parquet,
    require_settings,
)
from marketlake.sources.keyed_table import KeyedTable
from marketlake.sources.warehouse import (
    PRIMARY_KEYS,
    StarSchema,
    Warehouse,
    with_partition_columns,
)

INSERTED = "inserted"
CORRECTED = "corrected"
QUARANTINED = "quarantined"


def _find_missing_keys(
    child_df: DataFrame, parent_df: DataFrame, column: str
) -> DataFrame:
    """Return the ``column`` values in ``child_df`` but not ``parent_df``. There are usually few enough to broadcast."""
    return broadcast_if_small(
        materialize_as_parquet(
            child_df.select(column).distinct().join(parent_df, column, "left_anti")
        )
    )


def _with_orphan_flag(
    df: DataFrame, missing_keys: Mapping[str, DataFrame]
) -> DataFrame:
    """Add ``is_orphan``, which is true if any of a row's foreign keys is null or listed in ``missing_keys``."""
    df = df.withColumn("is_orphan", F.lit(False))
    for column, keys_df in missing_keys.items():
        joined_df = df.join(
            keys_df.withColumn("is_missing", F.lit(True)), column, "left"
        )
        is_orphan = F.col("is_orphan") | F.isnotnull("is_missing") | F.isnull(column)
        df = joined_df.withColumn("is_orphan", is_orphan).select(*df.columns)
    return df


def _find_orphans(df: DataFrame, missing_keys: Mapping[str, DataFrame]) -> DataFrame:
    return _with_orphan_flag(df, missing_keys).filter("is_orphan").drop("is_orphan")


def _recover_missing_markets(star: StarSchema[DataFrame]) -> DataFrame:
    """Rebuild each market missing from the dimension, using its latest fact whose ``raw`` is a JSON object."""

    def get_field(name: str) -> Column:
        case_insensitive_matches = F.map_values(
            F.map_filter("record", lambda key, _: F.lower(key) == name)
        )
        return F.coalesce(
            F.try_element_at("record", F.lit(name)), F.get(case_insensitive_matches, 0)
        )

    facts_df = star.fact_market_snapshot
    orphans_df = _find_orphans(
        facts_df,
        {"market_id": _find_missing_keys(facts_df, star.dim_market, "market_id")},
    )
    parsed_df = orphans_df.withColumn(
        "record", once(parse_json(F.col("raw"), "map<string,variant>"))
    ).dropna(subset="record")
    fields = {
        field.name: (
            json_boolean if field.dataType == schemas.BOOLEAN else json_string
        )(get_field(field.name))
        for field in schemas.MARKET_FIELDS
        if field.name != "market_id"
    }
    markets_df = parsed_df.withColumns(fields).select(
        "market_id",
        "snapshot_ts",
        *records.ATTRIBUTES,
        *map(records.record_time, records.TIMESTAMP_FIELDS),
        "raw",
    )
    return merges.deduplicate_latest(
        markets_df,
        ["market_id"],
        ["snapshot_ts"],
        never_erased=records.TIMESTAMP_FIELDS,
    )


def _get_rows_to_restore(star: StarSchema[DataFrame]) -> StarSchema[DataFrame]:
    """Return the rows to upsert into each table, with their ``action`` and source ``snapshot_ts``."""
    facts_df = star.fact_market_snapshot
    passthrough_columns = ["snapshot_ts", "market_id", "extracted_at"]
    expected_df = records.outcome_facts(
        records.explode_outcome_pairs(
            facts_df, F.col("outcomes"), F.col("outcome_prices"), passthrough_columns
        )
    )

    unmatched_df = expected_df.join(star.dim_outcome, "outcome_id", "left_anti")
    labels_df = unmatched_df.select(*schemas.DIM_OUTCOME.names, "snapshot_ts")
    outcomes_df = merges.deduplicate_latest(labels_df, ["outcome_id"], ["snapshot_ts"])

    join_keys = list(PRIMARY_KEYS.fact_outcome_snapshot)
    stored_df = star.fact_outcome_snapshot.select(
        *join_keys, F.struct("probability").alias("stored")
    )
    row_count = facts_df.count() + stored_df.count()
    expected_df, stored_df = (
        task_sizes.repartition_by_key(df, join_keys, row_count)
        for df in (expected_df, stored_df)
    )
    mismatched_df = expected_df.join(stored_df, join_keys, "left").filter(
        "stored IS NULL OR NOT stored.probability <=> probability"
    )
    insert_dfs = (
        df.withColumn("action", F.lit(INSERTED))
        for df in (_recover_missing_markets(star), outcomes_df, facts_df.limit(0))
    )
    return StarSchema(
        *insert_dfs,
        mismatched_df.withColumn(
            "action", F.when(F.isnull("stored"), INSERTED).otherwise(CORRECTED)
        ),
    )


def plan_repair(warehouse: Warehouse) -> StarSchema[DataFrame]:
    """Return the full rows a repair would affect in each table, with their final ``action``. No table is modified."""
    parent_keys: dict[str, DataFrame] = {}
    plan = []
    for table, restored_df in zip(
        warehouse.tables, _get_rows_to_restore(warehouse.read()), strict=True
    ):
        stored_df = table.read().withColumn("action", F.lit(None).cast("string"))
        updates_df = materialize_as_parquet(
            with_partition_columns(restored_df, table, "action")
        )
        foreign_keys = sorted(parent_keys.keys() & set(stored_df.columns))
        # Check foreign keys using only the key columns, so valid rows (the vast majority) are never shuffled.
        missing_keys = {
            column: _find_missing_keys(
                stored_df.unionByName(updates_df), parent_keys[column], column
            )
            for column in foreign_keys
        }
        flagged_df = _with_orphan_flag(
            merges.upsert(
                _find_orphans(stored_df, missing_keys), updates_df, table.keys
            ),
            missing_keys,
        )
        action = F.when(F.col("is_orphan"), QUARANTINED).otherwise(F.col("action"))
        changes_df = materialize_as_parquet(
            flagged_df.withColumn("action", action).drop("is_orphan")
        )
        plan.append(changes_df)
        if len(table.keys) == 1:
            valid_df = merges.upsert(stored_df, changes_df, table.keys).filter(
                ~F.col("action").eqNullSafe(QUARANTINED)
            )
            parent_keys[table.keys[0]] = valid_df.select(*table.keys)
    return StarSchema(*plan)


def _apply_repairs(
    changes_df: DataFrame, table: KeyedTable, quarantine: KeyedTable
) -> None:
    is_quarantined = F.col("action") == QUARANTINED
    quarantine.upsert(changes_df.filter(is_quarantined).drop("action"))
    table.amend(changes_df, changes_df.filter(~is_quarantined).drop("action"))


def repair(warehouse: Warehouse, quarantine_location: str) -> StarSchema[DataFrame]:
    """Apply and return the plan from :func:`plan_repair`. The quarantine has the same layout as a warehouse.

    Rows are written to the quarantine before they are deleted, and dimensions are repaired before their facts, so an
    interrupted repair loses no data and can be completed by rerunning it.
    """
    require_settings(quarantine_location=quarantine_location)
    quarantine = Warehouse(warehouse.spark, quarantine_location).create()
    plan = plan_repair(warehouse)
    for step in zip(plan, warehouse.tables, quarantine.tables, strict=True):
        _apply_repairs(*step)
    warehouse.refresh_catalog()
    if violation := audit_foreign_keys(warehouse.read()).first():
        raise RuntimeError(f"a reference is still broken after the repair: {violation}")
    return plan
