from collections import Counter

import pytest
from pyspark.sql import DataFrame

from marketlake import session
from marketlake.llm import rows
from marketlake.llm.rows import lookup_join, skew_safe_semi_join
from tests.llm.corpus import get_executed_plan


@pytest.fixture
def unbroadcast(spark, monkeypatch):
    """Return a session with broadcast joins and adaptive query execution (AQE) disabled."""
    monkeypatch.setattr(session, "BROADCAST_ROWS", 0)
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    new_session.conf.set("spark.sql.adaptive.enabled", False)
    return new_session


def count_shuffled_rows(executed_df: DataFrame) -> int:
    def sum_shuffle_records(node):
        metrics = node.metrics()
        children = node.children()
        records_written = (
            metrics.apply("shuffleRecordsWritten").value()
            if metrics.contains("shuffleRecordsWritten")
            else 0
        )
        return records_written + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    return sum_shuffle_records(executed_df._jdf.queryExecution().executedPlan())


@pytest.mark.parametrize("max_cells", [2, rows._MAX_CELLS])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_matches_plain_join_regardless_of_filter_saturation(
    unbroadcast, monkeypatch, how, max_cells
):
    monkeypatch.setattr(rows, "_MAX_CELLS", max_cells)
    left_df = unbroadcast.range(600).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id > 9 THEN id END AS key", "id AS text"
    )
    lookup_df = unbroadcast.range(0, 900, 7).selectExpr(
        "nullif(id, 14) AS key", "-id AS found"
    )
    joined_df = lookup_join(left_df, lookup_df, "key", keep_unmatched=how == "left")
    assert Counter(joined_df.collect()) == Counter(
        left_df.join(lookup_df, "key", how).collect()
    )


def test_lookup_join_does_not_shuffle_unmatched_rows(unbroadcast):
    joined_df = lookup_join(
        unbroadcast.range(50_000),
        unbroadcast.range(0, 50_000, 50),
        "id",
        keep_unmatched=True,
    )
    assert len(joined_df.collect()) == 50_000
    assert 2_000 <= count_shuffled_rows(joined_df) < 3_000


@pytest.fixture
def skewed(unbroadcast):
    """Return a DataFrame where a third of the rows share one key, with AQE thresholds low enough to detect the skew."""
    for name, value in {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.enabled": True,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    }.items():
        unbroadcast.conf.set(name, value)
    return unbroadcast.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )


def test_semi_join_splits_key_skewed_on_both_sides(skewed):
    joined_df = skew_safe_semi_join(skewed, skewed.filter("key < 3"), "key")
    assert len(joined_df.collect()) == 10_002
    assert "skew=true" in get_executed_plan(joined_df)


@pytest.mark.parametrize(
    ("keep_unmatched", "expected"), [(False, 10_002), (True, 30_000)]
)
def test_non_broadcast_lookup_join_splits_skewed_key(skewed, keep_unmatched, expected):
    joined_df = lookup_join(
        skewed,
        session.materialize_as_parquet(skewed.sparkSession.range(3).toDF("key")),
        "key",
        keep_unmatched,
    )
    assert len(joined_df.collect()) == expected
    assert "skew=true" in get_executed_plan(joined_df)
