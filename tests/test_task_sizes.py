"""Tests that large inputs increase the task count rather than the task size, without changing the results."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.jobs.compact import compact
from marketlake.jobs.repair import repair
from marketlake.operators import records, task_sizes
from marketlake.sources.lake import Lake
from marketlake.sources import paging
from marketlake.sources.keyed_table import KeyedTable
from marketlake.sources.warehouse import Warehouse
from marketlake.streaming import news
from marketlake.streaming.runner import arrivals, replay, start
from tests.support import (
    at,
    fact,
    make_df,
    lake_row,
    outcomes,
    price,
    collect_sorted_rows,
    rss,
    make_star_schema,
)

OUTCOME_FIELDS = {"outcomes": ["Yes", "No"], "outcomeprices": ["0.4", "0.6"]}


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(task_sizes, "TASK_BYTES", 20_000)
    monkeypatch.setattr(task_sizes, "TASK_ROWS", 50)


@pytest.fixture
def no_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def make_large_partition_df(spark):
    return make_df(
        spark,
        schemas.RAW_MARKETS,
        [lake_row(at(1), n, id=f"m{n}", **OUTCOME_FIELDS) for n in range(400)],
    )


def max_rows_per_file(df):
    return max(
        row["count"] for row in df.groupBy(F.input_file_name()).count().collect()
    )


def test_repartition_for_write_preserves_data_and_bounds_partition_size(
    spark, small_tasks
):
    schema = "day int, task long, `a.b` string, size decimal(28,10), _0 timestamp, folder array<double>"
    rows = [
        (n % 3 or None, n, "ñ🔥 " * (n % 9) or None, n / 8, at(microseconds=n), [n / 3])
        for n in range(2_000)
    ]
    df = make_df(spark, schema, rows * 2)
    repartitioned_df = task_sizes.repartition_for_write(df, ["day"], ["task"])
    assert repartitioned_df.dtypes == df.dtypes and collect_sorted_rows(
        repartitioned_df
    ) == collect_sorted_rows(df)
    counts = (
        repartitioned_df.groupBy(F.spark_partition_id().alias("part"), "day")
        .count()
        .collect()
    )
    assert (
        max(row["count"] for row in counts) < 300
        and len(counts) <= len({row.part for row in counts}) + 2
    )


def test_warehouse_fill_splits_large_partition_across_tasks(
    spark, tmp_path, small_tasks
):
    source_tables = make_star_schema(
        spark,
        fact_market_snapshot=[fact(1, f"m{n}", n, raw="x" * 300) for n in range(400)],
    )
    facts_df = (
        Warehouse(spark, tmp_path)
        .fill(source_tables)
        .tables.fact_market_snapshot.rows()
    )
    assert collect_sorted_rows(facts_df) == collect_sorted_rows(
        source_tables.fact_market_snapshot
    )
    assert max_rows_per_file(facts_df) < 100


def test_repair_splits_large_partition_across_tasks(spark, tmp_path, small_tasks):
    market_ids = [f"m{n}" for n in range(400)]
    source_tables = make_star_schema(
        spark,
        dim_market=[{"market_id": market_id} for market_id in market_ids],
        dim_outcome=[
            row for market_id in market_ids for row in outcomes(market_id, "A")
        ],
        fact_market_snapshot=[
            fact(1, market_id, outcomes='["A"]', outcome_prices="[1]")
            for market_id in market_ids
        ],
        fact_outcome_snapshot=[
            price(1, f"{market_id}:0", int(market_id != "m7")) | {"raw": "x" * 600}
            for market_id in market_ids
        ],
    )
    warehouse = Warehouse(spark, tmp_path / "tables").fill(source_tables)
    changes = repair(warehouse, str(tmp_path / "orphans"))
    assert collect_sorted_rows(
        changes.fact_outcome_snapshot, "outcome_id", "action"
    ) == [("m7:0", "corrected")]
    facts_df = warehouse.tables.fact_outcome_snapshot.rows()
    assert collect_sorted_rows(facts_df, "market_id", "probability") == [
        (market_id, 1) for market_id in sorted(market_ids)
    ]
    assert max_rows_per_file(facts_df) < 60


def test_compaction_splits_large_partition_across_tasks(spark, tmp_path, small_tasks):
    source_path = str(tmp_path / "lake")
    target_path = str(tmp_path / "compacted")
    raw_df = make_large_partition_df(spark)
    assert (
        Lake(spark, source_path).write(raw_df.union(raw_df.filter("_seq < 100"))) == 500
    )
    assert compact(spark, source_path, target_path) == 400
    compacted_df = Lake(spark, target_path).read()
    assert collect_sorted_rows(compacted_df, *raw_df.columns) == collect_sorted_rows(
        raw_df
    )
    assert max_rows_per_file(compacted_df) < 100


@pytest.mark.parametrize(
    "prepare", [task_sizes.for_small_groups, task_sizes.for_large_groups]
)
def test_hot_key_is_spread_across_partitions(spark, small_tasks, prepare):
    df = prepare(
        spark.range(400, numPartitions=8).withColumn("key", F.lit("hot")), ["key"], 400
    )
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 400 and max(partition_sizes) <= 200


def test_link_replacement_avoids_sort_merge_anti_join(
    spark, tmp_path, monkeypatch, capsys, small_tasks, no_broadcasts
):
    def explain_and_replace(table, days, rows, original_replace=KeyedTable.replace):
        rows.explain()
        original_replace(table, days, rows)

    def run_and_get_anti_join_strategies(hour, *items):
        make_df(
            spark, schemas.NEWS_FEEDS, [(hour, None, at(hour), "x", rss(*items))]
        ).write.parquet(input_path, "append")
        feeds_df = arrivals(spark, input_path, schemas.NEWS_FEEDS)
        news.keep_news_links(
            feeds_df, tmp_path / "progress", output_path, markets_df, facts_df
        ).awaitTermination()
        return re.findall(r"(\w+Join) .*LeftAnti", capsys.readouterr().out)

    input_path = str(tmp_path / "inbox")
    output_path = str(tmp_path / "links")
    markets_df = make_df(
        spark,
        schemas.DIM_MARKET,
        [{"market_id": "a", "title": "Ant vs Bee", "active": True}],
    )
    facts_df = make_df(spark, schemas.FACT_MARKET_SNAPSHOT, [fact(1, "a")])
    monkeypatch.setattr(KeyedTable, "replace", explain_and_replace)
    run_and_get_anti_join_strategies(5, *(("ant", f"u{n}", "") for n in range(62)))
    assert run_and_get_anti_join_strategies(4, ("nobody", "u60", "")) == [
        "BroadcastHashJoin"
    ]
    monkeypatch.setattr(news, "BROADCAST_ROWS", 0)
    assert run_and_get_anti_join_strategies(
        3, *(("nobody", f"u{n}", "") for n in range(60))
    ) == ["ShuffledHashJoin"]
    assert collect_sorted_rows(news.links_table(spark, output_path).rows(), "url") == [
        ("u61",)
    ]


def test_replay_splits_table_into_batches_without_partitioned_write(
    spark, tmp_path, monkeypatch
):
    def write_unpartitioned(
        writer, path, original_parquet=DataFrameWriter.parquet, **options
    ):
        assert "partitionBy" not in options
        original_parquet(writer, path, **options)

    def job(stream_df, checkpoint_path):
        return start(
            stream_df.writeStream.foreachBatch(
                lambda batch_df, _: batches.append(collect_sorted_rows(batch_df))
            ),
            checkpoint_path,
        )

    source_df = spark.range(200).selectExpr("id % 100 AS id").repartition(4)
    batches = []
    monkeypatch.setattr(DataFrameWriter, "parquet", write_unpartitioned)
    replay(source_df, tmp_path, job)
    assert len(batches) == 3 and sorted(
        row for batch in batches for row in batch
    ) == collect_sorted_rows(source_df)


def test_replay_pages_bounds_python_batch_size(spark, monkeypatch):
    monkeypatch.setattr(paging, "_RECORDED_BYTES", 20_000)
    pages_df = make_df(
        spark,
        schemas.API_PAGES,
        [(at(minutes=n), 0, f'{{"id": "{"x" * 990}"}}') for n in range(200)],
    )

    def walk_batches_with_size_limit(*args, original_walk_batches=paging._walk_batches):
        *settings, batches = args
        for batch in batches:
            if len(batch) > 40:
                raise MemoryError(f"{len(batch)} spans came at once")
            yield from original_walk_batches(*settings, [batch])

    monkeypatch.setattr(paging, "_walk_batches", walk_batches_with_size_limit)
    assert collect_sorted_rows(paging.replay_pages(pages_df)) == collect_sorted_rows(
        pages_df
    )
