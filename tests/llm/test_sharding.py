import re
import zlib
from collections import Counter, defaultdict
from random import Random

import pytest

from marketlake.llm import queries
from marketlake.llm.sharding import (
    ShardMapStore,
    append_to_slots,
    assign_shards,
    balance_slots,
    with_size_and_checksum,
    find_moved_records,
    rebalance,
    read_shard,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    with_clashing_columns,
)

LOADS = [Random(slot).randint(0, 1000) for slot in range(4096)]


def compute_shard_loads(slot_to_shard, loads):
    return [
        sum(
            load
            for assigned_shard, load in zip(slot_to_shard, loads)
            if assigned_shard == shard
        )
        for shard in sorted(set(slot_to_shard))
    ]


def moved_load_fraction(before, after, loads):
    return sum(
        load for old, new, load in zip(before, after, loads) if old != new
    ) / sum(loads)


def assert_contiguous(pairs):
    positions_by_shard = defaultdict(list)
    for shard, position in pairs:
        positions_by_shard[shard].append(position)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


@pytest.mark.parametrize(
    ("shards", "least_move"), [(8, 0), (9, 1 / 9), (12, 1 / 3), (7, 1 / 8)]
)
def test_resharding_balances_load_with_near_minimal_data_movement(shards, least_move):
    before = balance_slots(LOADS, 8)
    after = balance_slots(LOADS, shards, before)
    assert compute_shard_loads(after, LOADS) == pytest.approx(
        [sum(LOADS) / shards] * shards, rel=0.0101
    )
    assert moved_load_fraction(before, after, LOADS) <= 1.02 * least_move


def test_oversized_slot_gets_dedicated_shard():
    loads = [sum(LOADS) // 2, *LOADS[1:]]
    max_load, *other_loads = sorted(
        compute_shard_loads(balance_slots(loads, 8, balance_slots(LOADS, 8)), loads),
        reverse=True,
    )
    assert max_load == loads[0] and max(other_loads) < 1.02 * min(other_loads)


def test_versions_are_added_only_when_shard_map_changes(spark, tmp_path):
    records = with_size_and_checksum(
        documents(spark, ["x" * (i % 90) for i in range(2000)])
    )
    store = ShardMapStore(spark, str(tmp_path / "maps"))
    first = rebalance(records, store, 4)
    assert rebalance(records, store, 4) == first
    second = rebalance(records, store, 5)
    assert store.versions() == [1, 2] and (store.read(1), store.latest()) == (
        first,
        second,
    )
    assert {new for old, new in zip(first.shard_of, second.shard_of) if old != new} == {
        4
    }
    with pytest.raises(FileExistsError):
        store.add(second)


def test_slot_partitions_are_readable_with_every_shard_map_version(spark, tmp_path):
    rows = 2 * [
        (i or None, text, None, None) for i, text in enumerate(20 * EDGE_CASE_TEXTS)
    ]
    records = with_size_and_checksum(
        with_clashing_columns(
            spark.createDataFrame(rows, DOCUMENT_SCHEMA), "Virtual_Slot", "to_shard"
        )
    )
    store = ShardMapStore(spark, str(tmp_path / "maps"))
    slots_path = str(tmp_path / "slots")
    before = rebalance(records, store, 2, slots=16)
    for batch_filter in ("size < 10", "size >= 10", "false"):
        append_to_slots(records.where(batch_filter), before, slots_path)
    stored_df = spark.read.parquet(slots_path)
    after = rebalance(records, store, 3)

    assignments = []
    for shard_map in (before, after):
        assigned_rows = (
            assign_shards(records, shard_map)
            .select("doc_id", "text", "shard")
            .collect()
        )
        loaded_rows = [
            (row.doc_id, row.text, shard)
            for shard in range(3)
            for row in read_shard(stored_df, shard_map, shard).collect()
        ]
        assert Counter(loaded_rows) == Counter(map(tuple, assigned_rows))
        assignments.append({row.doc_id: row.shard for row in assigned_rows})

    (old, new), moved_df = assignments, find_moved_records(stored_df, before, after)
    expected = Counter(
        (doc_id, old[doc_id], new[doc_id])
        for doc_id, *_ in rows
        if old[doc_id] != new[doc_id]
    )
    assert (
        expected
        and Counter(
            (row.doc_id, row.from_shard, row.to_shard) for row in moved_df.collect()
        )
        == expected
    )
    assert find_moved_records(stored_df, after, after).isEmpty()
    for pruned_df in (moved_df, read_shard(stored_df, after, 0)):
        assert re.search(
            r"PartitionFilters: \[[^\]]*virtual_slot", get_executed_plan(pruned_df)
        )


def test_assigns_shard_and_position_to_edge_case_and_duplicate_rows(spark, tmp_path):
    rows = 2 * [
        (i or None, text, None, None)
        for i, text in enumerate([*EDGE_CASE_TEXTS, "é" * 2_000_000])
    ]
    records = with_size_and_checksum(
        with_clashing_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA), "Shard")
    )
    assigned_rows = assign_shards(
        records, rebalance(records, ShardMapStore(spark, str(tmp_path)), 3)
    ).collect()
    encoded_texts = [(text or "").encode() for _, text, _, _ in rows]
    expected = Counter(
        (len(encoded) + 1, zlib.crc32(encoded)) for encoded in encoded_texts
    )
    assert Counter((row.size, row.text_crc32) for row in assigned_rows) == expected
    assert {row.key for row in assigned_rows} == {"mine"}
    assert_contiguous((row.shard, row.position) for row in assigned_rows)


def test_heavily_duplicated_row_is_distributed_across_shards(spark, tmp_path):
    docs = spark.range(40_000).selectExpr(
        "if(id < 25000, NULL, id) AS doc_id", "'the same text' AS text"
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    counts = [
        count
        for _, count in queries.document_shards(spark, str(tmp_path))
        .groupBy("shard")
        .count()
        .collect()
    ]
    assert sum(counts) == 40_000 and counts == pytest.approx([5_000] * 8, rel=0.01)


def test_empty_input_produces_uniform_shard_map(spark, tmp_path):
    records = with_size_and_checksum(documents(spark, []))
    shard_map = rebalance(records, ShardMapStore(spark, str(tmp_path)), 8)
    assert (
        set(Counter(shard_map.shard_of).values()) == {512}
        and assign_shards(records, shard_map).isEmpty()
    )


def test_document_shards_query_balances_sizes_without_python_on_executors(
    spark, data_dir
):
    sharded_df = queries.document_shards(spark, data_dir)
    assert not re.search("Python|Arrow|Pandas|RDD", get_executed_plan(sharded_df))
    sizes = dict(sharded_df.groupBy("shard").sum("size").collect())
    assert sorted(sizes) == list(range(8)) and max(sizes.values()) < 1.01 * min(
        sizes.values()
    )
    assert_contiguous(sharded_df.select("shard", "slot").collect())
