import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketlake import session
from marketlake.llm import queries
from marketlake.llm.mixing import (
    weights_by_name,
    count_words,
    round_robin_weights,
    mix_sources,
    build_mixed_corpus,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    prose,
    with_clashing_columns,
    words,
)

ROWS = [
    *((i, prose(i, 5 + i % 40), None, "hot") for i in range(200)),
    *((200 + i, text, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)),
    *2 * [(None, prose(1, 300), None, "Z")],
    (300, "two words", None, "é"),
    (301, None, None, "empty"),
    (302, prose(2, 3_000), None, ""),
]


def compute_capped_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped = {name: i % 3 + 1 for i, name in enumerate(names)}, {}
    while True:
        size_per_weight = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[name] for name in names if name not in capped
        )
        newly_capped = {
            name: 3 * sizes[name]
            for name in names
            if name not in capped and size_per_weight * weights[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return {
                name: capped.get(name, size_per_weight * weights[name])
                for name in names
            }
        capped |= newly_capped


def assert_exact_mix(rows):
    sizes = Counter()
    sampled_sizes = Counter()
    truncated_counts = Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
        truncated_counts[row.source] += bool(row.size and row.taken % row.size)
    targets = compute_capped_targets(sizes)
    for row in rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 3 * row.size
        assert (
            abs(row.taken - row.size * row.target / max(row.source_size, 1)) <= row.size
        )
    assert all(
        abs(sampled_sizes[name] - target) <= 0.5 and truncated_counts[name] <= 1
        for name, target in targets.items()
    )


def test_edge_case_rows_meet_source_targets_regardless_of_partitioning(spark):
    docs = with_clashing_columns(
        spark.createDataFrame(ROWS, DOCUMENT_SCHEMA), "range", "weight", "TAKEN"
    )
    word_count = count_words(F.col("text"))
    rows = mix_sources(
        docs, round_robin_weights(1, 2, 3), word_count, range_bits=2
    ).collect()
    assert len(rows) == len(ROWS) and all(
        row.size == len(words(row.text)) and row.range == "mine" for row in rows
    )
    assert_exact_mix(rows)
    assert Counter(
        mix_sources(
            docs.repartition(7), round_robin_weights(1, 2, 3), word_count
        ).collect()
    ) == Counter(rows)


@pytest.mark.parametrize("broadcast_rows", [session.BROADCAST_ROWS, 0])
def test_source_targets_are_met_exactly_with_duplicate_rows(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(session, "BROADCAST_ROWS", broadcast_rows)
    duplicates_df = spark.range(0, 2000, 1, 5).selectExpr(
        "7 AS doc_id", "if(id % 2 = 0, 'a', NULL) AS source", "NULL AS part"
    )
    mixed_df = mix_sources(
        with_clashing_columns(duplicates_df, "place", "cut"),
        round_robin_weights(1),
        F.lit(10),
        share=1.4003,
    )
    counts_by_sampled_size = {20: 400, 13: 1, 10: 599}
    expected = {
        (source, size): count
        for source in ("a", None)
        for size, count in counts_by_sampled_size.items()
    }
    assert Counter((row.source, row.taken) for row in mixed_df.collect()) == expected


def test_mixing_uses_broadcast_join_without_shuffle(spark):
    plan = get_executed_plan(
        build_mixed_corpus(
            spark.createDataFrame(ROWS[:200], DOCUMENT_SCHEMA),
            round_robin_weights(1),
            share=0.5,
        )
    )
    assert "BroadcastHashJoin" in plan and not re.search(r"\bExchange|Window", plan)


def test_round_robin_weights_cycle_across_partitions(spark):
    sources = spark.range(300_000).selectExpr(
        "id", "format_string('%07d%s', id, md5(string(id))) AS source"
    )
    assert (
        round_robin_weights(0, 1, 2)(sources).where("weight = id % 3").count()
        == 300_000
    )


def test_mixed_corpus_upsamples_and_truncates_texts(spark):
    docs = with_clashing_columns(
        spark.createDataFrame(ROWS, DOCUMENT_SCHEMA), "left", "taken"
    )
    mixed_df = build_mixed_corpus(docs, weights_by_name({"Z": 1, "hot": 1}), share=0.25)
    assert mixed_df.columns == docs.columns
    original_texts = {row[0]: row[1] for row in ROWS}
    word_counts = Counter()
    for row in mixed_df.collect():
        assert original_texts[row.doc_id].startswith(row.text)
        word_counts[row.source] += len(words(row.text))
    expected_per_source = pytest.approx(
        sum(len(words(row[1])) for row in ROWS) / 8, abs=0.5
    )
    assert word_counts == {"Z": expected_per_source, "hot": expected_per_source}


def test_long_text_is_truncated_at_word_boundary(spark):
    text = prose(3, 200_000)
    mixed_df = build_mixed_corpus(
        documents(spark, [text]), round_robin_weights(1), share=0.75
    )
    assert mixed_df.first().text == " ".join(words(text)[:150_000])


def test_samples_nothing_from_empty_input_or_null_sizes(spark):
    assert build_mixed_corpus(documents(spark, []), round_robin_weights(1)).isEmpty()
    row = mix_sources(
        documents(spark, [None]), round_robin_weights(1), F.lit(None)
    ).first()
    assert (row.size, row.source_size, row.target, row.taken) == (0, 0, 0, 0)


def test_source_mix_query_meets_targets_without_python_on_executors(spark, data_dir):
    mixed_df = queries.source_mix(spark, data_dir)
    assert not re.search("Python|Arrow|Pandas|RDD", get_executed_plan(mixed_df))
    assert_exact_mix(mixed_df.collect())
