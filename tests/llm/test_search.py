from math import inf, nan

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.llm import queries, queries_sql
from marketlake.llm.search import Shard, quantise, top_k_search
from marketlake.sources.tables import table_path
from tests.llm.corpus import with_clashing_columns

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_search(query_rows, candidate_rows, k):
    hits = []
    for query_id, query in query_rows:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidate_rows
            if vec_id != query_id
        )
        hits += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        ]
    return sorted(hits)


@pytest.mark.parametrize(("low", "high"), [(-100, 100), (-1, 2), (-50, 0), (0, 1)])
def test_shard_search_returns_top_k_with_ties_and_negative_scores(low, high):
    rng = np.random.default_rng(high)
    ids = rng.permutation(3000)
    vectors = rng.integers(low, high, (3000, 6))
    shard = Shard(ids, vectors)
    for query_id, query in enumerate(rng.integers(-2, 9, (30, 6))):
        expected = [
            (vec_id, -neg_score)
            for neg_score, vec_id in sorted(zip(-vectors @ query, ids))
            if vec_id != query_id
        ][:5]
        assert list(zip(*shard.search(query, 5, query_id))) == expected


def test_shard_search_prunes_non_essential_posting_lists():
    vectors = np.random.default_rng(0).integers(0, 100, (20_000, 16))
    shard = Shard(np.arange(20_000), vectors)
    shard.search(np.array([50, 40, *[1] * 14]), 5)
    assert shard.weights_read < 0.2 * vectors.size


def test_merges_results_across_shards_and_query_blocks(spark):
    rng = np.random.default_rng(1)
    rows = [
        (vec_id, rng.integers(-3, 4, vec_id % 5).tolist()) for vec_id in range(-20, 150)
    ]
    rows += 9 * [(7, [3, 3, 3, 3])] + [(200 + i, [-3, 3]) for i in range(80)]
    candidates_df = with_clashing_columns(
        spark.createDataFrame([*rows, (None, [9]), (500, None)], VECTOR_SCHEMA),
        "id",
        "shard",
    )
    queries_df = spark.createDataFrame(
        [*rows[:25], rows[3], (None, [1]), (501, None)], VECTOR_SCHEMA
    )
    hits = top_k_search(queries_df, candidates_df, 4, shard_rows=40, block_queries=10)
    assert sorted(map(tuple, hits.collect())) == brute_force_search(rows[:25], rows, 4)


def test_handles_fewer_than_k_candidates_and_empty_input(spark):
    df = spark.createDataFrame([(1, [2]), (2, [-3])], VECTOR_SCHEMA)
    assert sorted(map(tuple, top_k_search(df, df, 5).collect())) == [
        (1, 1, 2, -6),
        (2, 1, 1, -6),
    ]
    assert (
        top_k_search(df, df.limit(0), 5).isEmpty()
        and top_k_search(df.limit(0), df, 5).isEmpty()
    )


def test_quantise_floors_values_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.001, 1e5], [], None, [1.0, None], [nan], [-inf], [3e38]]
    embeddings_df = spark.createDataFrame(
        [(vector,) for vector in vectors], "embedding array<float>"
    )
    quantised = [
        row[0]
        for row in embeddings_df.select(quantise(F.col("embedding"), 256)).collect()
    ]
    assert quantised == [[128, -1, 25_600_000], [], None, None, None, None, None]


def test_large_magnitude_vector_is_both_query_and_candidate(spark, tmp_path):
    rows = [(0, [2.0**30, 1.0]), (50, [0.5, 0.25]), (1, [-0.5, 0.5]), (2, [0.25, 0.0])]
    embeddings_df = spark.createDataFrame(
        [*rows, (3, [nan]), (4, [inf]), (5, [None])],
        "vec_id long, embedding array<float>",
    )
    embeddings_df.write.parquet(table_path(tmp_path, "embeddings"))
    rows = [(vec_id, [int(256 * x) for x in vector]) for vec_id, vector in rows]
    hits = queries.nearest_embeddings(spark, str(tmp_path))
    assert sorted(map(tuple, hits.collect())) == brute_force_search(rows[:2], rows, 5)


def test_int64_overflow_raises_only_for_returned_scores(spark):
    rows = [
        (0, [2**40, 2**40]),
        (1, [2**40, 1 - 2**40]),
        (2, [-(2**40), 0]),
        (3, [1, 1]),
    ]
    queries_df = spark.createDataFrame(rows[:1], VECTOR_SCHEMA)
    candidates_df = spark.createDataFrame(rows, VECTOR_SCHEMA)
    assert sorted(
        map(tuple, top_k_search(queries_df, candidates_df, 2, shard_rows=1).collect())
    ) == brute_force_search(rows[:1], rows, 2)
    for k, exclude_self in ((3, True), (1, False)):
        with pytest.raises(Exception, match="does not fit 64 bits"):
            top_k_search(queries_df, candidates_df, k, exclude_self).collect()


def test_strict_quantise_raises_on_int64_overflow(spark):
    with pytest.raises(Exception, match="does not fit 64 bits"):
        spark.range(1).select(
            quantise(F.array(F.lit(3e38)), 256, strict=True)
        ).collect()


def test_nearest_embeddings_query_matches_duckdb(spark, data_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(table_path(data_dir, "embeddings")).create_view("embeddings")
        expected = conn.sql(queries_sql.NEAREST_EMBEDDINGS).fetchall()
    assert sorted(
        map(tuple, queries.nearest_embeddings(spark, data_dir).collect())
    ) == sorted(expected)
