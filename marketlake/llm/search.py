"""Exact top-k inner product search using MaxScore pruning (Turtle and Flood, 1995).

Vector dimensions are treated as terms, and their integer components as term weights. The corpus is split into shards,
each with one posting list per term. For a given query, each term has an upper bound on its score contribution. Terms
whose bounds sum to less than the current top-k threshold are *non-essential*: they alone cannot put a row in the top k.
Only the essential posting lists are scanned. The others are probed in descending order of upper bound, and only for
candidates that can still reach the threshold. The per-shard results are then merged.

Nothing is broadcast: a task holds one query block and one shard at a time, regardless of how many there are.
"""

from bisect import bisect_left
from itertools import accumulate
from math import ceil, inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import named
from marketlake.operators.topk import top_k_per_group
from marketlake.session import materialize_as_parquet, ship_package

# If a query's scores are bounded by half of this limit, all intermediate sums and thresholds fit in 64 bits.
_SCORE_LIMIT = 2**62
_LONG_LIMIT = 2**63


def quantise(vector: Column, scale: int, strict: bool = False) -> Column:
    """Quantise each vector component to ``floor(scale * x)``.

    Returns null if the vector is null or has a null or non-finite component. If a finite vector overflows 64 bits
    after scaling, raises an error when ``strict`` is set and returns null otherwise.
    """
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    in_range = F.forall(
        scaled, lambda x: (x >= -float(_LONG_LIMIT)) & (x < float(_LONG_LIMIT))
    )
    quantised = F.when(in_range, F.transform(scaled, lambda x: F.floor(x)))
    if not strict:
        return quantised
    is_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < inf)
    return quantised.when(
        is_finite, F.raise_error("a quantised component does not fit 64 bits")
    )


class Shard:
    """An in-memory inverted index over one shard, with rows sorted by ``ids``.

    Embeddings are dense, so each posting list stores one weight per row, with 0 for an absent term.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids = ids[order]
        self.postings = np.ascontiguousarray(vectors[order].T)
        self.least, self.greatest = self.postings.min(
            axis=1, initial=0
        ), self.postings.max(axis=1, initial=0)
        self.extent = np.maximum(-self.least.astype(float), self.greatest)
        self.weights_read = 0

    def _traverse(
        self, query: np.ndarray, terms: np.ndarray, rows: slice
    ) -> np.ndarray:
        posting_lists = self.postings[terms, rows]
        self.weights_read += posting_lists.size
        return np.einsum("t,tr->r", query[terms], posting_lists)

    def _search_unbounded(
        self, query: np.ndarray, k: int, excluded_id: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Score every row using arbitrary-precision Python integers to avoid overflow."""
        scores = np.zeros(len(self.ids), object)
        for term in np.flatnonzero(query):
            scores += int(query[term]) * self.postings[term].astype(object)
            self.weights_read += len(self.ids)
        rows = np.flatnonzero(self.ids != excluded_id)
        top_indices = rows[np.argsort(-scores[rows], kind="stable")[:k]]
        return self.ids[top_indices], scores[top_indices]

    def search(
        self, query: np.ndarray, k: int, excluded_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` rows, skipping ``excluded_id``. Ties go to the smaller id."""
        if np.abs(query.astype(float)) @ self.extent > _SCORE_LIMIT / 2:
            return self._search_unbounded(query, k, excluded_id)
        upper_bounds = np.maximum(query * self.least, query * self.greatest)
        terms = np.argsort(upper_bounds)
        terms = terms[query[terms] != 0]
        cumulative_bounds = list(accumulate(upper_bounds[terms].tolist()))

        best_rows = np.empty(0, np.int64)
        best_scores = np.empty(0, np.int64)
        start, end = 0, max(256, k)
        # Scan in growing batches, pruning each one with the threshold established by the earlier batches.
        while start < len(self.ids):
            threshold = (
                int(best_scores[-1]) + 1 if len(best_scores) == k else -_SCORE_LIMIT
            )
            num_non_essential = bisect_left(cumulative_bounds, threshold)
            scores = self._traverse(query, terms[num_non_essential:], slice(start, end))
            rows = np.arange(start, start + len(scores))
            for i in reversed(range(num_non_essential)):
                candidates = (scores >= threshold - cumulative_bounds[i]).nonzero()[0]
                rows = rows[candidates]
                scores = (
                    scores[candidates] + query[terms[i]] * self.postings[terms[i]][rows]
                )
                self.weights_read += len(rows)
                if not len(rows):
                    break
            qualifies = scores >= threshold
            if excluded_id is not None:
                qualifies &= self.ids[rows] != excluded_id
            rows = np.append(best_rows, rows[qualifies])
            scores = np.append(best_scores, scores[qualifies])
            top_indices = np.argsort(-scores, kind="stable")[:k]
            best_rows = rows[top_indices]
            best_scores = scores[top_indices]
            start = end
            end = 10 * end
        return self.ids[best_rows], best_scores


def _to_padded_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert each table's vectors to a matrix, zero-padded to a common width."""
    lengths_by_table = [
        pc.list_value_length(table["vector"]).to_numpy() for table in tables
    ]
    width = max(lengths.max() for lengths in lengths_by_table)
    matrices = [
        np.zeros((len(lengths), width), np.int64) for lengths in lengths_by_table
    ]
    for table, lengths, matrix in zip(tables, lengths_by_table, matrices, strict=True):
        matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(
            table["vector"]
        ).to_numpy()
    return matrices


_HITS_SCHEMA = pa.schema(dict.fromkeys(["query_id", "vec_id", "score"], pa.int64()))
_OVERFLOW_MESSAGE = "one of the best scores does not fit 64 bits"


def _search_shard(
    queries: pa.Table, corpus: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    if not len(queries) or not len(corpus):
        return _HITS_SCHEMA.empty_table()
    query_matrix, corpus_matrix = _to_padded_matrices(queries, corpus)
    shard = Shard(corpus["id"].to_numpy(), corpus_matrix)
    query_ids = queries["id"].to_numpy()
    hits = [
        shard.search(query, k, qid if exclude_self else None)
        for qid, query in zip(query_ids, query_matrix, strict=True)
    ]
    ids, scores = zip(*hits, strict=True)
    scores = np.concatenate(scores).tolist()
    if max(scores, default=0) >= _LONG_LIMIT:
        raise OverflowError(_OVERFLOW_MESSAGE)
    # A score below the 64-bit range may still be outranked by other shards. Replace it with null so it ranks last.
    scores = [score if score >= -_LONG_LIMIT else None for score in scores]
    return pa.table(
        [np.repeat(query_ids, list(map(len, ids))), np.concatenate(ids), scores],
        schema=_HITS_SCHEMA,
    )


def top_k_search(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    exclude_self: bool = True,
    key_col: str = "vec_id",
    vector_col: str = "vector",
    shard_rows: int = 20_000,
    block_queries: int = 10_000,
) -> DataFrame:
    """Return the top ``k`` ``corpus`` rows per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need an integer ``key_col`` and a ``vector_col`` produced by :func:`quantise`; other columns are
    ignored. Ties go to the smaller key. With ``exclude_self``, rows with the same key as the query are skipped. Rows
    and queries with a null key or vector are dropped, and shorter vectors are zero-padded. Duplicate corpus rows are
    separate hits, duplicate queries are deduplicated, and distinct queries with the same key share one ranking.
    Scores are exact. An error is raised if a score in the result would overflow 64 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def select_valid_vectors(df: DataFrame) -> DataFrame:
        return df.select(
            named(key_col).cast("long").alias("id"), named(vector_col).alias("vector")
        ).dropna()

    def hash_bucket(num_buckets: int) -> Column:
        return F.pmod(F.hash("id", "vector"), F.lit(num_buckets))

    def explode_buckets(num_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))

    query_vectors = materialize_as_parquet(select_valid_vectors(queries).distinct())
    # Cap duplicate rows at k copies, since no query can return more than that.
    corpus_vectors = materialize_as_parquet(
        select_valid_vectors(corpus)
        .groupBy("id", "vector")
        .agg(F.least(F.count("*"), F.lit(k)).alias("copies"))
    )
    num_blocks = ceil(query_vectors.count() / block_queries) or 1
    num_shards = ceil(corpus_vectors.count() / shard_rows) or 1
    corpus_vectors = corpus_vectors.select(
        F.explode(F.array_repeat("id", F.col("copies").cast("int"))).alias("id"),
        "vector",
    )
    sides = (
        query_vectors.select(
            "id",
            "vector",
            hash_bucket(num_blocks).alias("block"),
            explode_buckets(num_shards).alias("shard"),
        ),
        corpus_vectors.select(
            "id",
            "vector",
            explode_buckets(num_blocks).alias("block"),
            hash_bucket(num_shards).alias("shard"),
        ),
    )

    # Each (block, shard) group is small but CPU-heavy, so set the partition count to stop AQE coalescing by size.
    num_partitions = min(
        4 * num_blocks * num_shards,
        64 * corpus.sparkSession.sparkContext.defaultParallelism,
    )
    left, right = (
        side.repartition(num_partitions, "block", "shard").groupBy("block", "shard")
        for side in sides
    )
    ship_package(corpus.sparkSession)
    hits = left.cogroup(right).applyInArrow(
        lambda block, shard: _search_shard(block, shard, k, exclude_self),
        "query_id long, vec_id long, score long",
    )
    top_hits = top_k_per_group(hits, ["query_id"], k, [F.desc("score"), "vec_id"])
    return top_hits.select(
        "query_id",
        "rank",
        "vec_id",
        F.coalesce("score", F.raise_error(_OVERFLOW_MESSAGE)).alias("score"),
    )
