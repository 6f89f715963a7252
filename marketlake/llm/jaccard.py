"""Exact Jaccard similarity self-join on word shingles, and the connected components of the matching documents.

See :mod:`marketlake.llm.pigeonhole` for the candidate filter. The job has four steps:

1. *Prefilter.* Find which segments are shared between sets. Most sets can allocate all their probe units to unique
   segments, at no cost and with no candidates. They are pruned, and their deletion neighbourhoods are never built.
2. *Allocate.* Build an inverted index of the segments and deletions of the remaining distinct sets. Each set
   allocates its units by posting list length, which avoids the long lists caused by boilerplate.
3. *Verify.* Partition sets that probe the same lists into blocks of bounded size. When two blocks probe each other,
   the smaller is the guest and the larger is the host. Each task takes one host and a batch of its guests, compares
   their candidates exactly, and returns only component labels. The pairs within a near-duplicate group are never
   materialized.
4. *Merge* the results of all tasks into connected components.

Use :func:`find_similar_pairs` to get the pairs themselves. Its tasks return every matching pair, and it skips step 4.

Shingles are hashed to 64 bits in the first two steps. At worst, a collision adds a candidate, or makes a set's size
off by one if it happens within a single text.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import named
from marketlake.llm.batches import make_chunked_text_udf, utf8_text_column
from marketlake.llm.pigeonhole import SignatureMatch, Similarity, allocate_probes
from marketlake.llm.rows import wrap_rows, lookup_join, skew_safe_semi_join
from marketlake.operators.graphs import connected_components
from marketlake.operators.skew import join_skewed
from marketlake.operators.topk import top_k_per_group
from marketlake.session import (
    materialize_as_parquet,
    cleanup_shuffle_files,
    ship_package,
    staging_dir,
    written,
)

_PROFILE_SCHEMA = (
    "size long, digest binary, views array<struct<need: long, signatures: array<long>>>"
)
_DELETIONS_SCHEMA = "array<array<struct<segment: int, signature: long>>>"
# Fixed overhead added to each set's shingle count, which bounds the number of small sets in a block.
_SET_WEIGHT = 100
# Home partitions with more blocks than this are pre-clustered in a linear pass.
_SMALL_GROUP_MAX_BLOCKS = 8


def _row_locator(key: str, text: str) -> Column:
    """Build a join key for looking up a row, even if its ``key`` is null or duplicated."""
    return F.struct(
        named(key).alias("doc_id"), F.xxhash64(named(text)).alias("text_hash")
    )


def _find_candidate_rows(profiles: DataFrame) -> DataFrame:
    """Return the lowest ``row`` ID of each distinct set that has a view with too few unique segments."""
    views = profiles.select(
        "row", "digest", F.posexplode("views").alias("place", "view")
    )
    views = views.select(
        "row", "digest", "place", "view.*", F.xxhash64("digest", "place").alias("owner")
    )
    segments = views.select("owner", F.explode("signatures").alias("signature"))
    signature_owners = segments.groupBy("signature").agg(
        F.min("owner").alias("owner"), F.max("owner").alias("last")
    )
    unique_counts = signature_owners.filter("owner = last").groupBy("owner").count()

    required_counts = views.groupBy("owner", "digest").agg(
        F.min("row").alias("row"), F.max("need").alias("need")
    )
    # If two sets collide on the owner hash, their counts are combined, so neither can be pruned.
    sets = required_counts.groupBy("owner").agg(
        F.collect_list("row").alias("rows"), F.max("need").alias("need")
    )
    candidates = sets.join(unique_counts, "owner", "left").filter(
        "coalesce(count, 0) < need OR size(rows) > 1"
    )
    return candidates.select(F.explode("rows").alias("row"))


def _prefilter_sets(
    docs: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames of ``locator``, ``size`` and ``digest``: one per input row, one per candidate ``set``."""
    spark = docs.sparkSession
    profiled = docs.select(
        "locator",
        make_chunked_text_udf(spark, similarity.profiles, _PROFILE_SCHEMA)(
            "text"
        ).alias("profile"),
    )
    with staging_dir(spark) as staging:
        with_row_ids = profiled.select(
            F.monotonically_increasing_id().alias("row"), "locator", "profile.*"
        )
        profiles = written(with_row_ids, (staging / "profiles").path)
        rows = materialize_as_parquet(profiles.drop("views"))
        return rows, materialize_as_parquet(
            rows.join(
                _find_candidate_rows(profiles), "row", "left_semi"
            ).withColumnRenamed("row", "set")
        )


def _allocate_views(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    list_type = pa.list_(pa.int64())
    for batch in stream:
        probes, entries, home_ids = [], [], []
        for view, raw_matches in zip(
            batch.drop_columns("matches").to_pylist(), batch["matches"], strict=True
        ):
            matches = list(
                map(
                    SignatureMatch,
                    *(
                        np.asarray(field).tolist()
                        for field in raw_matches.values.flatten()
                    ),
                )
            )
            selected_probes = allocate_probes(matches, view["need"], view["segments"])
            probes.append([list_id for list_id, _ in selected_probes])
            entries.append(
                [
                    ~match.signature if match.deleted else match.signature
                    for match in matches
                ]
            )
            home_ids.append(
                min([view["set"], *(min_set_id for _, min_set_id in selected_probes)])
            )
        columns = [
            batch["set"],
            pa.array(probes, list_type),
            pa.array(entries, list_type),
            pa.array(home_ids, pa.int64()),
        ]
        yield pa.record_batch(columns, ["set", "probes", "entries", "home"])


def _plan_probes(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the ``sets`` that have candidates, with the posting lists that each ``probes`` and has ``entries`` in.

    Also adds the partition key ``home``: the lowest set ID in the probed lists, which near-duplicates usually share.
    """
    spark = sets.sparkSession
    views = sets.select(
        "set",
        F.posexplode(
            make_chunked_text_udf(spark, similarity.profiles, _PROFILE_SCHEMA)("text")[
                "views"
            ]
        ),
    )
    views = materialize_as_parquet(
        views.select("set", "pos", "col.*", F.size("col.signatures").alias("segments"))
    )
    segments = views.select(
        "set", "pos", F.posexplode("signatures").alias("segment", "signature")
    )
    deletions = sets.select(
        "set",
        F.posexplode(
            make_chunked_text_udf(spark, similarity.deletions, _DELETIONS_SCHEMA)(
                "text"
            )
        ),
    )
    deletions = deletions.select("set", "pos", F.inline("col"))

    # A match between two deletions implies a distance of two, so keep only deletions that match a full segment.
    deletions = skew_safe_semi_join(deletions, segments, "signature")
    index = materialize_as_parquet(
        segments.withColumn("deleted", F.lit(False)).unionByName(
            deletions.withColumn("deleted", F.lit(True))
        )
    )
    posting_stats = index.groupBy("signature").agg(
        F.expr("count_if(NOT deleted) AS wholes"),
        F.expr("count_if(deleted) AS cuts"),
        F.min("set").alias("first"),
    )
    shared = join_skewed(
        index, posting_stats.filter("wholes + cuts > 1"), ["signature"]
    )
    matched = shared.groupBy("set", "pos").agg(
        F.collect_list(F.struct(*SignatureMatch._fields)).alias("matches")
    )
    allocated = matched.join(views.drop("signatures"), ["set", "pos"]).mapInArrow(
        _allocate_views, "set long, probes array<long>, entries array<long>, home long"
    )
    merge_exprs = (
        F.flatten(F.collect_list(name)).alias(name) for name in ("probes", "entries")
    )
    probe_plan = (
        allocated.filter("size(probes) > 0")
        .groupBy("set")
        .agg(*merge_exprs, F.min("home").alias("home"))
    )
    return materialize_as_parquet(sets.join(probe_plan, "set"))


def _parts(
    sets: DataFrame, group_cols: Sequence[str], block_shingles: int
) -> DataFrame:
    """Compute the number of ``parts`` to split each group of sets into, and the average ``weight`` per part."""
    total_weight = F.sum(F.col("size") + _SET_WEIGHT)
    num_parts = F.ceil(total_weight / block_shingles)
    return sets.groupBy(*group_cols).agg(
        num_parts.alias("parts"), F.ceil(total_weight / num_parts).alias("weight")
    )


def _assign_blocks(sets: DataFrame, block_shingles: int) -> DataFrame:
    """Hash each set to a ``block`` within its home partition. ``joined`` marks partitions that are already connected."""
    with_parts = join_skewed(
        sets, _parts(sets, ["home", "joined"], block_shingles), ["home", "joined"]
    )
    block = F.struct(
        "weight",
        "home",
        "joined",
        "parts",
        F.pmod(F.xxhash64("set"), "parts").alias("part"),
    )
    return materialize_as_parquet(
        with_parts.select(block.alias("block"), "set", "text", "probes", "entries")
    )


def _group_sets_by_task(
    sets: DataFrame, visits: DataFrame, block_shingles: int
) -> GroupedData:
    """Group sets into tasks of one host block (``hosting``) and its guests (``visiting``), which may include the host."""
    cumulative_weight = F.sum(F.expr("if(guest = host, 0, guest.weight)")).over(
        Window.partitionBy("host").orderBy("guest")
    )
    batched_pairs = visits.withColumn(
        "party", F.floor(cumulative_weight / block_shingles)
    )
    task_blocks = batched_pairs.withColumn(
        "block", F.explode(F.array("host", "guest"))
    ).groupBy("host", "party", "block")
    task_sets = sets.join(
        task_blocks.agg(F.expr("bool_or(block = guest) AS visiting")), "block"
    )
    columns = [
        "host",
        "party",
        "set",
        "text",
        "probes",
        "visiting",
        "block = host AS hosting",
    ]
    return task_sets.selectExpr(*columns).groupBy("host", "party")


def _verify(
    sets: DataFrame, visits: DataFrame, similarity: Similarity, block_shingles: int
) -> DataFrame:
    """Verify the block pairs in ``visits`` and map each matched ``set`` to the lowest ID in its task-local component."""

    def find_local_components(task_sets: pa.Table) -> pa.Table:
        task_sets = task_sets.sort_by("set")
        labels = similarity.connect(
            task_sets["text"].combine_chunks(), task_sets["probes"].combine_chunks()
        )
        _, first_indices, inverse, sizes = np.unique(
            labels, return_index=True, return_inverse=True, return_counts=True
        )
        return pa.table(
            {
                "set": task_sets["set"],
                "root": task_sets["set"].take(first_indices[inverse]),
            }
        ).filter(sizes[inverse] > 1)

    return _group_sets_by_task(sets, visits, block_shingles).applyInArrow(
        find_local_components, "set long, root long"
    )


def _links(sets: DataFrame, similarity: Similarity, block_shingles: int) -> DataFrame:
    """Return each pair of similar sets ``a`` and ``b`` once, with the sizes of their intersection and union."""

    def emit_pairs(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_sets = pa.concat_batches(list(stream))
        set_ids, is_guest, is_host = (
            np.asarray(task_sets[name]) for name in ("set", "visiting", "hosting")
        )
        for row_index, match_indices, n_common, n_union in similarity.links(
            task_sets["text"], task_sets["probes"], is_guest, is_host
        ):
            if len(match_indices):
                left_ids = np.full(len(match_indices), set_ids[row_index])
                yield pa.record_batch(
                    {
                        "a": left_ids,
                        "b": set_ids[match_indices],
                        "n_common": n_common,
                        "n_union": n_union,
                    }
                )

    blocks = _assign_blocks(sets.withColumn("joined", F.lit(False)), block_shingles)
    tasks = _group_sets_by_task(blocks, _plan_block_pairs(blocks), block_shingles)
    return materialize_as_parquet(
        tasks.applyInArrow(emit_pairs, "a long, b long, n_common long, n_union long")
    )


def _plan_block_pairs(sets: DataFrame) -> DataFrame:
    """Pair blocks that probe each other and are not yet connected, as ``guest`` (the smaller) and ``host``."""
    probes = sets.select(
        F.col("block").alias("a"), F.explode("probes").alias("list")
    ).distinct()
    postings = sets.select(
        F.col("block").alias("b"), F.explode("entries").alias("list")
    )
    postings = materialize_as_parquet(
        skew_safe_semi_join(postings, probes, "list").distinct()
    )
    # Join at the home partition level first, so the many blocks of a connected partition are never paired together.
    postings = postings.select("*", "b.home", "b.joined")
    probed_partitions = probes.join(postings.drop("b").distinct(), "list").filter(
        "NOT (joined AND a.joined AND home = a.home)"
    )
    pairs = probed_partitions.join(postings, ["list", "home", "joined"])
    grouped_pairs = pairs.groupBy(
        F.least("a", "b").alias("guest"), F.greatest("a", "b").alias("host")
    )
    return grouped_pairs.agg(
        F.expr("bool_or(a <= b) AND bool_or(a >= b) AS mutual")
    ).filter("mutual")


def _resolve_components(edges: DataFrame) -> DataFrame:
    """Return the global ``component`` of each ``set``. Most components fit in one task and need no iteration."""
    edges = materialize_as_parquet(edges)
    roots = edges.groupBy("set").agg(F.min("root").alias("node"))
    cross_task_edges = materialize_as_parquet(
        edges.join(roots, "set")
        .filter("root != node")
        .selectExpr("node", "root AS other")
        .distinct()
    )
    if cross_task_edges.isEmpty():
        return roots.selectExpr("set", "node AS component")
    merged = join_skewed(
        roots, connected_components(cross_task_edges), ["node"], "left"
    )
    return merged.selectExpr("set", "coalesce(component, node) AS component")


def _cluster_sets(
    sets: DataFrame, similarity: Similarity, block_shingles: int
) -> DataFrame:
    """Return the ``component`` of each ``set`` that has at least one match.

    Comparing all block pairs of a large group would be quadratic, so each block is first verified against its parent
    in a binary tree. Large components found this way become ``joined`` partitions, which skip internal comparisons.
    """
    sets = sets.withColumn("joined", F.lit(False))
    blocks = _assign_blocks(sets, block_shingles)
    cleanup_shuffle_files(sets.sparkSession)
    skewed_blocks = blocks.filter(F.col("block.parts") > _SMALL_GROUP_MAX_BLOCKS)
    if skewed_blocks.isEmpty():
        return _resolve_components(
            _verify(blocks, _plan_block_pairs(blocks), similarity, block_shingles)
        )

    parent = F.col("block").withField("part", F.shiftright("block.part", 1))
    tree_pairs = skewed_blocks.select(
        F.col("block").alias("guest"), parent.alias("host")
    ).distinct()
    initial_components = materialize_as_parquet(
        _resolve_components(
            _verify(skewed_blocks, tree_pairs, similarity, block_shingles)
        )
    )
    large_components = _parts(
        sets.join(initial_components, "set"), ["component"], block_shingles
    ).filter("parts > 1")
    reassigned = sets.join(
        join_skewed(initial_components, large_components, ["component"], "left_semi"),
        "set",
        "left",
    ).withColumns(
        {
            "home": F.coalesce("component", "home"),
            "joined": F.col("component").isNotNull(),
        }
    )
    blocks = _assign_blocks(reassigned, block_shingles)
    remaining_edges = _verify(
        blocks, _plan_block_pairs(blocks), similarity, block_shingles
    )
    return _resolve_components(
        remaining_edges.unionByName(
            initial_components.withColumnRenamed("component", "root")
        )
    )


def _find_candidate_sets(
    docs: DataFrame, similarity: Similarity, key: str, text: str
) -> tuple[DataFrame, ...]:
    """Return both outputs of :func:`_prefilter_sets`, and the output of :func:`_plan_probes` for the candidate sets."""
    ship_package(docs.sparkSession)
    texts = docs.select(
        _row_locator(key, text).alias("locator"), utf8_text_column(text).alias("text")
    )
    rows, candidates = _prefilter_sets(texts, similarity)
    candidate_texts = lookup_join(texts, candidates.drop("digest"), "locator")
    sets = materialize_as_parquet(
        candidate_texts.groupBy("set", "size").agg(F.first("text").alias("text"))
    )
    cleanup_shuffle_files(docs.sparkSession)
    return rows, candidates, _plan_probes(sets, similarity)


def _assign_row_groups(
    docs: DataFrame, similarity: Similarity, key: str, text: str, block_shingles: int
) -> DataFrame:
    """Return each row's ``locator``, ``size`` and ``group``. Connected rows share a group; empty sets get null."""
    rows, candidates, sets = _find_candidate_sets(docs, similarity, key, text)
    components = _cluster_sets(sets, similarity, block_shingles)

    labelled = join_skewed(
        rows,
        candidates.join(components, "set").select("digest", "component"),
        ["digest"],
        "left",
    )
    group = F.struct(
        "component",
        F.when(F.col("component").isNull(), F.col("digest")).alias("digest"),
    )
    return materialize_as_parquet(
        labelled.select(
            "locator", "size", F.when(F.col("size") > 0, group).alias("group")
        )
    )


def find_similar_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    key: str = "doc_id",
    text: str = "text",
    block_shingles: int = 250_000,
) -> DataFrame:
    """Cluster similar texts and return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` per row.

    A component contains all transitively similar texts, and its ID is its smallest key. Texts are split into words
    on ASCII whitespace, with only A to Z lowercased. A text shorter than the shingle length has one shingle. Null or
    blank texts have no shingles and match nothing. Every row is preserved as a separate document, even if its key is
    null or duplicated; a component with only null keys has a null ID. Other columns are ignored. Each task verifies
    up to three times ``block_shingles`` shingles; this setting does not affect the result.
    """
    rows = _assign_row_groups(docs, similarity, key, text, block_shingles).selectExpr(
        "locator.doc_id", "size", "group"
    )
    groups = rows.groupBy("group").agg(
        F.min("doc_id").alias("least"), F.count("*").alias("members")
    )
    return join_skewed(rows, groups, ["group"], "left").selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(least, doc_id) AS component_id",
        "coalesce(members, 1) AS component_size",
    )


class SimilarityJoinResult(NamedTuple):
    """Similarity matches between equivalence classes of identical sets. A class's ID is its smallest key.

    ``members`` contains each row's ``doc_id``, ``n_shingles``, ``class_id`` and ``n_links`` (the number of other
    similar rows, including exact duplicates). ``pairs`` contains one row per pair of similar classes: ``left_id``
    (the smaller ID), ``right_id``, ``n_common``, ``n_union`` and ``jaccard``.
    """

    members: DataFrame
    pairs: DataFrame


def find_similar_pairs(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    key: str = "doc_id",
    text: str = "text",
    block_shingles: int = 250_000,
) -> SimilarityJoinResult:
    """Return all similar pairs of distinct texts with their exact similarity. Duplicates are counted but not paired.

    ``n`` distinct, mutually similar texts produce ``n * (n - 1) / 2`` pairs, so :func:`find_similar_groups` is much
    cheaper if only the groups are needed. Tokenization and edge cases match that function, and each row without
    words forms its own class. Null and duplicate keys do not affect counts, but the class IDs derived from them are
    also null or duplicated; a null ID sorts first in its pair.
    """
    rows, candidates, sets = _find_candidate_sets(docs, similarity, key, text)
    rows = rows.selectExpr("locator.doc_id", "size", "digest")
    classes = (
        rows.filter("size > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"))
    )
    classes = materialize_as_parquet(
        classes.join(candidates.select("digest", "set"), "digest", "left")
    )

    edges = _links(sets, similarity, block_shingles)
    for side in ("a", "b"):
        class_lookup = classes.select(
            F.col("set").alias(side),
            F.struct("id", "copies", "set").alias(f"{side}_class"),
        )
        edges = join_skewed(edges, class_lookup, [side])
    pairs = edges.selectExpr(
        "least(a_class, b_class).id AS left_id",
        "greatest(a_class, b_class).id AS right_id",
        "n_common",
        "n_union",
        "n_common / n_union AS jaccard",
    )
    endpoints = edges.selectExpr(
        "stack(2, a, b_class.copies, b, a_class.copies) AS (set, partners)"
    )
    match_counts = classes.join(
        endpoints.groupBy("set").agg(F.sum("partners").alias("partners")), "set"
    )
    class_stats = classes.join(
        match_counts.select("digest", "partners"), "digest", "left"
    )
    members = join_skewed(rows, class_stats, ["digest"], "left").selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(id, doc_id) AS class_id",
        "coalesce(copies - 1, 0) + coalesce(partners, 0) AS n_links",
    )
    return SimilarityJoinResult(members, pairs)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    key: str = "doc_id",
    text: str = "text",
    block_shingles: int = 250_000,
) -> DataFrame:
    """Keep the row with the smallest key, unchanged, from each component of :func:`find_similar_groups`.

    Null keys sort last. Duplicate rows are reduced to one, but rows without words have no component and are all kept.
    """
    rows = _assign_row_groups(docs, similarity, key, text, block_shingles).filter(
        "group IS NOT NULL"
    )
    min_locator = F.min(F.struct(F.isnull("locator.doc_id"), "locator"))[
        "locator"
    ].alias("first")
    duplicate_groups = (
        rows.groupBy("group")
        .agg(min_locator, F.count("*").alias("members"))
        .filter("members > 1")
    )
    keep_flags = (
        join_skewed(rows, duplicate_groups, ["group"])
        .selectExpr("locator", "locator = first AS stays")
        .distinct()
    )

    keyed_docs = wrap_rows(docs, locator=_row_locator(key, text))
    flagged_docs = lookup_join(
        keyed_docs, materialize_as_parquet(keep_flags), "locator", keep_unmatched=True
    )
    representatives = top_k_per_group(
        flagged_docs.filter("stays"),
        ["locator"],
        1,
        [F.xxhash64(F.col("row").cast("string"))],
    )
    return (
        flagged_docs.filter("stays IS NULL")
        .select("row.*")
        .union(representatives.select("row.*"))
    )
