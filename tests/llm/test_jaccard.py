from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from marketlake import session
from marketlake.llm import jaccard, queries
from marketlake.llm.jaccard import (
    drop_near_duplicates,
    find_similar_groups,
    find_similar_pairs,
)
from marketlake.llm.pigeonhole import SignatureMatch, Similarity, allocate_probes
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_clashing_columns,
    words,
)


def shingle_sets(texts, width):
    tokenized = (words((text or "").encode().lower().decode()) for text in texts)
    return [
        {
            tuple(tokens[n : n + width])
            for n in range(max(len(tokens) - width + 1, bool(tokens)))
        }
        for tokens in tokenized
    ]


def brute_force_components(texts, similarity):
    """Return each text's ID, shingle count and connected component, computed by comparing all pairs."""
    sets, (numerator, denominator) = (
        shingle_sets(texts, similarity.width),
        Fraction(str(similarity.threshold)).as_integer_ratio(),
    )
    labels = list(range(len(sets)))
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        if (
            a
            and b
            and denominator * (overlap := len(a & b))
            >= numerator * (len(a) + len(b) - overlap)
            and labels[i] != labels[j]
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingles), label)
        for doc_id, (shingles, label) in enumerate(zip(sets, labels))
    ]


def found(groups):
    return sorted(
        map(tuple, groups.select("doc_id", "n_shingles", "component_id").collect())
    )


def edited(text, num_edits, rng):
    tokens = words(text)
    for _ in range(num_edits):
        position = rng.randrange(len(tokens) + 1)
        tokens[position : position + rng.randint(0, 1)] = [
            f"w{rng.randrange(999)}"
        ] * rng.randint(0, 1)
    return " ".join(tokens)


def generate_near_duplicates(seed):
    """Generate chains of edited texts and prefixes that straddle the similarity threshold and size band boundaries."""
    rng, texts = Random(seed), []
    for chain_id in range(45):
        text = prose(
            1000 * seed + chain_id,
            rng.choice([2, 6, 9, 14, 24, 33, 50, 72, 105, 160, 240]),
        )
        for _ in range(5):
            texts += [
                text,
                " ".join(
                    words(text)[: round(len(words(text)) * rng.uniform(0.75, 0.95))]
                ),
            ]
            text = edited(text, rng.randint(1, 1 + len(text) // 200), rng)
    shared_prefix = prose(seed, 150)
    texts += [f"{shared_prefix} {prose(-i, rng.randint(3, 40))}" for i in range(1, 50)]
    return rng.sample(
        [*texts, *EDGE_CASE_TEXTS, texts[0].upper(), "ÉCOLE", "école"],
        len(texts) + len(EDGE_CASE_TEXTS) + 3,
    )


@pytest.mark.parametrize(
    ("similarity", "block_shingles"),
    [
        (Similarity(4, 0.85), 400_000),
        (Similarity(), 1_000),
        (Similarity(1, 0.6), 20_000),
    ],
)
def test_components_match_brute_force(spark, similarity, block_shingles):
    texts = generate_near_duplicates(similarity.width)
    groups = find_similar_groups(
        documents(spark, texts), similarity, block_shingles=block_shingles
    )
    assert found(groups) == brute_force_components(texts, similarity)


@pytest.mark.parametrize(
    ("similarity", "block_shingles"),
    [(Similarity(4, 0.85), 400_000), (Similarity(), 1_000)],
)
def test_similar_pairs_match_brute_force(spark, similarity, block_shingles):
    texts = generate_near_duplicates(similarity.width)
    texts += texts[:40] + [f"{prose(7, 100)} number{i}" for i in range(30)]
    sets = shingle_sets(texts, similarity.width)
    threshold = Fraction(str(similarity.threshold))
    canonical_ids = [
        sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(sets)
    ]
    overlaps = (
        (i, j, len(a & b), len(a | b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if a & b
    )
    edges = [
        (i, j, overlap, union, overlap / union)
        for i, j, overlap, union in overlaps
        if overlap >= threshold * union
    ]
    degrees = Counter(doc_id for edge in edges for doc_id in edge[:2])

    members, pairs = find_similar_pairs(
        documents(spark, texts), similarity, block_shingles=block_shingles
    )
    assert sorted(pairs.collect()) == [
        edge
        for edge in edges
        if all(canonical_ids[doc_id] == doc_id for doc_id in edge[:2])
    ]
    assert sorted(members.collect()) == [
        (n, len(shingles), canonical_ids[n], degrees[n])
        for n, shingles in enumerate(sets)
    ]


def test_similar_pairs_handle_nulls_duplicate_ids_and_empty_input(spark):
    text = prose(1, 104)
    rows = [
        (None, text),
        (8, f"{text} more"),
        (8, f"{text} more"),
        (8, "other"),
        (9, None),
        (9, None),
        (10, " "),
    ]
    docs = with_clashing_columns(
        spark.createDataFrame(rows, "doc_id long, text string"), "set", "digest"
    )
    members, pairs = find_similar_pairs(docs)
    assert pairs.collect() == [(None, 8, 100, 101, 100 / 101)]
    expected = [
        (None, 100, None, 2),
        *2 * [(8, 101, 8, 2), (9, 0, 9, 0)],
        (8, 1, 8, 0),
        (10, 0, 10, 0),
    ]
    assert Counter(members.collect()) == Counter(expected)
    assert all(df.isEmpty() for df in find_similar_pairs(docs.limit(0)))


def test_large_near_duplicate_group_verifies_few_block_pairs(spark, monkeypatch):
    base_text = prose(1, 100)
    original_verify = jaccard._verify
    block_pair_counts = []
    texts = [f"{base_text} number{i}" for i in range(1200)] + [
        edited(base_text, 3, Random(seed)) for seed in range(4)
    ]
    monkeypatch.setattr(
        jaccard,
        "_verify",
        lambda *args: block_pair_counts.append(args[1].count())
        or original_verify(*args),
    )
    groups = found(find_similar_groups(documents(spark, texts), block_shingles=4_000))
    assert groups == brute_force_components(texts, Similarity())
    assert sum(block_pair_counts) < 5 * 60, "60 blocks have 1,830 pairs"


def test_allocate_probes_prefers_shortest_posting_lists():
    boilerplate = SignatureMatch(0, 10, False, 900, 0, 1)
    rare = SignatureMatch(1, 20, False, 2, 0, 7)
    neighbour = SignatureMatch(1, 30, True, 3, 0, 8)
    assert allocate_probes([boilerplate, rare, neighbour], need=2, segments=3) == []
    assert allocate_probes([boilerplate, rare, neighbour], need=4, segments=3) == [
        (20, 7),
        (30, 8),
    ]


@pytest.mark.parametrize("broadcast_rows", [session.BROADCAST_ROWS, 0])
def test_drop_near_duplicates_keeps_one_row_per_group(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(session, "BROADCAST_ROWS", broadcast_rows)
    spark = spark.newSession()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    long_text = prose(1, 150_000)
    short_text = prose(2, 60)
    rows = [
        (5, long_text),
        (3, f"{long_text} more"),
        (None, short_text),
        (8, short_text),
        (8, short_text),
        (8, "other"),
        (9, None),
        (9, None),
    ]
    docs = spark.createDataFrame([(*row, None, None) for row in rows], DOCUMENT_SCHEMA)
    docs = with_clashing_columns(docs, "stays", "rank")
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert Counter((row.doc_id, row.text) for row in deduplicated.collect()) == Counter(
        [rows[1], rows[3], *rows[5:]]
    )


def test_similar_groups_handle_empty_input_and_blank_texts(spark):
    assert find_similar_groups(documents(spark, [])).isEmpty()
    assert found(find_similar_groups(documents(spark, [None, None, " ", " "]))) == [
        (n, 0, n) for n in range(4)
    ]


def test_corpus_components_match_brute_force(spark, data_dir):
    texts = [row.text for row in sorted(queries.read_corpus(spark, data_dir).collect())]
    assert found(queries.similar_documents(spark, data_dir)) == brute_force_components(
        texts, Similarity(4, 0.85)
    )
