import zlib
from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marketlake.llm import packing, queries
from marketlake.llm.byte_bpe import Encoder
from marketlake.llm.packing import Packer, assemble_sequences, pack_documents
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    tokenizer_file,
    with_clashing_columns,
)

TEXT_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "\xa0",
    "\x85",
    " ",
    "\x1c",
    "the",
    "'s",
    "'",
    "7",
    "é",
    "à",
    "я",
    "中",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def path():
    return tokenizer_file("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def ids_of(path):
    reference_tokenizer = Tokenizer.from_file(path)
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture(scope="module")
def encoder(path):
    return Encoder(Path(path).read_text(encoding="utf-8"))


def assert_contiguous(ranges):
    """Assert that each key's (start, length) ranges are contiguous from 0 and return the end offset per key."""
    end_offsets = Counter()
    for key, start, length in sorted(ranges):
        assert start == end_offsets[key] and length > 0
        end_offsets[key] += length
    return end_offsets


@settings(max_examples=300, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_token_ids_match_reference_tokenizer(encoder, ids_of, texts):
    token_ids, offsets = encoder.encode(pa.array(texts))
    assert [ids.tolist() for ids in np.split(token_ids, offsets[1:-1])] == list(
        map(ids_of, texts)
    )


def test_common_characters_match_reference_tokenizer(encoder, ids_of):
    text = "".join(
        f" a{char}1{char}. {char}{char}"
        for char in map(chr, [*range(0x500), *range(0x2000, 0x2030)])
    )
    assert encoder.encode(pa.array([text]))[0].tolist() == ids_of(text)


def test_other_tokenizer_types_fall_back_to_tokenizers_library():
    path = tokenizer_file("word_bpe_49k.json")
    text = "Some  WORDS, twice some words"
    token_ids, _ = Encoder(Path(path).read_text(encoding="utf-8")).encode(
        pa.array([text])
    )
    assert (
        token_ids.tolist()
        == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    )


@given(st.lists(st.integers(1, 70), max_size=60), st.sampled_from([0, 0.05, 0.5]))
def test_segments_cover_documents_and_respect_capacity_and_padding(
    lengths, max_padding
):
    segments = Packer(16, 0.1, max_padding).place(lengths)
    assert assert_contiguous((s.document, s.start, s.length) for s in segments) == dict(
        enumerate(lengths)
    )
    sequence_lengths = assert_contiguous(
        (s.sequence, s.offset, s.length) for s in segments
    )
    assert max(sequence_lengths.values(), default=0) <= 16
    assert 16 * len(sequence_lengths) <= max(
        sum(lengths) + 15, sum(lengths) / (1 - max_padding)
    )


def test_packer_prefers_lowest_cost_sequence_over_emptiest():
    def assign_sequences(attention_weight):
        return [
            segment.sequence
            for segment in sorted(Packer(16, attention_weight).place([10, 6, 6, 3]))
        ]

    assert assign_sequences(1) == [0, 1, 1, 1] and assign_sequences(0) == [0, 1, 1, 0]


def test_group_chunks_are_independent_of_batch_size(monkeypatch):
    monkeypatch.setattr(packing, "_PORTION_BYTES", 500)
    input_table = pa.table(
        {
            "group": sorted([0, 3] * 20),
            "text": ["x" * Random(n).randrange(300) for n in range(40)],
        }
    )
    chunk_lists = [
        [
            table.to_pydict()
            for table in packing._iter_group_chunks(input_table.to_batches(size))
        ]
        for size in (3, 40)
    ]
    assert (
        chunk_lists[0] == chunk_lists[1]
        and len(chunk_lists[0]) > 10
        and all(len(set(chunk["group"])) == 1 for chunk in chunk_lists[0])
    )


def test_edge_case_documents_round_trip_regardless_of_partitioning(spark, path, ids_of):
    rows = [
        (i or None, text, None, None)
        for i, text in enumerate([*EDGE_CASE_TEXTS, prose(1, 60_000)])
    ]
    rows += 2 * [(4, prose(2, 30), None, None)]
    docs = with_clashing_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), "ids", "draw"
    )
    input_dfs = (docs, docs.repartition(5))
    segments, repartitioned_segments = (
        pack_documents(df, path, 0, Packer(64), group_docs=6).collect()
        for df in input_dfs
    )
    assert Counter(segments) == Counter(repartitioned_segments)

    reassembled = defaultdict(tuple)
    for segment in sorted(segments, key=lambda segment: segment.start):
        reassembled[segment.doc_number, segment.doc_id] += tuple(
            np.frombuffer(segment.ids, "<u4")
        )
    assert Counter(
        (doc_id, ids) for (_, doc_id), ids in reassembled.items()
    ) == Counter((r[0], (*ids_of(r[1]), 0)) for r in rows)
    assert (
        max(
            assert_contiguous(
                (s.sequence_id, s.offset, s.length) for s in segments
            ).values()
        )
        == 64
    )
    assert pack_documents(documents(spark, []), path, 0).isEmpty()


def test_heavily_duplicated_row_is_distributed_across_groups(spark, path):
    segments_df = pack_documents(
        spark.range(600).selectExpr("7 AS doc_id", "'the same' AS text"),
        path,
        0,
        group_docs=20,
    )
    group_sizes = Counter(
        segment.sequence_id >> 32 for segment in segments_df.collect()
    )
    assert group_sizes.total() == 600 and max(group_sizes.values()) <= 100


@pytest.mark.parametrize(("text", "padding"), [("a b c", []), ("a b c d", [9, 9, 9])])
def test_sequences_are_padded_unless_length_is_power_of_two(
    spark, path, ids_of, text, padding
):
    sequence = assemble_sequences(
        pack_documents(documents(spark, [text]), path, 0, Packer(8)), 9, 8
    ).first()
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [*ids_of(text), 0, *padding]


def test_packed_documents_query_preserves_tokens_with_little_padding(
    spark, data_dir, ids_of
):
    docs = queries.read_corpus(spark, data_dir).collect()
    token_ids = {row.doc_id: np.array([*ids_of(row.text), 0], "<u4") for row in docs}
    segments = queries.packed_documents(spark, data_dir).collect()
    assert all(
        s.ids_crc32 == zlib.crc32(token_ids[s.doc_id][s.start :][: s.length])
        for s in segments
    )
    doc_lengths = {doc_id: len(ids) for doc_id, ids in token_ids.items()}
    assert (
        assert_contiguous((s.doc_id, s.start, s.length) for s in segments)
        == doc_lengths
    )
    assert {s.doc_id: s.doc_tokens for s in segments} == doc_lengths
    sequence_lengths = assert_contiguous(
        (s.sequence_id, s.offset, s.length) for s in segments
    )
    assert max(
        sequence_lengths.values()
    ) == 1024 and sequence_lengths.total() > 0.99 * 1024 * len(sequence_lengths)
