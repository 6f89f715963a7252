from pathlib import Path

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlake.llm import queries
from marketlake.llm.token_counts import (
    PrefixCounter,
    max_prefix_length,
    count_prefix_tokens,
    tokens_in_prefix,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    tokenizer_file,
    with_clashing_columns,
)

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "▁",
    "a",
    "in",
    "the",
    "tion",
    "er",
    "\n",
    "\r",
    ";",
    "=",
    "7",
    "é",
    "中",
    "🙂",
]
TEXT_FRAGMENTS += ["\U0010fffd", "ab" * 20]


@pytest.fixture(scope="module")
def path():
    return tokenizer_file("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def tokens(path):
    reference_tokenizer = sentencepiece.SentencePieceProcessor(model_file=path)
    return lambda text: len(reference_tokenizer.encode(text or ""))


@pytest.fixture(scope="module")
def counter(path):
    return PrefixCounter(Path(path).read_bytes())


@settings(max_examples=200, deadline=None)
@given(
    text=st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join)
    | st.text(max_size=30)
)
def test_prefix_counts_match_encoding_each_prefix(counter, text):
    assert counter.agrees_with_model(text)


def test_counts_tokens_in_edge_case_and_long_texts(spark, path, tokens):
    texts = [*EDGE_CASE_TEXTS, "one", prose(1, 100_000), "a" * 100_000]
    rows_by_id = collect_by_id(
        count_prefix_tokens(
            with_clashing_columns(documents(spark, texts), "n_tokens"), path
        )
    )
    for doc_id, text in enumerate(text or "" for text in texts):
        assert (
            rows_by_id[doc_id].n_tokens == tokens(text)
            and len(rows_by_id[doc_id].prefix_tokens) == len(text) + 1
        )
        assert rows_by_id[doc_id].prefix_tokens[:250] == [
            tokens(text[:end]) for end in range(min(len(text) + 1, 250))
        ]
    assert count_prefix_tokens(documents(spark, []), path).isEmpty()


def test_prefix_lookups_handle_non_monotonic_token_counts(spark, path, tokens):
    text = "Internationally, understanding is unquestionably important"
    counts = F.col("prefix_tokens")
    expected = [tokens(text[:end]) for end in range(len(text) + 1)]
    assert expected != sorted(expected)
    counts_df = count_prefix_tokens(documents(spark, [text]), path)
    counts_df = counts_df.withColumn("n", F.explode(F.lit([0, 1, 2, 4, 7, 30, 99])))
    result_df = counts_df.select(
        "n", max_prefix_length(counts, F.col("n")), tokens_in_prefix(counts, F.col("n"))
    )
    for n, max_length, prefix_token_count in result_df.collect():
        assert max_length == max(
            end for end, count in enumerate(expected) if count <= n
        )
        assert prefix_token_count == tokens(text[:n])


def test_document_token_counts_query_matches_sentencepiece(spark, data_dir, tokens):
    counts_df = queries.document_token_counts(spark, data_dir).join(
        queries.read_corpus(spark, data_dir), "doc_id"
    )
    for row in counts_df.collect():
        assert (row.n_tokens, row.n_bytes) == (tokens(row.text), len(row.text.encode()))
        assert (
            row.over_limit
            == (row.n_tokens > 4096)
            == (row.chars_within_limit < len(row.text))
        )
