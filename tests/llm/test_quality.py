import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlake.llm import queries
from marketlake.llm.quality import estimate_accuracies, filter_by_quality, score_quality
from marketlake.llm.signals import measure
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    with_clashing_columns,
    words,
)


def reference_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                start + n
                for start, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for n in range(5)
            }
        ),
        "n_distinct_words": len(set(tokens)),
        "n_echo_words": sum(a == b for a, b in zip(tokens, tokens[1:])),
    }


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a ", "a ", "é#\n", "\n", " ", "b", "\xa0"])).map(
            "".join
        ),
        min_size=1,
    )
)
def test_signals_match_reference_counts(texts):
    for text, signals in zip(texts, measure(pa.array(texts)).to_pylist()):
        assert reference_counts(text).items() <= signals.items()


def test_scores_all_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 300_000),
        "a b c d e f " * 9,
        "a b c d e f " * 9,
    ]
    docs = with_clashing_columns(documents(spark, texts), "kept", "signals")
    rows_by_id = collect_by_id(score_quality(docs, keep=docs.drop("text").columns))
    for doc_id, text in enumerate(texts):
        row = rows_by_id[doc_id]
        counts = reference_counts(text)
        assert counts.items() <= row.asDict().items() and row.signals == "mine"
        assert row.base_failed == (
            counts["n_words"] < 10 or 5 * counts["n_repeat_words"] > counts["n_words"]
        )
        assert not (row.kept and row.base_failed)


def test_accuracies_are_recovered_without_labels():
    rng = np.random.default_rng(1)
    true_labels = np.where(rng.random((40_000, 1)) < 0.8, 1, -1)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.9])
    votes = (
        true_labels
        * np.where(rng.random((40_000, 5)) < accuracies, 1, -1)
        * (rng.random((40_000, 5)) < 0.7)
    )
    positive_prior, estimated_accuracies = estimate_accuracies(
        *np.unique(votes, axis=0, return_counts=True)
    )
    assert [positive_prior, *estimated_accuracies] == pytest.approx(
        [0.8, *accuracies], abs=0.02
    )


def test_filter_tolerates_one_failed_rule_but_drops_low_quality_texts(spark):
    clean_texts = [prose(seed, 120) for seed in range(20)] + [
        f"{prose(30, 100)}\n{'#' * 40}"
    ]
    low_quality_texts = [
        prose(31, 100).replace(" ", separator) for separator in (" | ", "$$$ ")
    ]
    low_quality_texts.append(prose(32, 100).upper().replace(" ", "!! "))
    docs = with_clashing_columns(
        documents(spark, [*clean_texts, *low_quality_texts, None]), "kept", "quality"
    )
    assert sorted(filter_by_quality(docs.union(docs)).collect()) == sorted(
        2 * docs.take(len(clean_texts))
    )


def test_preserves_row_count_of_clean_and_empty_corpora(spark):
    assert (
        filter_by_quality(
            documents(spark, [prose(seed, 10 + 7 * seed) for seed in range(30)])
        ).count()
        == 30
    )
    assert score_quality(documents(spark, [])).isEmpty()


def test_predictions_match_held_out_labels(spark, data_dir):
    labels_df = queries.read_corpus(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality = 1 AS good"
    )
    scored_df = (
        queries.document_quality(spark, data_dir)
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    assert scored_df.selectExpr("avg(int(kept = good))").first()[0] > 0.99
