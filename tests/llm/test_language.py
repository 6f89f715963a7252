from collections import Counter, defaultdict
from math import log2

import numpy as np
import pyarrow as pa
import pytest

from marketlake.llm import queries
from marketlake.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    get_executed_plan,
    prose,
    with_clashing_columns,
)

OTHER_LANGUAGE_SYLLABLES = ("schö", "ung", "keit", "pf", "äch", "zw")
TRAINING_ROWS = [
    (prose(1, 300), "aa"),
    (prose(2, 200), "aa"),
    ("é", "aa"),
    (prose(3, 300, OTHER_LANGUAGE_SYLLABLES), "bb"),
]
INVALID_TRAINING_ROWS = [(None, "cc"), ("", "cc"), (prose(4, 50), None)]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        spark.createDataFrame(
            TRAINING_ROWS + INVALID_TRAINING_ROWS, "text string, lang string"
        )
    )


def reference_ppm_bits(training_texts, text, order=3):
    """Return the code length in bits under PPM with escape method C, using an explicit set of excluded bytes."""

    def iter_context_byte_pairs(sample):
        data = b"\n" * order + sample.encode()
        return ((data[end - order : end], data[end]) for end in range(order, len(data)))

    counts_by_context = defaultdict(Counter)
    for context, byte in (
        pair for sample in training_texts for pair in iter_context_byte_pairs(sample)
    ):
        for start in range(order + 1):
            counts_by_context[context[start:]][byte] += 1
    bits = 0
    for context, byte in iter_context_byte_pairs(text):
        excluded = set()
        for counts in filter(
            None, (counts_by_context.get(context[start:]) for start in range(order + 1))
        ):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += log2(total / (counts[byte] or len(counts)))
            if byte in counts:
                break
            excluded |= set(counts)
        else:
            bits += log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference_ppm(model):
    texts = [text for text in EDGE_CASE_TEXTS if text is not None] + [
        prose(9, 80),
        prose(9, 80, OTHER_LANGUAGE_SYLLABLES),
    ]
    expected = [
        [
            reference_ppm_bits(
                [sample for sample, label in TRAINING_ROWS if label == lang], text
            )
            for lang in ("aa", "bb")
        ]
        for text in texts
    ]
    assert list(model.trees) == ["aa", "bb"]
    assert model.code_lengths(pa.array(texts)) == pytest.approx(np.array(expected))


def test_model_parts_respect_max_grams_and_probabilities_sum_to_one(spark):
    parts = list(
        train_language_model(
            spark.createDataFrame(TRAINING_ROWS, "text string, lang string"),
            max_grams=200,
        ).parts()
    )
    for part in parts:
        assert (
            0
            < sum(
                len(level.grams)
                for tree in part.trees.values()
                for level in tree.levels
            )
            <= 200
        )
    for context in (b"ori", b" ta", b"zzz", b"ung"):
        for lang in ("aa", "bb"):
            ngrams = int.from_bytes(context) << 8 | np.arange(256)
            bits = sum(part.bits(lang, ngrams) for part in parts if lang in part.trees)
            assert np.exp2(-bits).sum() == pytest.approx(1)


@pytest.mark.parametrize(("order", "max_grams"), [(0, 40), (3, 1000), (6, 6000)])
def test_model_exceeding_max_grams_matches_reference_ppm(spark, order, max_grams):
    relabelled_rows = [(text, "ab") for text, lang in TRAINING_ROWS if lang == "aa"]
    training_rows = (
        TRAINING_ROWS
        + relabelled_rows
        + [(prose(20 + i, 3), f"rare{i}") for i in range(4)]
    )
    stored_model = train_language_model(
        spark.createDataFrame(training_rows, "text string, lang string"),
        order,
        max_grams,
    )
    texts = [
        prose(9, 80),
        prose(9, 80),
        prose(9, 80, OTHER_LANGUAGE_SYLLABLES),
        prose(21, 3),
        "ta",
        "a\x00b 中文 мир",
        None,
        "12 ?!",
    ]
    rows = sorted(identify_languages(documents(spark, texts), stored_model).collect())
    assert [row.text for row in rows] == texts
    assert [row[-3:] for row in rows[-2:]] == [("und", 0, None)] * 2
    for row in rows[:-2]:
        bits_by_lang = {
            lang: reference_ppm_bits(
                [sample for sample, label in training_rows if label == lang],
                row.text,
                order,
            )
            for lang in sorted({lang for _, lang in training_rows})
        }
        best_lang = min(bits_by_lang, key=bits_by_lang.get)
        assert row.lang_pred == best_lang
        assert row.bits_per_byte == pytest.approx(
            bits_by_lang[best_lang] / len(row.text.encode())
        )
        assert row.score == pytest.approx(
            1
            / sum(
                2 ** (bits_by_lang[best_lang] - bits) for bits in bits_by_lang.values()
            )
        )


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark, model):
    mixed_language_text = (
        f"{prose(5, 2_000)} {prose(6, 300_000, OTHER_LANGUAGE_SYLLABLES)}"
    )
    docs = with_clashing_columns(
        documents(spark, [prose(7, 20), mixed_language_text, None, "", "12 ?! 🙂"]),
        "SCORE",
    )
    predictions_df = identify_languages(docs, model)
    rows_by_id = collect_by_id(predictions_df)
    assert [rows_by_id[n].lang_pred for n in range(5)] == [
        "aa",
        "bb",
        "und",
        "und",
        "und",
    ]
    assert [round(rows_by_id[n].score) for n in range(5)] == [1, 1, 0, 0, 0]
    assert rows_by_id[0].result == "mine" and "SCORE" not in predictions_df.columns
    assert "Exchange" not in get_executed_plan(predictions_df)


def test_language_ties_are_broken_alphabetically(spark):
    docs = spark.createDataFrame(
        [(1, "same text", "zz", None), (1, "same text", "yy", None)], DOCUMENT_SCHEMA
    )
    predictions = (
        identify_languages(docs, train_language_model(docs))
        .select("lang_pred", "score")
        .collect()
    )
    assert list(map(tuple, predictions)) == [("yy", 0.5)] * 2


def test_empty_model_predicts_undetermined(spark):
    empty_model = train_language_model(documents(spark, []))
    assert (
        identify_languages(documents(spark, ["words"]), empty_model).first().lang_pred
        == "und"
    )
    assert filter_by_language(documents(spark, []), empty_model).isEmpty()


def test_filter_returns_rows_in_requested_languages_unchanged(spark, model):
    docs = with_clashing_columns(
        documents(
            spark,
            [
                prose(7, 30),
                prose(8, 30, OTHER_LANGUAGE_SYLLABLES),
                "中文字符" * 9,
                None,
            ],
        ),
        "score",
    )
    assert filter_by_language(docs, model).collect() == docs.take(2)
    assert list(collect_by_id(filter_by_language(docs, model, wanted=["bb"]))) == [1]


def test_held_out_accuracy(spark, data_dir):
    predictions_df = queries.document_languages(spark, data_dir).join(
        queries.read_corpus(spark, data_dir), "doc_id"
    )
    n_rows, n_correct = (
        predictions_df.filter("held_out")
        .selectExpr("count(*)", "count_if(lang = lang_pred)")
        .first()
    )
    assert n_rows > 200 and n_correct > 0.98 * n_rows
