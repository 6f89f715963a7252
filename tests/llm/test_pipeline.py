from collections import Counter
from string import ascii_lowercase

import corpus_pipeline
from marketlake.session import materialize_as_parquet
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    prose,
    with_clashing_columns,
    words,
)

SCHEMA = f"{DOCUMENT_SCHEMA}, n_chars long"


def test_each_stage_processes_previous_stage_output(spark):
    rows = [(i, prose(i, 150), "en", ["a", "b", None][i % 3], None) for i in range(30)]
    rows += [
        (30, prose(30, 80).replace(" ", "### "), "en", "a", 0),
        (31, prose(31, 80, ("жи", "ло", "бра", "ю")), None, "a", 0),
        (32, f"{prose(3, 150)} more", "en", "b", 0),
        rows[5],
        *((40 + i, text, None, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    docs = with_clashing_columns(
        spark.createDataFrame(rows, SCHEMA), "kept", "score", "taken"
    )
    stage_outputs = {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize_as_parquet(stage(spark, docs, ""))
        stage_outputs[name] = docs.collect()

    ids_by_stage = {
        name: sorted(row.doc_id for row in output)
        for name, output in stage_outputs.items()
    }
    assert ids_by_stage["quality_rules"] == sorted([*range(30), 5, 31, 32])
    assert ids_by_stage["language_id"] == sorted([*range(30), 5, 32])
    assert ids_by_stage["near_duplicates"] == list(range(30))
    word_counts = Counter(
        row.source for row in stage_outputs["source_mix"] for _ in words(row.text)
    )
    assert word_counts == {"a": 750, "b": 1500, None: 2250}
    assert all(row.n_chars == len(row.text) for row in stage_outputs["source_mix"])
    assert (
        sorted(
            segment.doc_id for segment in stage_outputs["packing"] if segment.start == 0
        )
        == ids_by_stage["source_mix"]
    )


def test_language_stage_drops_unknown_languages_regardless_of_label(spark):
    rows = [(i, prose(i, 150), "en" if i else None, "a", 0) for i in range(30)]
    # Synthetic rows: duplicates in another script, random letters, and a related language scoring under 8 bits per byte.
    rows += [
        (i, prose(30, 150, ("жи", "ло", "бра", "ю")), "en", "a", 0)
        for i in range(30, 36)
    ]
    rows += [
        (36, prose(36, 300, ascii_lowercase), "en", "a", 0),
        (
            37,
            prose(
                37, 150, ("to", "ni", "ora", "se", "lam", "ka", "vi", "est", "ur", "de")
            ),
            None,
            "a",
            0,
        ),
    ]
    filtered_df = corpus_pipeline.drop_unknown_languages(
        spark, spark.createDataFrame(rows, SCHEMA), ""
    )
    assert sorted(map(tuple, filtered_df.collect())) == rows[:30]


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
