"""Question intent classification, trained on hand-labelled questions."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.text import squeeze
from marketlake.functions.times import instant
from marketlake.operators.skew import join_skewed
from marketlake.session import checkpoint, materialize_as_parquet

NGRAM_LENGTH = 4
SMOOTHING = 0.1

# Users omit accents or type them as combining marks. The marks have no replacement, so translate() removes them.
_ACCENTED = (
    "áéíóúüñ\N{COMBINING ACUTE ACCENT}\N{COMBINING DIAERESIS}\N{COMBINING TILDE}"
)
_UNACCENTED = "aeiouun"


def _char_ngrams() -> Column:
    """Return the distinct character n-grams of ``wording``. A typo affects only the few n-grams that overlap it."""
    padded = F.concat(
        F.lit(" "), F.translate("wording", _ACCENTED, _UNACCENTED), F.lit(" ")
    )
    return F.array_distinct(
        F.regexp_extract_all(padded, F.lit(f"(?=(.{{{NGRAM_LENGTH}}}))."))
    )


def _classify(examples: DataFrame, texts: DataFrame) -> DataFrame:
    """Predict the most likely label for each text, keyed by its ``digest``.

    ``examples`` has the columns ``wording``, ``label`` and ``count``. Each text is scored only against the labels
    that share an n-gram with it, plus the majority label.
    """
    weight = F.sum("count")
    ngram_counts = materialize_as_parquet(
        examples.withColumn("gram", F.explode(_char_ngrams()))
        .groupBy("gram", "label")
        .agg(weight.alias("n"))
    )
    vocab_size = ngram_counts.select("gram").distinct().count() + 1
    unseen_log_prob = F.log(
        SMOOTHING
        / (F.sum(F.col("count") * F.size(_char_ngrams())) + SMOOTHING * vocab_size)
    )
    label_stats = materialize_as_parquet(
        examples.groupBy("label").agg(
            weight.alias("asked"), unseen_log_prob.alias("unseen")
        )
    )
    majority_label = (
        label_stats.orderBy(F.desc("asked"), "label")
        .limit(1)
        .selectExpr("'' AS gram", "label", "0L AS n")
    )

    text_ngrams = texts.select(
        F.md5("wording").alias("digest"), _char_ngrams().alias("grams")
    )
    text_ngrams = text_ngrams.selectExpr(
        "digest", "size(grams) AS size", "explode(array_append(grams, '')) AS gram"
    )
    grouped_matches = text_ngrams.join(
        ngram_counts.union(majority_label), "gram"
    ).groupBy("digest", "size", "label")
    scores = grouped_matches.agg(
        F.sum(F.log1p(F.col("n") / SMOOTHING)).alias("gain")
    ).join(label_stats, "label")
    scores = scores.withColumn("score", F.expr("ln(asked) + size * unseen + gain"))
    score_gaps = scores.withColumn(
        "behind", F.max("score").over(Window.partitionBy("digest")) - F.col("score")
    )
    return score_gaps.groupBy("digest").agg(
        F.min(F.struct(F.round("behind", 9), "label"))["label"].alias(
            "predicted_intent"
        ),
        (1 / F.sum(F.exp(-F.col("behind")))).alias("confidence"),
    )


def train_and_predict_intent(question_log: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on the labelled questions before ``cutoff`` and predict the intent of all questions from then on.

    The naive Bayes model is stored as a table, so it scales to any number of labels and n-grams. Training and
    prediction both run on distinct question texts, so a frequently asked question is a single weighted row. If there
    is no training data, the prediction and its ``confidence`` are null.
    """
    normalised_text = squeeze(
        F.lower(F.upper(F.coalesce("question", F.lit(""))))
    ).alias("wording")
    is_test = (F.col("asked_at") >= instant(cutoff)).alias("is_later")
    eligible = question_log.select(
        "question_id", "intent_label", is_test, normalised_text
    ).filter("is_later OR intent_label IS NOT NULL")
    questions = checkpoint(eligible.distinct())
    test_df = questions.filter("is_later")
    train_df = questions.filter("NOT is_later")

    examples = train_df.groupBy("wording", F.col("intent_label").alias("label")).count()
    predictions = _classify(examples, test_df.select("wording").distinct())
    predicted = join_skewed(
        test_df.withColumn("digest", F.md5("wording")), predictions, ["digest"], "left"
    )
    return predicted.select(
        "question_id", "intent_label", "predicted_intent", "confidence"
    )
