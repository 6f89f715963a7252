"""Quality filtering by weak supervision (data programming; Ratner et al., 2016).

Each rule is a labelling function that votes good, votes bad or abstains. No ground truth is needed:
expectation-maximisation estimates each rule's accuracy from agreement between rules across the corpus. A text is
scored by its posterior probability of being good given all votes, so other rules can outweigh a single negative vote.

Only the count for each combination of votes is collected to the driver.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import named
from marketlake.llm.batches import make_chunked_text_udf, utf8_text_column
from marketlake.llm.rows import unwrap_with_results
from marketlake.llm.signals import SIGNALS, measure
from marketlake.session import materialize_as_parquet


class Rule(NamedTuple):
    """SQL predicates over :data:`SIGNALS`. ``bad`` takes precedence; if neither matches, the rule abstains."""

    name: str
    bad: str = "false"
    good: str = "false"

    def vote(self) -> Column:
        return F.when(F.expr(self.bad), -1).when(F.expr(self.good), 1).otherwise(0)


TOO_SHORT = "n_words < 10"
REPETITIVE = "100 * n_repeat_words > 20 * n_words"

RULES = (
    Rule("length", bad=TOO_SHORT),
    Rule("repeated_runs", bad=REPETITIVE),
    Rule("repeated_lines", bad="n_dup_lines > 0.3 * n_lines"),
    Rule("echoes", bad="n_echo_words > 0.3 * n_words"),
    Rule("vocabulary", bad="n_distinct_words < 2 * sqrt(n_words)"),
    Rule("symbols", bad="n_symbols > 0.1 * n_words"),
    Rule("noise", bad="n_noisy_words > 0.1 * n_words"),
    Rule("shouting", bad="n_shouted_words > 0.3 * n_words"),
    Rule("letters", bad="n_lettered_words < 0.8 * n_words"),
    Rule("word_length", bad="word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    Rule(
        "plain_words",
        bad="n_plain_words - n_echo_words < 0.55 * n_words",
        good="n_plain_words - n_echo_words > 0.8 * n_words",
    ),
    Rule(
        "small_words",
        bad="n_words >= 50 AND n_small_words < 0.08 * n_words",
        good="n_small_words > 0.15 * n_words",
    ),
    Rule(
        "sentences",
        bad="n_words >= 100 AND n_words > 100 * n_sentences",
        good="n_lettered_words > 0.8 * n_words AND n_words BETWEEN 3 * n_sentences AND 40 * n_sentences",
    ),
)

# Every estimate is initialised and smoothed with a prior of 0.7, weighted as 10 pseudo-observations.
_PRIOR_SHARE, _PRIOR_TEXTS = 0.7, 10
# The model ignores correlation between rules, so clip accuracies to be neither perfect nor worse than chance.
_ACCURACY_RANGE = (0.5, 0.99)


def _log_odds(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability) - np.log1p(-probability)


class LabelModel(NamedTuple):
    """The prior probability that a text is good, and the estimated accuracy of each rule."""

    good_share: float
    accuracies: dict[Rule, float]

    def posterior(self) -> Column:
        """Return the posterior probability that a text is good, given its signals."""
        evidence = (
            rule.vote() * float(_log_odds(accuracy))
            for rule, accuracy in self.accuracies.items()
        )
        return 1 / (1 + F.exp(-sum(evidence, F.lit(float(_log_odds(self.good_share))))))


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray, max_steps: int = 1_000
) -> tuple[float, np.ndarray]:
    """Estimate the class prior and rule accuracies by EM, where ``counts[i]`` texts have vote pattern ``votes[i]``."""
    good_share = _PRIOR_SHARE
    accuracies = np.full(votes.shape[1], _PRIOR_SHARE)
    for _ in range(max_steps):
        expected_good = counts / (
            1 + np.exp(-_log_odds(good_share) - votes @ _log_odds(accuracies))
        )
        expected_correct = expected_good @ (votes > 0) + (counts - expected_good) @ (
            votes < 0
        )
        previous_params = np.append(accuracies, good_share)
        good_share = (expected_good.sum() + _PRIOR_SHARE * _PRIOR_TEXTS) / (
            counts.sum() + _PRIOR_TEXTS
        )
        accuracies = (expected_correct + _PRIOR_SHARE * _PRIOR_TEXTS) / (
            counts @ (votes != 0) + _PRIOR_TEXTS
        )
        accuracies = accuracies.clip(*_ACCURACY_RANGE)
        if np.abs(np.append(accuracies, good_share) - previous_params).max() < 1e-9:
            break
    return float(good_share), accuracies


def fit_label_model(signals: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Fit the model on all of ``signals``. Collects at most ``3 ** len(rules)`` counts, regardless of input size."""
    vote_counts = sorted(
        signals.groupBy(F.array(*(rule.vote() for rule in rules))).count().collect()
    )
    votes = np.array([row[0] for row in vote_counts], float).reshape(
        len(vote_counts), len(rules)
    )
    good_share, accuracies = estimate_accuracies(
        votes, np.array([row[1] for row in vote_counts], float)
    )
    return LabelModel(good_share, dict(zip(rules, accuracies.tolist(), strict=True)))


def _compute_signals(docs: DataFrame, keep: Sequence[str], text: str) -> DataFrame:
    signals_udf = make_chunked_text_udf(
        docs.sparkSession, measure, ", ".join(f"{name} long" for name in SIGNALS)
    )
    with_signals = docs.select(
        F.struct(*map(named, keep)).alias("row"),
        signals_udf(utf8_text_column(text)).alias("signals"),
    )
    return with_signals.select("row", "signals.*")


def _score_signals(
    signals: DataFrame, rules: Sequence[Rule], min_quality: float
) -> DataFrame:
    return signals.withColumns(
        {
            "base_failed": F.expr(f"{TOO_SHORT} OR {REPETITIVE}"),
            "quality": fit_label_model(signals, rules).posterior(),
        }
    ).withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= min_quality))


def score_quality(
    docs: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    rules: Sequence[Rule] = RULES,
    min_quality: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Score each row of ``docs``, returning its ``keep`` columns, the :data:`SIGNALS` and the filter decision.

    ``quality`` is the probability that the text is good. ``base_failed`` flags texts that fail a hard filter regardless
    of votes: fewer than 10 words, or more than 20% of words in repeated runs. ``kept`` is true for the remaining texts
    that score at least ``min_quality``. Null text is treated as empty, so all its counts are 0 and it fails. Duplicate
    rows are preserved and counted separately. Output columns replace ``keep`` columns of the same name. The texts are
    scanned once.
    """
    scored = _score_signals(
        materialize_as_parquet(_compute_signals(docs, keep, text)), rules, min_quality
    )
    return unwrap_with_results(scored, *SIGNALS, "base_failed", "quality", "kept")


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_quality: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Return the unmodified rows of ``docs`` that :func:`score_quality` marks as kept.

    Signals are computed twice, once to fit and once to filter, to avoid materializing or shuffling the texts.
    """
    return (
        _score_signals(_compute_signals(docs, docs.columns, text), rules, min_quality)
        .filter("kept")
        .select("row.*")
    )
