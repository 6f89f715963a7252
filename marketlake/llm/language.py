"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts with next-byte counts. A text is assigned to the language whose tree
encodes it in the fewest bits. The encoding is PPM with escape method C and exclusion (Moffat, 1990). Statistics
are frozen after training, so a text's code length does not depend on the other texts being scored.

Training counts every byte of every labelled text, without pruning. Models that are too large to broadcast stay in
shared storage, and texts are scored against one model shard at a time.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import named
from marketlake.llm.batches import (
    MEGABYTE,
    to_struct_array,
    iter_chunks,
    make_chunked_text_udf,
    utf8_text_column,
    totals,
    get_utf8_buffers,
)
from marketlake.llm.rows import wrap_rows, lookup_join, unwrap_with_results
from marketlake.operators.skew import join_skewed
from marketlake.session import broadcast_if_small, materialize_as_parquet, ship_package

UNDETERMINED = "und"


def _last_bytes(ngrams: np.ndarray, num_bytes: int) -> np.ndarray:
    return ngrams & ((1 << 8 * num_bytes) - 1)


def _byte_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack each byte and the ``order`` preceding bytes into an integer. Each text is left-padded with newlines."""
    data, offsets = get_utf8_buffers(texts)
    padded = np.concatenate((np.zeros(7, np.uint8), data))
    ngrams = _last_bytes(
        np.ndarray(len(data), ">i8", padded, strides=(1,)).astype(np.int64), order + 1
    )
    for prefix_len in range(1, order + 1):
        positions = offsets[:-1][np.diff(offsets) >= prefix_len] + prefix_len - 1
        ngrams[positions] = _last_bytes(ngrams[positions], prefix_len) | int.from_bytes(
            b"\n" * (order + 1 - prefix_len) + bytes(prefix_len)
        )
    return ngrams, offsets


def _reversed_context_keys(ngrams: np.ndarray, order: int) -> np.ndarray:
    """Pack each n-gram's reversed context into an integer, so contexts sharing a suffix form a contiguous range."""
    return (
        (ngrams >> 8).astype(np.uint64).byteswap() >> np.uint64(64 - 8 * order)
    ).astype(np.int64)


def _search_sorted(
    keys: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``wanted`` values found in the sorted ``keys``, and their indices in ``keys``."""
    indices = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    found = keys[indices] == wanted
    return found, indices[found]


class _ContextLevel(NamedTuple):
    """Lookup tables for the contexts of one length and their n-grams (a context plus the next byte)."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


class ContextTree:
    """A static PPM model for one language.

    A byte unseen in a context incurs an escape to the next shorter context, where the bytes seen in the longer
    context are excluded. The saving from exclusion depends only on the longer context, so it is subtracted from
    that context's escape cost in advance, and scoring needs only lookups.
    """

    def __init__(self, depths: np.ndarray, ngrams: np.ndarray, counts: np.ndarray):
        self.levels: list[_ContextLevel] = []
        prev_counts = prev_weights = None
        for depth in range(depths.max() + 1):
            indices = np.flatnonzero(depths == depth)
            indices = indices[np.argsort(ngrams[indices])]
            keys = ngrams[indices]
            level_counts = counts[indices]
            contexts, context_indices, escapes = np.unique(
                keys >> 8, return_inverse=True, return_counts=True
            )
            weights = np.bincount(context_indices, level_counts) + escapes
            if depth == 0:
                excluded_mass = escapes / 256
            else:
                prev_level = self.levels[-1]
                excluded_counts = prev_counts[
                    np.searchsorted(prev_level.grams, _last_bytes(keys, depth))
                ]
                suffix_indices = np.searchsorted(
                    prev_level.contexts, _last_bytes(contexts, depth - 1)
                )
                excluded_mass = (
                    np.bincount(context_indices, excluded_counts)
                    / prev_weights[suffix_indices]
                )
            escape_bits = np.log2(weights / escapes * (1 - excluded_mass))
            self.levels.append(
                _ContextLevel(
                    keys,
                    np.log2(weights[context_indices] / level_counts),
                    contexts,
                    escape_bits,
                )
            )
            prev_counts, prev_weights = level_counts, weights

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length of the last byte of each n-gram, given the preceding bytes."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for depth, level in reversed(list(enumerate(self.levels))):
            keys = _last_bytes(ngrams[pending], depth + 1)
            matched, indices = _search_sorted(level.grams, keys)
            bits[pending[matched]] += level.gram_bits[indices]
            pending = pending[~matched]
            escaped, indices = _search_sorted(level.contexts, keys[~matched] >> 8)
            bits[pending[escaped]] += level.escape_bits[indices]
        bits[pending] += 8
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """An in-memory model with one context tree per language, sorted by language name.

    If ``branch`` is set, only bytes whose reversed context keys fall in that range are scored.
    """

    order: int
    trees: dict[str, ContextTree]
    branch: range | None = None

    @classmethod
    def of(
        cls, counts: DataFrame, order: int, branch: range | None = None
    ) -> "LanguageModel":
        table = counts.select("lang", "depth", "gram", "count").toArrow()
        trees = {}
        for lang in sorted(table["lang"].unique().to_pylist()):
            lang_counts = table.filter(pc.equal(table["lang"], lang))
            trees[lang] = ContextTree(
                *(
                    lang_counts[column].to_numpy()
                    for column in ("depth", "gram", "count")
                )
            )
        return cls(order, trees, branch)

    @property
    def languages(self) -> list[str]:
        return list(self.trees)

    def bits(self, lang: str, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length of the last byte of each n-gram in ``lang``, or 0 outside the branch."""
        if self.branch is None:
            return self.trees[lang].bits(ngrams)
        context_keys = _reversed_context_keys(ngrams, self.order)
        bits = np.zeros(len(ngrams))
        in_branch = (context_keys >= self.branch.start) & (
            context_keys < self.branch.stop
        )
        bits[in_branch] = self.trees[lang].bits(ngrams[in_branch])
        return bits

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the total code length in bits of each text (rows) in each language (columns)."""
        ngrams, offsets = _byte_ngrams(texts, self.order)
        encoded = pa.array(ngrams).dictionary_encode()
        unique_ngrams = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy().astype(np.intp)
        return np.column_stack(
            [
                totals(self.bits(lang, unique_ngrams)[indices], offsets, float)
                for lang in self.trees
            ]
        )

    def predict(self, texts: pa.Array) -> pa.Array:
        sizes = np.diff(get_utf8_buffers(texts)[1])
        is_scorable = (sizes > 0) & bool(self.trees)
        bits = self.code_lengths(texts) if self.trees else np.zeros((len(texts), 1))
        min_bits = bits.min(axis=1)
        return to_struct_array(
            lang_pred=pa.array([UNDETERMINED, *self.trees]).take(
                is_scorable * (bits.argmin(axis=1) + 1)
            ),
            score=is_scorable / np.exp2(min_bits[:, None] - bits).sum(axis=1),
            bits_per_byte=pa.array(min_bits / np.maximum(sizes, 1), mask=~is_scorable),
        )


@dataclass(frozen=True)
class StoredLanguageModel:
    """A model kept in shared storage as ``counts``. Each shard in ``plan`` holds whole trees or a single branch."""

    order: int
    counts: DataFrame
    plan: list[tuple[list[str], range | None]]

    @classmethod
    def of(cls, counts: DataFrame, order: int, max_grams: int) -> "StoredLanguageModel":
        context_key = F.lit(0).cast("long")
        for byte_offset in range(1, order + 1):
            context_key = context_key * 256 + F.shiftright(
                "gram", 8 * byte_offset
            ).bitwiseAND(255)
        counts = counts.withColumn("path", context_key)

        # Reserve capacity for the ancestor contexts of a branch's first key, which hold up to 256 n-grams each.
        stride = max(max_grams - 256 * (order + 1), max_grams // 2, 1)
        cumulative_count = F.sum("count").over(
            Window.partitionBy("lang").orderBy("path")
        )
        bucketed = (
            counts.groupBy("lang", "path")
            .count()
            .withColumn("piece", F.ceil(cumulative_count / stride))
        )
        splits = bucketed.groupBy("lang", "piece").agg(
            F.min("path").alias("start"), F.sum("count").alias("grams")
        )

        plan, remaining_capacity = [], 0
        for lang, (first, *rest) in groupby(
            sorted(splits.collect()), lambda split: split.lang
        ):
            if rest:
                boundaries = [0, *(split.start for split in rest), 256**order]
                plan += [([lang], range(*bounds)) for bounds in pairwise(boundaries)]
                remaining_capacity = 0
            elif first.grams <= remaining_capacity:
                plan[-1][0].append(lang)
                remaining_capacity -= first.grams
            else:
                plan.append(([lang], None))
                remaining_capacity = max_grams - first.grams
        return cls(order, counts, plan)

    @property
    def languages(self) -> list[str]:
        return sorted({lang for langs, _ in self.plan for lang in langs})

    def parts(self) -> Iterator[LanguageModel]:
        """Collect one shard at a time. A text's code length in a language is the sum over that language's shards."""
        subtree_end = F.expr(f"path + shiftleft(1L, 8 * ({self.order} - depth))")
        for langs, branch in self.plan:
            shard_counts = self.counts.filter(
                F.col("lang").between(langs[0], langs[-1])
            )
            if branch is not None:
                shard_counts = shard_counts.filter(
                    (F.col("path") < branch.stop) & (subtree_end > branch.start)
                )
            yield LanguageModel.of(shard_counts, self.order, branch)


def _count_ngrams(
    docs: DataFrame, order: int, text: str, lang: str, fold: Column
) -> DataFrame:
    """Count the n-grams with a context of ``order`` bytes, grouped by ``lang`` and ``fold``."""
    if not 0 <= order <= 6:
        raise ValueError("order must be from 0 to 6")

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language, fold_id in zip(
                *pa.table(batch)
                .group_by(["lang", "fold"], use_threads=False)
                .aggregate([])
            ):
                group_mask = pc.and_(
                    pc.equal(batch["lang"], language), pc.equal(batch["fold"], fold_id)
                )
                for texts in iter_chunks(
                    batch["text"].filter(group_mask), 4 * MEGABYTE
                ):
                    ngrams, counts = pc.value_counts(
                        _byte_ngrams(texts, order)[0]
                    ).flatten()
                    keys = {
                        "lang": pa.repeat(language, len(ngrams)),
                        "fold": pa.repeat(fold_id, len(ngrams)),
                    }
                    yield pa.record_batch({**keys, "gram": ngrams, "count": counts})

    ship_package(docs.sparkSession)
    labelled = docs.select(
        named(lang).cast("string"), fold.cast("int"), utf8_text_column(text)
    ).toDF("lang", "fold", "text")
    partial_counts = labelled.dropna().mapInArrow(
        count_partition_ngrams, "lang string, fold int, gram long, count long"
    )
    return partial_counts.groupBy("lang", "fold", "gram").agg(
        F.sum("count").alias("count")
    )


def _build_model(
    ngram_counts: DataFrame, order: int, max_grams: int
) -> LanguageModel | StoredLanguageModel:
    """Build a model from the highest-order ``ngram_counts``, aggregating them for each lower ``depth``."""
    suffix = F.expr("gram & (shiftleft(1L, 8 * (depth + 1)) - 1)").alias("gram")
    exploded = ngram_counts.withColumn(
        "depth", F.explode(F.sequence(F.lit(0), F.lit(order)))
    )
    counts = materialize_as_parquet(
        exploded.groupBy("lang", "depth", suffix).agg(F.sum("count").alias("count"))
    )
    if counts.count() <= max_grams:
        return LanguageModel.of(counts, order)
    return StoredLanguageModel.of(counts, order, max_grams)


def train_language_model(
    docs: DataFrame,
    order: int = 3,
    max_grams: int = 2_000_000,
    text: str = "text",
    lang: str = "lang",
) -> LanguageModel | StoredLanguageModel:
    """Train a context tree for each language in ``docs``, with contexts of up to ``order`` bytes.

    Rows with no language or text are ignored; duplicate rows are counted each time. ``max_grams`` limits the n-grams
    collected and broadcast at a time. Larger models stay in shared storage and produce the same code lengths.
    """
    return _build_model(
        _count_ngrams(docs, order, text, lang, F.lit(0)), order, max_grams
    )


_PREDICTION_SCHEMA = "lang_pred string, score double, bits_per_byte double"


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _predict_in_parts(
    docs: DataFrame, model: StoredLanguageModel, text: Column
) -> DataFrame:
    """Predict the language of each distinct ``text``, keyed by ``digest``. Scans the texts once per model shard."""
    spark, shard_results = docs.sparkSession, []
    key_cols = _digest(text).alias("digest"), F.octet_length(text).alias("size")
    for shard_id, shard in enumerate(model.parts()):
        broadcast_model = spark.sparkContext.broadcast(shard)
        predict_udf = make_chunked_text_udf(
            spark,
            lambda texts, broadcast_model=broadcast_model: broadcast_model.value.predict(
                texts
            ),
            _PREDICTION_SCHEMA,
        )
        predictions = materialize_as_parquet(
            docs.select(*key_cols, predict_udf(text).alias("result"))
        )
        shard_results.append(
            predictions.select(
                "digest", "size", F.lit(shard_id).alias("part"), "result.*"
            )
        )
        broadcast_model.destroy()

    # Sum branches in a deterministic order so that identical trees tie exactly.
    bits = F.aggregate(
        F.sort_array(F.collect_list("bits_per_byte")),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    deduplicated = reduce(DataFrame.union, shard_results).distinct()
    candidates = deduplicated.groupBy("digest", "size", "lang_pred").agg(
        bits.alias("bits"), F.max("score").alias("score")
    )
    ranked = F.sort_array(F.collect_list(F.struct("bits", "lang_pred", "score"))).alias(
        "ranked"
    )
    best, size = F.col("ranked")[0], F.col("size")

    # Dividing by a candidate's score within its shard accounts for the odds of the shard's other languages.
    odds = F.aggregate(
        "ranked",
        F.lit(0.0),
        lambda acc, x: acc + F.pow(2.0, (best.bits - x.bits) * size) / x.score,
    )
    return (
        candidates.groupBy("digest", "size")
        .agg(ranked)
        .select(
            "digest",
            best.lang_pred.alias("lang_pred"),
            F.when(size > 0, 1 / odds).otherwise(0.0).alias("score"),
            F.when(size > 0, best.bits).alias("bits_per_byte"),
        )
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel | StoredLanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its probability ``score`` among the model's languages, and ``bits_per_byte`` to ``docs``.

    Ties are broken by language name. If a text is null or has no letters, or the model has no languages, the result
    is ``und`` with a score of 0 and null bits. All rows are preserved, including duplicates, and existing columns
    with the same names are overwritten. A stored model shuffles the rows once; an in-memory model needs no shuffle.
    """
    scorable_text = F.when(
        named(text).rlike(r"\p{L}"), utf8_text_column(text)
    ).otherwise("")
    if isinstance(model, StoredLanguageModel):
        results = _predict_in_parts(docs, model, scorable_text)
        predictions = join_skewed(
            wrap_rows(docs, digest=_digest(scorable_text)), results, ["digest"], "left"
        )
    else:
        broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
        predict_udf = make_chunked_text_udf(
            docs.sparkSession,
            lambda texts: broadcast_model.value.predict(texts),
            _PREDICTION_SCHEMA,
        )
        predictions = wrap_rows(docs, result=predict_udf(scorable_text)).select(
            "row", "result.*"
        )
    return unwrap_with_results(predictions, "lang_pred", "score", "bits_per_byte")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel | StoredLanguageModel,
    wanted: Sequence[str] | None = None,
    min_score: float = 0.65,
    max_bits_per_byte: float = 8.0,
    text: str = "text",
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, that are confidently identified as a ``wanted`` language (default: any).

    At 8 bits per byte even the best tree does not compress the text, so it is in none of the model's languages.
    """
    predictions = identify_languages(wrap_rows(docs, text=named(text)), model)
    is_confident = (F.col("score") >= min_score) & (
        F.col("bits_per_byte") <= max_bits_per_byte
    )
    languages = list(model.languages if wanted is None else wanted)
    return predictions.filter(is_confident & F.col("lang_pred").isin(languages)).select(
        "row.*"
    )


def filter_by_language_cross_validated(
    docs: DataFrame,
    folds: int = 4,
    min_score: float = 0.65,
    max_bits_per_byte: float = 8.0,
    order: int = 3,
    max_grams: int = 2_000_000,
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, that are confidently identified as any language labelled in ``docs``.

    Texts are assigned to ``folds`` by hash, so duplicates share a fold, and each fold is scored by a model trained on
    the others. A label found in only one fold cannot validate its own texts, but near-duplicates can leak across folds.

    Each language's bits-per-byte threshold is the midpoint of ``max_bits_per_byte`` and the median over its distinct,
    correctly classified texts: a text must achieve at least half the typical compression saving. Languages with no
    such texts fall back to the global median. Texts that are null or have no letters are dropped.
    """
    if folds < 2:
        raise ValueError("folds must be at least 2")
    texts = docs.select(
        utf8_text_column(text).alias("text"), named(lang).cast("string").alias("lang")
    )
    fold = F.pmod(F.xxhash64("text"), F.lit(folds))
    digest = _digest(F.col("text")).alias("digest")
    counts = materialize_as_parquet(_count_ngrams(texts, order, "text", "lang", fold))
    predictions = []
    for held_out in range(folds):
        model = _build_model(counts.filter(F.col("fold") != held_out), order, max_grams)
        fold_predictions = identify_languages(
            texts.filter(fold == held_out).select("*", digest), model
        )
        predictions.append(materialize_as_parquet(fold_predictions.drop("text")))
    predictions = reduce(DataFrame.union, predictions)

    # Rounding bounds the number of distinct values the median must buffer, regardless of the row count.
    median = F.median(F.round("bits_per_byte", 2)).alias("median")
    correct_predictions = (
        predictions.filter("lang = lang_pred")
        .select("digest", "lang_pred", "bits_per_byte")
        .distinct()
    )
    medians = materialize_as_parquet(
        correct_predictions.rollup("lang_pred").agg(median)
    )
    global_stats = medians.filter("lang_pred IS NULL").first()
    baseline_bits = F.coalesce(
        "median", F.lit(global_stats.median if global_stats else max_bits_per_byte)
    )
    threshold = F.least(
        (baseline_bits + max_bits_per_byte) / 2, F.lit(max_bits_per_byte)
    )
    is_confident = (F.col("score") >= min_score) & (F.col("bits_per_byte") <= threshold)
    low_confidence = predictions.join(
        broadcast_if_small(medians), "lang_pred", "left"
    ).filter(~is_confident.eqNullSafe(True))
    rejected = materialize_as_parquet(
        low_confidence.select("digest", F.lit(True).alias("rejected")).distinct()
    )
    flagged_docs = lookup_join(
        wrap_rows(docs, digest=_digest(utf8_text_column(text))),
        rejected,
        "digest",
        keep_unmatched=True,
    )
    return flagged_docs.filter("rejected IS NULL").select("row.*")
