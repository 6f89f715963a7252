"""Exact token counts for every prefix of a text, for SentencePiece BPE models.

Truncating a text can change its last tokens, so prefix counts cannot be derived from the full text's encoding. They
follow from a property of BPE (Berglund and van der Merwe, 2023): a token sequence is the encoding of its text if and
only if every adjacent pair is the encoding of that pair's text. Of the tokens that end at a position, exactly one is
therefore compatible with the last token of the preceding prefix, and ``count[end] = count[end - len(token)] + 1``.

Once the counts are stored, token budget and truncation queries are lookups that need no tokenizer.
"""

from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm import batches
from marketlake.llm.rows import wrap_rows, unwrap_with_results

# SentencePiece's marker for a space.
_SPACE_MARK = "▁"
# A private-use character that appears in no piece, so the text after it is encoded independently.
_BARRIER = "\U0010fffd"
# Segments up to this length are vectorised, one character per step. Longer ones are rare and are processed individually.
_LOCKSTEP_CHARS = 48


class _MemoizedPairFunction:
    """Apply a function of two integers element-wise to arrays, caching recent results in a fixed-size hash table."""

    _BITS = 21

    def __init__(self, function: Callable[[int, int], int]):
        self.single = lru_cache(1 << 16)(function)
        self._keys, self._values = np.full(1 << self._BITS, -1), np.zeros(
            1 << self._BITS, np.int32
        )

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            >> np.uint64(64 - self._BITS)
        ).view(np.int64)

    def __call__(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        keys = first.astype(np.int64) << 32 | second
        slots = self._slots(keys)
        values = self._values[slots]
        cache_misses = np.flatnonzero(self._keys[slots] != keys)
        if len(cache_misses):
            new_keys, inverse = np.unique(keys[cache_misses], return_inverse=True)
            results = np.array(
                [self.single(*divmod(key, 1 << 32)) for key in new_keys.tolist()],
                np.int32,
            )
            values[cache_misses] = results[inverse]
            slots, first_indices = np.unique(self._slots(new_keys), return_index=True)
            self._keys[slots], self._values[slots] = (
                new_keys[first_indices],
                results[first_indices],
            )
        return values


class PrefixCounter:
    """Compute prefix token counts for one model using dynamic programming.

    A *state* is the longest suffix of the text read so far that is a prefix of some piece. It determines the pieces
    that end at this position: ``_longest[state]``, then its chain of ``_shorter`` suffix links. The sentinel token
    ``_none`` represents either the start of a segment or an out-of-vocabulary character, which costs one token per
    byte. BPE merges never cross either.
    """

    def __init__(self, model: bytes):
        self._model = encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._none = encoder.unk_id()
        special_checks = (
            encoder.is_control,
            encoder.is_byte,
            encoder.is_unknown,
            encoder.is_unused,
        )
        self._pieces = [
            (
                ""
                if any(check(token) for check in special_checks)
                else encoder.id_to_piece(token).replace(_SPACE_MARK, " ")
            )
            for token in range(encoder.vocab_size())
        ]
        self._ids = {piece: token for token, piece in enumerate(self._pieces) if piece}
        self._beginnings = sorted(
            {piece[:end] for piece in self._ids for end in range(len(piece) + 1)}
        )
        self._states = {prefix: state for state, prefix in enumerate(self._beginnings)}
        self._longest = np.array(
            [self._longest_ending(prefix) for prefix in self._beginnings]
        )
        self._shorter = np.array(
            [self._longest_ending(piece[1:]) for piece in self._pieces]
        )
        self._lengths = np.array([max(len(piece), 1) for piece in self._pieces])
        self._barrier_tokens = len(encoder.encode(_BARRIER))
        self._advance, self._fits = _MemoizedPairFunction(
            self._next_state
        ), _MemoizedPairFunction(self._are_neighbours)

        # No token can span two characters that are never adjacent in a piece, so texts can be split between them.
        self._separable = np.arange(1 << 16) & 0xC0 != 0x80
        self._separable[
            batches.byte_pairs(
                np.frombuffer(b"\xff".join(map(str.encode, self._ids)), np.uint8)
            )
        ] = False

    def _longest_ending(self, text: str) -> int:
        return next(
            (
                self._ids[text[start:]]
                for start in range(len(text))
                if text[start:] in self._ids
            ),
            self._none,
        )

    def _next_state(self, state: int, code_point: int) -> int:
        text = self._beginnings[state] + chr(code_point)
        while text not in self._states:
            text = text[1:]
        return self._states[text]

    def _are_neighbours(self, prev_token: int, token: int) -> bool:
        if token == self._none:
            return True
        encoded = self._model.encode(
            _BARRIER + self._pieces[prev_token] + self._pieces[token]
        )[self._barrier_tokens :]
        return encoded == ([token] if prev_token == self._none else [prev_token, token])

    def _count_alone(self, code_points: list[int], byte_widths: list[int]) -> list[int]:
        """Return the token count of every prefix of a single segment, starting with the empty prefix."""
        last_tokens, counts, state = [self._none], [0], 0
        for code_point, byte_width in zip(code_points, byte_widths, strict=True):
            state = self._advance.single(state, code_point)
            token = self._longest.item(state)
            while not self._fits.single(last_tokens[-self._lengths.item(token)], token):
                token = self._shorter.item(token)
            counts.append(
                counts[-self._lengths.item(token)]
                + (byte_width if token == self._none else 1)
            )
            last_tokens.append(token)
        return counts

    def _steps(self, segments: pa.Array) -> pa.Array:
        """Return the token count delta for each character of each segment, as a signed byte."""
        code_points = np.frombuffer(
            batches.get_utf8_buffers(segments)[0]
            .tobytes()
            .decode()
            .encode("utf-32-le"),
            np.int32,
        )
        byte_widths = (
            np.int8(1)
            + (code_points > 0x7F)
            + (code_points > 0x7FF)
            + (code_points > 0xFFFF)
        )
        lengths = pc.utf8_length(segments).to_numpy()
        offsets = batches.counts_to_offsets(lengths)
        # Each segment has one DP table entry for its empty prefix, followed by one per character.
        dp_offsets = offsets[:-1] + np.arange(len(lengths))
        last_tokens = np.full(len(code_points) + len(lengths), self._none, np.int32)
        counts = np.zeros_like(last_tokens)

        for i in np.flatnonzero(lengths > _LOCKSTEP_CHARS):
            char_slice = slice(offsets[i], offsets[i + 1])
            dp_indices = slice(dp_offsets[i], dp_offsets[i] + lengths[i] + 1)
            counts[dp_indices] = self._count_alone(
                code_points[char_slice].tolist(), byte_widths[char_slice].tolist()
            )

        active = np.flatnonzero(lengths <= _LOCKSTEP_CHARS)
        states = np.zeros(len(active), np.int32)
        position = 0
        while len(active):
            char_indices = offsets[active] + position
            dp_indices = dp_offsets[active] + position + 1
            states = self._advance(states, code_points[char_indices])
            tokens = self._longest[states]
            pending = np.arange(len(active))
            while len(pending):
                candidates = tokens[pending]
                pending = pending[
                    self._fits(
                        last_tokens[dp_indices[pending] - self._lengths[candidates]],
                        candidates,
                    )
                    == 0
                ]
                tokens[pending] = self._shorter[tokens[pending]]
            last_tokens[dp_indices] = tokens
            counts[dp_indices] = counts[dp_indices - self._lengths[tokens]] + np.where(
                tokens == self._none, byte_widths[char_indices], 1
            )
            position += 1
            has_more = lengths[active] > position
            active = active[has_more]
            states = states[has_more]
        return batches.to_binary_array(
            np.delete(np.diff(counts, prepend=0), dp_offsets).astype(np.int8), offsets
        )

    def prefix_counts(self, texts: pa.Array) -> pa.Array:
        """Return the token counts of each text's prefixes, indexed by prefix length in characters."""
        # The model prepends a space to every non-empty text. That space's entry is reused for the empty prefix.
        data, offsets = batches.get_utf8_buffers(
            pc.binary_replace_slice(
                pc.replace_substring(texts, _SPACE_MARK, " "), 0, 0, " "
            )
        )
        can_split = self._separable[batches.byte_pairs(data)]
        deltas, offsets = batches.map_distinct_segments(
            data, offsets, can_split, self._steps
        )
        counts = deltas.view(np.int8).astype(np.int32)
        counts[offsets[1:-1]] -= batches.totals(counts, offsets, np.int32)[:-1]
        np.cumsum(counts, out=counts)
        counts[offsets[:-1]] = 0
        return batches.to_list_array(counts, offsets)

    def agrees_with_model(self, text: str) -> bool:
        expected = [len(self._model.encode(text[:end])) for end in range(len(text) + 1)]
        return self.prefix_counts(pa.array([text]))[0].as_py() == expected


@lru_cache(2)
def _get_prefix_counter(model: bytes) -> PrefixCounter:
    return PrefixCounter(model)


def count_prefix_tokens(
    docs: DataFrame, model_path: str, text_col: str = "text"
) -> DataFrame:
    """Add a ``prefix_tokens`` array, where element ``i`` is the token count of the text's first ``i`` code points.

    Also adds ``n_tokens``, the last element. Counts use the SentencePiece model in the local file ``model_path`` and
    exclude BOS and EOS tokens. It must be a BPE model with byte fallback and no text normalisation.
    Null text is treated as empty and gives ``[0]``. All rows are preserved, including duplicates, and existing columns
    with the same names are overwritten. No shuffle is required.
    """
    model = Path(model_path).read_bytes()
    if not _get_prefix_counter(model).agrees_with_model(
        f"  Unbelievably  ﬁne,\tÉ ①\n{_BARRIER} 2024 "
    ):
        raise ValueError(
            f"{model_path} is not a BPE model with byte fallback, a leading space and no normalisation"
        )
    count_udf = batches.make_chunked_text_udf(
        docs.sparkSession,
        lambda texts: _get_prefix_counter(model).prefix_counts(texts),
        "array<int>",
        4 * batches.MEGABYTE,
    )
    with_counts = wrap_rows(
        docs, prefix_tokens=count_udf(batches.utf8_text_column(text_col))
    )
    with_counts = with_counts.withColumn(
        "n_tokens", F.element_at("prefix_tokens", -1).cast("long")
    )
    return unwrap_with_results(with_counts, "prefix_tokens", "n_tokens")


def tokens_in_prefix(prefix_tokens: Column, max_chars: Column | int) -> Column:
    """Return the token count of a text truncated to at most ``max_chars`` code points."""
    return prefix_tokens[
        F.greatest(F.lit(0), F.least(F.lit(max_chars), F.size(prefix_tokens) - 1))
    ]


def max_prefix_length(prefix_tokens: Column, max_tokens: Column | int) -> Column:
    """Return the length of the longest prefix with at most ``max_tokens`` tokens, for use with ``substring``.

    Token counts are not monotonic in prefix length, so the search runs backwards from the end.
    """
    within_limit = F.reverse(
        F.transform(
            prefix_tokens,
            lambda count: count <= F.greatest(F.lit(max_tokens), F.lit(0)),
        )
    )
    full_text_fits = F.element_at(prefix_tokens, -1) <= max_tokens
    return F.size(prefix_tokens) - F.when(full_text_fits, 1).otherwise(
        F.array_position(within_limit, True)
    )
