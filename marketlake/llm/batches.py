"""Vectorized operations on batches of texts stored as flat NumPy arrays, for use inside Spark tasks.

A ragged array is a pair of ``values`` and ``offsets``: item ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.columns import named
from marketlake.session import ship_package

MEGABYTE = 1 << 20


def utf8_text_column(name: str) -> Column:
    """Return column ``name`` as tasks expect it: valid UTF-8, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8(named(name).cast("string")), F.lit(""))


def make_chunked_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = MEGABYTE,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls ``func`` on about ``chunk_bytes`` of whole, non-null texts at a time."""

    def compute_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(func, iter_chunks(texts, chunk_bytes))

    ship_package(spark)
    # Catalyst would inline a deterministic UDF into every filter on its result, evaluating it twice.
    return F.arrow_udf(compute_chunks, return_type).asNondeterministic()


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of non-null string or binary ``texts`` as a ragged array, without copying the data."""
    has_large_offsets = pa.types.is_large_string(
        texts.type
    ) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(
        offsets,
        np.int64 if has_large_offsets else np.int32,
        texts.offset + len(texts) + 1,
    )[texts.offset :]
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], (
        offsets - offsets[0]
    ).astype(np.int64)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap a ragged array as an Arrow binary array, without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def chunk_bounds(texts: pa.Array, max_bytes: int) -> Iterator[tuple[int, int]]:
    """Yield index ranges of ``texts`` covering at most ``max_bytes`` each. An oversized text gets its own range."""
    offsets, start = get_utf8_buffers(texts)[1], 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield start, end
        start = end


def iter_chunks(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    return (texts[start:end] for start, end in chunk_bounds(texts, max_bytes))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the item that contains each value of a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(starts[i], starts[i] + counts[i])`` for every ``i``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def totals(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum the values in each item of a ragged array."""
    sums = np.zeros(len(offsets) - 1, dtype)
    is_nonempty = offsets[1:] > offsets[:-1]
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    return sums


def hash_integers(values: np.ndarray) -> np.ndarray:
    """Return well-distributed, collision-free 64-bit hashes of integers, using the SplitMix64 constants."""
    hashes = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(multiplier)
    return hashes ^ (hashes >> np.uint64(31))


class Words(NamedTuple):
    """The words in a batch of texts: ``bounds`` splits ``data`` into words, and ``offsets`` groups them by text."""

    data: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split ``texts`` into words on ASCII whitespace."""
        data, offsets = get_utf8_buffers(texts)
        is_word_byte = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
        can_start_word = np.concatenate(([True], ~is_word_byte))
        can_start_word[offsets] = True
        is_word_start = is_word_byte & can_start_word[:-1]
        word_bytes = data[is_word_byte]
        return cls(
            word_bytes,
            np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)),
            counts_to_offsets(totals(is_word_start, offsets)),
        )

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning an id for each word and the distinct words in id order."""
        encoded = to_binary_array(self.data, self.bounds).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary.view(pa.large_string())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches. Words are read in 8-byte blocks."""
        lengths = np.diff(self.bounds)
        block_counts = (lengths + 7) // 8
        block_offsets = 8 * ranges(np.zeros_like(block_counts), block_counts)
        remaining_bytes = np.repeat(lengths, block_counts) - block_offsets
        padded = np.concatenate((self.data, np.zeros(8, np.uint8)))
        blocks = np.ndarray(len(self.data), "<u8", padded, strides=(1,))[
            np.repeat(self.bounds[:-1], block_counts) + block_offsets
        ]
        blocks <<= (8 * np.maximum(8 - remaining_bytes, 0)).astype(np.uint64)
        return totals(
            hash_integers(blocks ^ hash_integers(remaining_bytes)),
            counts_to_offsets(block_counts),
            np.uint64,
        )

    def windows(
        self, values: np.ndarray, n: int
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the word n-grams as ``n`` columns of per-word ``values``, and the offsets of each text's n-grams.

        A text with at least one but fewer than ``n`` words produces a single zero-padded n-gram.
        """
        lengths = np.diff(self.offsets)
        text_starts = self.offsets[:-1] + n * np.arange(len(lengths))
        padded = np.zeros(len(values) + n * len(lengths), values.dtype)
        padded[ranges(text_starts, lengths)] = values
        ngram_counts = np.maximum(lengths - n + 1, lengths > 0)
        ngram_starts = ranges(text_starts, ngram_counts)
        return [padded[i:][ngram_starts] for i in range(n)], counts_to_offsets(
            ngram_counts
        )


def hash_rows(columns: list[np.ndarray]) -> np.ndarray:
    """Combine ``columns`` of hashes into one 64-bit hash per row."""
    combined = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        combined *= np.uint64(0x9E3779B97F4A7C15)
        combined += column
    return hash_integers(combined)


def factorize_rows(columns: list[np.ndarray]) -> np.ndarray:
    """Return a zero-based code for each row of integer ``columns``. Rows share a code if and only if they are equal."""
    rows = np.stack(columns, axis=1, dtype=np.int32)
    return (
        to_binary_array(rows.ravel(), np.arange(len(rows) + 1) * len(columns))
        .dictionary_encode()
        .indices.to_numpy()
    )


def map_distinct_segments(
    data: np.ndarray,
    offsets: np.ndarray,
    split_mask: np.ndarray,
    func: Callable[[pa.Array], pa.Array],
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into segments, map each distinct one to bytes with ``func``, and concatenate the results per text.

    ``split_mask[i]`` marks a split after byte ``i``. Most segments are words that occur many times in a batch.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = split_mask
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    segments = to_binary_array(data, bounds).dictionary_encode()
    results, result_offsets = get_utf8_buffers(
        func(segments.dictionary.view(pa.large_string())).take(segments.indices)
    )
    return results, result_offsets[np.searchsorted(bounds, offsets)]


def byte_pairs(data: np.ndarray) -> np.ndarray:
    """Pack each overlapping pair of adjacent bytes into a 16-bit integer."""
    return (data[:-1].astype(np.uint16) << 8) | data[1:]
