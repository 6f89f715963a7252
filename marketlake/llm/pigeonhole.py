"""Partition filter for Jaccard similarity joins (Deng, Li, Wen and Feng, 2015), applied per batch within a task.

Two similar sets differ in at most ``H`` shingles. Shingles are hash-partitioned into segments. Each segment in which
the sets differ accounts for at least one difference, or two if deleting one shingle from either set does not make the
segments equal. A set can therefore *allocate* ``H + 1`` probe units across its segments: the first unit on a segment
finds exact matches, and the second finds matches one deletion away. Any set not found is below the threshold.

The number of segments depends on the size band. A set is indexed in its own band and in every lower band that could
contain a match, so two similar sets are matched in the smaller set's band. A segment's signature is a sum of hashes,
so deleting a shingle is a subtraction.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from marketlake.llm import batches
from marketlake.llm.batches import (
    Words,
    to_list_array,
    to_struct_array,
    counts_to_offsets,
    parent_indices,
    ranges,
    hash_integers,
)


class _SegmentedSets(NamedTuple):
    """Segmented shingle sets, with one *view* for each size band a set is indexed in.

    Each view has a required number of probe units (``need``) and its segment ``signatures``. For each of its shingles,
    ``deletions`` holds the signature with that shingle removed, and ``deleted_from`` the original signature's index.
    """

    views: np.ndarray
    need: np.ndarray
    signatures: np.ndarray
    signature_offsets: np.ndarray
    deletions: np.ndarray
    deletion_offsets: np.ndarray
    deleted_from: np.ndarray


class Links(NamedTuple):
    """The verified matches (``partners``) of one ``text``, with the intersection and union size of each pair."""

    text: int
    partners: np.ndarray
    common: np.ndarray
    united: np.ndarray


@dataclass(frozen=True)
class Similarity:
    """Texts are similar if their sets of ``width``-word shingles have a Jaccard index of at least ``threshold``."""

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width must be at least 1, and threshold above 0 and at most 1"
            )

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()

    @cached_property
    def _band_tops(self) -> np.ndarray:
        """The maximum set size of each band, growing by a factor of 1.5 per band."""
        return np.array([4 * 3**band // 2**band for band in range(60)])

    def _max_difference(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum number of shingles by which a set of each size can differ from a similar set."""
        numerator, denominator = self._ratio
        return sizes * (denominator - numerator) // numerator

    def _shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text as a flat array and offsets."""
        words = Words.of(pc.ascii_lower(texts))
        columns, offsets = words.windows(words.hashes(), self.width)
        hashes = batches.hash_rows(columns)
        for text_hashes in np.split(hashes, offsets[1:-1]):
            text_hashes.sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[offsets] = True
        return hashes[is_first[:-1]], counts_to_offsets(
            batches.totals(is_first[:-1], offsets)
        )

    def _segment(self, hashes: np.ndarray, offsets: np.ndarray) -> _SegmentedSets:
        (numerator, denominator), sizes = self._ratio, np.diff(offsets)
        max_band, min_band = (
            np.searchsorted(self._band_tops, size)
            for size in (sizes, -(-sizes * numerator // denominator))
        )
        view_offsets = counts_to_offsets((max_band - min_band + 1) * (sizes > 0))
        text_indices = parent_indices(view_offsets)
        bands = ranges(min_band, np.diff(view_offsets))
        max_sizes = self._band_tops[bands]
        # Extra segments let a set skip the ones it shares with unrelated texts.
        segments = self._max_difference(max_sizes) * 9 // 8 + 2

        signature_offsets = counts_to_offsets(segments)
        signatures = hash_integers(ranges(bands << 40, segments))
        shingles = hashes[ranges(offsets[text_indices], sizes[text_indices])]
        signature_indices = (
            shingles % np.repeat(segments, sizes[text_indices]).view(np.uint64)
        ).view(np.int64)
        signature_indices += np.repeat(signature_offsets[:-1], sizes[text_indices])
        np.add.at(signatures, signature_indices, shingles)
        required_units = (
            self._max_difference(np.minimum(sizes[text_indices], max_sizes)) + 1
        )
        deletions = signatures[signature_indices] - shingles
        return _SegmentedSets(
            view_offsets,
            required_units,
            signatures.view(np.int64),
            signature_offsets,
            deletions.view(np.int64),
            counts_to_offsets(sizes[text_indices]),
            signature_indices,
        )

    def profiles(self, texts: pa.Array) -> pa.Array:
        """Return the ``size``, 128-bit ``digest`` and ``views`` (lowest band first) of each text's shingle set."""
        hashes, offsets = self._shingle_sets(texts)
        sets = self._segment(hashes, offsets)
        signatures = to_list_array(sets.signatures, sets.signature_offsets)
        return to_struct_array(
            size=np.diff(offsets),
            digest=pa.array(
                map(xxh3_128_digest, np.split(hashes, offsets[1:-1])), pa.binary()
            ),
            views=to_list_array(
                to_struct_array(need=sets.need, signatures=signatures), sets.views
            ),
        )

    def deletions(self, texts: pa.Array) -> pa.Array:
        """Return, per text and view, each shingle's ``segment`` and its ``signature`` with that shingle removed."""
        sets = self._segment(*self._shingle_sets(texts))
        segments = sets.deleted_from - np.repeat(
            sets.signature_offsets[:-1], np.diff(sets.deletion_offsets)
        )
        neighbours = to_struct_array(
            segment=segments.astype(np.int32), signature=sets.deletions
        )
        return to_list_array(
            to_list_array(neighbours, sets.deletion_offsets), sets.views
        )

    def _index(
        self, texts: pa.Array, probe_keys: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Build an inverted index limited to ``probe_keys``. Returns the sorted keys and the text index of each."""
        sets = self._segment(*self._shingle_sets(texts))
        keys = np.concatenate((sets.signatures, ~sets.deletions))
        view_indices = np.concatenate(
            (
                parent_indices(sets.signature_offsets),
                parent_indices(sets.deletion_offsets),
            )
        )
        entries = np.flatnonzero(pc.is_in(keys, probe_keys))
        entries = entries[np.argsort(keys[entries])]
        return keys[entries], parent_indices(sets.views)[view_indices[entries]]

    def _shared_shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's size and a bitmap of its shared shingles. Compares exact words rather than hashes."""
        words = Words.of(pc.ascii_lower(texts))
        columns, offsets = words.windows(words.numbered()[0] + 1, self.width)
        pairs = np.sort(parent_indices(offsets) << 32 | batches.factorize_rows(columns))
        text_indices, shingles = np.divmod(
            pairs[np.diff(pairs, prepend=-1) != 0], 1 << 32
        )
        is_shared = np.bincount(shingles) > 1
        pair_mask = is_shared[shingles]
        block_indices, bit_positions = np.divmod(
            (is_shared.cumsum() - 1)[shingles[pair_mask]], 64
        )
        bitmaps = np.zeros((len(texts), is_shared.sum() // 64 + 1), np.uint64)
        np.add.at(
            bitmaps.ravel(),
            text_indices[pair_mask] * bitmaps.shape[1] + block_indices,
            np.uint64(1) << bit_positions.astype(np.uint64),
        )
        return np.bincount(text_indices, minlength=len(texts)), bitmaps

    def _candidates(self, texts: pa.Array, probes: pa.Array) -> Iterator[np.ndarray]:
        """For each text, yield a mask of the candidates in the posting lists named by its ``probes``."""
        index_keys, postings = self._index(texts, probes.flatten())
        for probe_keys in probes.to_numpy(zero_copy_only=False):
            starts = index_keys.searchsorted(probe_keys)
            candidate_mask = np.zeros(len(texts), bool)
            candidate_mask[
                postings[
                    ranges(
                        starts, index_keys.searchsorted(probe_keys, "right") - starts
                    )
                ]
            ] = True
            yield candidate_mask

    def _similar(
        self,
        sizes: np.ndarray,
        bitmaps: np.ndarray,
        text_index: int,
        candidate_mask: np.ndarray,
    ) -> Links:
        (numerator, denominator), candidates = self._ratio, np.flatnonzero(
            candidate_mask
        )
        intersection_sizes = np.bitwise_count(
            bitmaps[candidates] & bitmaps[text_index]
        ).sum(axis=1, dtype=np.int64)
        union_sizes = sizes[candidates] + sizes[text_index] - intersection_sizes
        is_similar = denominator * intersection_sizes >= numerator * union_sizes
        return Links(
            text_index,
            candidates[is_similar],
            intersection_sizes[is_similar],
            union_sizes[is_similar],
        )

    def connect(self, texts: pa.Array, probes: pa.Array) -> np.ndarray:
        """Label each text with its connected component in the graph of verified matches.

        Candidates already in the same component are skipped.
        """
        shingles = self._shared_shingles(texts)
        labels = np.arange(len(texts))
        for text_index, candidate_mask in enumerate(self._candidates(texts, probes)):
            links = self._similar(
                *shingles, text_index, candidate_mask & (labels != labels[text_index])
            )
            merge_mask = np.zeros(len(texts), bool)
            merge_mask[labels[links.partners]] = True
            labels[merge_mask[labels]] = labels[text_index]
        return labels

    def links(
        self,
        texts: pa.Array,
        probes: pa.Array,
        query_mask: np.ndarray,
        target_mask: np.ndarray,
    ) -> Iterator[Links]:
        """Yield all matches between ``query_mask`` and ``target_mask``, each pair once even if the masks overlap."""
        shingles = self._shared_shingles(texts)
        for text_index, candidate_mask in enumerate(self._candidates(texts, probes)):
            if query_mask[text_index]:
                if target_mask[text_index]:
                    candidate_mask[: text_index + 1] &= ~query_mask[: text_index + 1]
                yield self._similar(*shingles, text_index, candidate_mask & target_mask)


class SignatureMatch(NamedTuple):
    """A signature that one view shares with others, with statistics for its two posting lists.

    The list keyed by ``signature`` contains the ``wholes`` sets that match the segment exactly. The list keyed by
    ``~signature`` contains the ``cuts`` sets that match after one deletion. ``first`` is the lowest set id in either.
    """

    segment: int
    signature: int
    deleted: bool
    wholes: int
    cuts: int
    first: int


def allocate_probes(
    matches: list[SignatureMatch], need: int, segments: int
) -> list[tuple[int, int]]:
    """Greedily allocate ``need`` units, cheapest first. Returns the key and lowest set id of each list to probe.

    A unit's cost is the number of other sets in its posting lists. A segment with no matches has two zero-cost units.
    """
    units = defaultdict(lambda: ([], []))
    for match in matches:
        exact_probes, deletion_probes = units[match.segment]
        if match.deleted:
            deletion_probes.append((match.wholes, match.signature, match.first))
        else:
            exact_probes.append((match.wholes - 1, match.signature, match.first))
            deletion_probes.append((match.cuts, ~match.signature, match.first))

    def make_heap_entry(segment: int, unit: int) -> tuple[int, int, int]:
        return sum(cost for cost, _, _ in units[segment][unit]), segment, unit

    heap = [make_heap_entry(segment, 0) for segment in units]
    probes = []
    heapify(heap)
    for _ in range(need - 2 * (segments - len(units))):
        _, segment, unit = heappop(heap)
        probes += [
            (key, min_set_id) for cost, key, min_set_id in units[segment][unit] if cost
        ]
        if unit == 0:
            heappush(heap, make_heap_entry(segment, 1))
    return probes
