"""Cost-balanced packing of documents into training sequences.

With intra-document attention, a piece of ``n`` tokens costs ``n + attention_weight * n ** 2``. Sequences of equal
length can therefore differ widely in compute time, and the slowest one determines the duration of a training step. The
packer assigns pieces, longest first, to the lowest-cost sequence with enough remaining capacity.

A single shuffle hashes the documents into random groups, which also mixes them. Each group is tokenized and packed
independently, so memory use does not grow with the corpus and the result does not depend on the input partitioning.
"""

from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import groupby
from math import ceil
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import named
from marketlake.llm import batches
from marketlake.llm.byte_bpe import encoder_for
from marketlake.llm.rows import with_duplicate_index
from marketlake.session import ship_package

_ID_BYTES = 4
# Groups with more text than this are packed in multiple chunks.
_PORTION_BYTES = 16 * batches.MEGABYTE


class Piece(NamedTuple):
    document: int
    start: int
    length: int
    sequence: int
    offset: int


class Packer(NamedTuple):
    """Sequence packer configured by sequence length, attention cost and maximum padding fraction.

    The default weight suits a transformer with hidden size ``d = 1024``: attention costs ``4 * n ** 2 * d`` and
    everything else costs ``24 * n * d ** 2``.
    """

    capacity: int = 1024
    attention_weight: float = 1 / (6 * 1024)
    max_padding: float = 0.005

    def cost(self, length: int | np.ndarray) -> float | np.ndarray:
        return length + self.attention_weight * length * length

    def place(self, lengths: list[int]) -> list[Piece]:
        """Split documents of the given ``lengths`` into pieces and assign them to sequences numbered from 0.

        Each document first fills as many complete sequences as possible. The remainders are packed into the minimum
        number of sequences that could hold them. A remainder that does not fit starts a new sequence if the padding
        limit allows; otherwise it is split to fill the largest gap.
        """
        pieces, remainders = [], []
        for document, length in enumerate(lengths):
            aligned_length = length - length % self.capacity
            for start in range(0, aligned_length, self.capacity):
                pieces.append(Piece(document, start, self.capacity, len(pieces), 0))
            if length > aligned_length:
                remainders.append((aligned_length - length, document, aligned_length))
        heapify(remainders)

        num_sequences = ceil(sum(lengths) / self.capacity)
        max_sequences = int(sum(lengths) / (1 - self.max_padding) / self.capacity)
        # Two min-heaps: sequences that fit the current piece, keyed by cost, and the rest, keyed by tokens used.
        available = [
            (0.0, sequence, 0) for sequence in range(len(pieces), num_sequences)
        ]
        deferred = []
        while remainders:
            neg_length, document, start = heappop(remainders)
            length = -neg_length
            while deferred and deferred[0][0] + length <= self.capacity:
                used, sequence, cost = heappop(deferred)
                heappush(available, (cost, sequence, used))
            if available:
                cost, sequence, used = heappop(available)
            elif num_sequences < max_sequences:
                cost, sequence, used, num_sequences = (
                    0.0,
                    num_sequences,
                    0,
                    num_sequences + 1,
                )
            else:
                used, sequence, cost = heappop(deferred)
                length = self.capacity - used
                heappush(remainders, (neg_length + length, document, start + length))
            pieces.append(Piece(document, start, length, sequence, used))
            heappush(deferred, (used + length, sequence, cost + self.cost(length)))
        return pieces


def _iter_group_chunks(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Split rows sorted by ``group`` into single-group tables of bounded size, regardless of batch boundaries."""

    def iter_keyed_slices() -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
        current_group, group_bytes = None, 0
        for batch in stream:
            keys, start = [], 0
            for group, size in zip(
                batch["group"].to_pylist(),
                np.diff(batches.get_utf8_buffers(batch["text"])[1]),
                strict=True,
            ):
                current_group, group_bytes = (
                    group,
                    (group_bytes if group == current_group else 0) + size + 64,
                )
                keys.append((current_group, group_bytes // _PORTION_BYTES))
            for key, run in groupby(keys):
                batch_slice = batch.slice(start, len(list(run)))
                start += len(batch_slice)
                yield key, batch_slice

    for _, chunk_slices in groupby(iter_keyed_slices(), lambda item: item[0]):
        yield pa.Table.from_batches(batch_slice for _, batch_slice in chunk_slices)


def _pack_chunks(
    stream: Iterator[pa.RecordBatch], tokenizer: str, separator: int, packer: Packer
) -> Iterator[pa.RecordBatch]:
    next_sequence = next_document = 0
    for docs in _iter_group_chunks(stream):
        base_id = docs["group"][0].as_py() << 32
        next_sequence = max(next_sequence, base_id)
        next_document = max(next_document, base_id)
        ids, offsets = encoder_for(tokenizer).encode(docs["text"].combine_chunks())
        ids = np.insert(ids, offsets[1:], separator)
        sizes = np.diff(offsets) + 1

        document, start, length, sequence, offset = np.array(
            sorted(packer.place(sizes.tolist()))
        ).T.copy()
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].combine_chunks().take(document),
                "doc_number": next_document + document,
                "doc_tokens": sizes[document],
                "start": start,
                "length": length,
                "ids": batches.to_binary_array(
                    ids, batches.counts_to_offsets(length)
                ).cast(pa.binary()),
                "sequence_id": next_sequence + sequence,
                "offset": offset,
                "sequence_cost": np.bincount(sequence, packer.cost(length))[sequence],
            }
        )
        next_sequence = next_sequence + sequence.max() + 1
        next_document = next_document + len(docs)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    separator: int,
    packer: Packer = Packer(),
    group_docs: int = 4096,
    key: str = "doc_id",
    text: str = "text",
    seed: int = 0,
) -> DataFrame:
    """Tokenize and pack ``docs`` into sequences, returning one row per document piece.

    Each document is encoded with the tokenizer in the local file ``tokenizer_path``, and ``separator`` is appended.

    A piece covers ``length`` tokens from position ``start`` of ``doc_id``, which has ``doc_tokens`` in total. ``ids``
    holds them as little-endian 32-bit integers. The piece is placed at ``offset`` in ``sequence_id``, whose total cost
    is ``sequence_cost``. Sequence ids are unique but not consecutive. Each group has about ``group_docs`` documents;
    larger groups need less padding.

    Null text is treated as empty and produces only the separator. Every row is a document, even with a null or
    duplicate key; ``doc_number`` identifies it uniquely. Other columns are ignored, and empty input yields no pieces.
    """
    tokenizer = Path(tokenizer_path).read_text(encoding="utf-8")
    rows = docs.select(
        named(key).alias("doc_id"), batches.utf8_text_column(text).alias("text")
    )
    total_rows, max_rows_per_key = (
        rows.groupBy("doc_id")
        .count()
        .agg(F.sum("count"), F.max("count"))
        .fillna(1)
        .first()
    )
    # Duplicates hash together until they fill a group, so they only need an index if some key exceeds that size.
    rows = (
        with_duplicate_index(rows)
        if max_rows_per_key > group_docs
        else rows.withColumn("copy", F.lit(0))
    )
    shuffle_key = F.xxhash64(
        F.lit(seed), "doc_id", "text", F.floor(F.col("copy") / group_docs)
    )
    keyed = rows.withColumn("draw", shuffle_key).withColumn(
        "group", F.pmod("draw", F.lit(ceil(total_rows / group_docs)))
    )
    partitioned = keyed.repartition("group").sortWithinPartitions("group", "draw")

    ship_package(docs.sparkSession)
    return partitioned.mapInArrow(
        lambda stream: _pack_chunks(stream, tokenizer, separator, packer),
        f"doc_id {rows.dtypes[0][1]}, doc_number long, doc_tokens long, start long, length long, ids binary,"
        " sequence_id long, offset long, sequence_cost double",
    )


def assemble_sequences(
    pieces: DataFrame, pad_token_id: int, capacity: int = 1024
) -> DataFrame:
    """Return one row per ``sequence_id`` with its token ``ids`` and the piece ``lengths`` for the attention mask.

    The ids are padded to ``capacity`` with ``pad_token_id``, unless the token count is already a power of two.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids"))
    ).alias("pieces")
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("tokens")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded_length = F.when(F.bit_count("tokens") == 1, F.col("tokens")).otherwise(
        capacity
    )
    padded = F.rpad(
        ids,
        (_ID_BYTES * padded_length).cast("int"),
        F.lit(pad_token_id.to_bytes(_ID_BYTES, "little")),
    )
    return sequences.select(
        "sequence_id", padded.alias("ids"), F.col("pieces.length").alias("lengths")
    )
