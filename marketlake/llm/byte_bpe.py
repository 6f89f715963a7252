"""Batch tokenization with a byte-level BPE ``tokenizer.json``, encoding each distinct word only once."""

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from marketlake.llm import batches

# The pre-tokenization pattern that byte-level BPE applies before merging.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Short segments of Latin, Greek and Cyrillic characters, whose categories are the same in every Unicode version.
_ORDINARY_WORD_PATTERN = (
    r"^ [\t\n\r -~\x{A1}-\x{24F}α-ωА-я‐-‧]*[!-~\x{A1}-\x{24F}α-ωА-я‐-‧]$"
)
_MAX_ORDINARY_WORD_BYTES = 256


def _build_char_to_byte_map() -> dict[int, int]:
    """Map vocabulary code points from U+0100 up back to the bytes they represent. Printable bytes need no mapping."""
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return {0x100 + i: byte for i, byte in enumerate(remapped_bytes)}


def _may_end_in_space() -> np.ndarray:
    """Build a lookup table of whether a text may end in whitespace, indexed by its last two bytes."""
    table = np.arange(1 << 16) & 0xFF <= 0x20
    table[
        [
            int.from_bytes(char.encode()[-2:])
            for char in map(chr, range(0x80, 0x3001))
            if char.isspace()
        ]
    ] = True
    return table


def _is_plain_byte_bpe(config: dict) -> bool:
    """Return whether the encoding depends only on the split pattern and on merges ranked by token id."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if model["type"] != "BPE" or pre_tokenizer.get("type") != "ByteLevel":
        return False
    merges = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    ids = [model["vocab"]["".join(merge)] for merge in merges]
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer["add_prefix_space"] or not pre_tokenizer.get("use_regex", True),
        *(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ),
        *(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in config["added_tokens"]
        ),
    ]
    return ids == sorted(set(ids)) and not any(unsupported_options)


class Encoder:
    """Produces the same token ids as ``tokenizers``, without adding special tokens, truncating or padding.

    In plain byte-level BPE no token spans the end of a word and the following space, so texts are split there.
    Ordinary segments are then encoded by ``tiktoken`` with the same merges, which is several times faster. All other
    segments, and whole texts for any other type of tokenizer, fall back to ``tokenizers``.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        config = json.loads(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_stretches = _is_plain_byte_bpe(config)
        if self._by_stretches:
            self._added = [token["content"] for token in config["added_tokens"]]
            char_to_byte = _build_char_to_byte_map()
            ranks = {
                token.translate(char_to_byte).encode("latin-1"): rank
                for token, rank in config["model"]["vocab"].items()
                if token not in self._added
            }
            self._merger = tiktoken.Encoding(
                "merges",
                pat_str=_SPLIT_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
            self._token_bytes[list(ranks.values())] = list(map(len, ranks))
            self._may_end_in_space = _may_end_in_space()

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array(
            [np.array(encoding.ids, "<u4").tobytes() for encoding in encodings],
            pa.large_binary(),
        )

    def _encode_joined(self, segments: pa.Array) -> pa.Array:
        """Encode all segments in one call. Each starts with a space and ends without one, so no token spans two."""
        data, bounds = batches.get_utf8_buffers(segments)
        ids = self._merger.encode_to_numpy(
            data.tobytes().decode(), disallowed_special=()
        )
        return batches.to_binary_array(
            ids,
            np.searchsorted(batches.counts_to_offsets(self._token_bytes[ids]), bounds),
        )

    def _encode_stretches(self, segments: pa.Array) -> pa.Array:
        is_ordinary = np.asarray(
            pc.match_substring_regex(segments, _ORDINARY_WORD_PATTERN)
        )
        is_ordinary &= pc.binary_length(segments).to_numpy() <= _MAX_ORDINARY_WORD_BYTES
        for token in self._added:
            is_ordinary &= ~np.asarray(pc.match_substring(segments, token))
        encoded_arrays = [
            self._encode_joined(segments.filter(is_ordinary)),
            self._encode_each(segments.filter(~is_ordinary)),
        ]
        indices = (
            np.where(
                is_ordinary,
                is_ordinary.cumsum(),
                is_ordinary.sum() + (~is_ordinary).cumsum(),
            )
            - 1
        )
        return pa.concat_arrays(encoded_arrays).take(indices)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of non-null ``texts`` as a ragged array."""
        if self._by_stretches:
            data, offsets = batches.get_utf8_buffers(texts)
            split_mask = data[1:] == 0x20
            split_mask[:1] = False
            split_mask[1:] &= ~self._may_end_in_space[batches.byte_pairs(data[:-1])]
            id_bytes, byte_offsets = batches.map_distinct_segments(
                data, offsets, split_mask, self._encode_stretches
            )
        else:
            id_bytes, byte_offsets = batches.get_utf8_buffers(self._encode_each(texts))
        return id_bytes.view("<u4"), byte_offsets // 4


@lru_cache(2)
def encoder_for(definition: str) -> Encoder:
    """Return the encoder for the contents of a ``tokenizer.json``, cached per process."""
    return Encoder(definition)
