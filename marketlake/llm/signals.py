"""Exact per-text counts used as input signals for the quality rules."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketlake.llm.batches import (
    Words,
    to_struct_array,
    hash_rows,
    factorize_rows,
    parent_indices,
    hash_integers,
    totals,
    get_utf8_buffers,
)

SIGNALS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_lines": "lines with a word",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in any run of five that the text has more than once",
    "n_echo_words": "words that equal the word before them",
    "n_distinct_words": "different words",
    "n_lettered_words": "words with a letter",
    "n_plain_words": "words of letters, with no more than ordinary punctuation around them",
    "n_small_words": "plain words of up to three characters in lower case, as articles and prepositions are",
    "n_shouted_words": "words of several characters in upper case",
    "n_noisy_words": "words with a run of exclamation marks, question marks or symbols",
    "n_sentences": "words that end a sentence",
}

_REPEAT_WIDTH = 5
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_PLAIN_WORD_PATTERN = (
    r"""^["'(\[«„“‘¿¡]{0,2}\pL[\pL\pM'’-]*["')\]»”’]?[.,;:!?…।。]?["')\]»”’]?$"""
)
_NOISE_PATTERN = r"[!?#*$%&|<>]{2}"
_SENTENCE_END_PATTERN = r"""[.!?…।。]["')\]»”’]?$"""


def _count_distinct(
    values: np.ndarray, texts: np.ndarray, num_texts: int
) -> np.ndarray:
    """Count the distinct ``values`` per text, where ``texts`` holds the text index of each value."""
    pairs = np.sort(texts.astype(np.int64) << 32 | values)
    return np.bincount(
        pairs[np.diff(pairs, prepend=-1) != 0] >> 32, minlength=num_texts
    )


def _line_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    is_non_blank = pc.match_substring_regex(lines, r"[^\x20\x09-\x0D]")
    text_indices = pc.list_parent_indices(lines_by_text).filter(is_non_blank).to_numpy()
    line_ids = lines.filter(is_non_blank).dictionary_encode().indices.to_numpy()
    n_lines = np.bincount(text_indices, minlength=len(texts))
    return n_lines, n_lines - _count_distinct(line_ids, text_indices, len(texts))


def _find_repeated_words(words: Words, word_ids: np.ndarray) -> np.ndarray:
    """Count the words in repeated n-grams per text. Candidates are found by hash, then verified word by word."""
    text_indices = parent_indices(words.offsets)
    num_ngrams = max(len(word_ids) - _REPEAT_WIDTH + 1, 0)
    word_hashes = hash_integers(text_indices << 32 | word_ids)
    ngram_hashes = hash_rows(
        [word_hashes[i : i + num_ngrams] for i in range(_REPEAT_WIDTH)]
    )
    sorted_hashes = np.sort(ngram_hashes)
    duplicate_hashes = pa.array(
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    )
    starts = np.flatnonzero(
        pc.is_in(ngram_hashes, duplicate_hashes).to_numpy(zero_copy_only=False)
    )
    starts = starts[text_indices[starts] == text_indices[starts + _REPEAT_WIDTH - 1]]

    ngram_ids = factorize_rows(
        [text_indices[starts], *(word_ids[starts + i] for i in range(_REPEAT_WIDTH))]
    )
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[
        starts[np.bincount(ngram_ids)[ngram_ids] > 1, None] + np.arange(_REPEAT_WIDTH)
    ] = True
    return totals(is_repeated, words.offsets)


def measure(texts: pa.Array) -> pa.Array:
    """Compute the :data:`SIGNALS` over the full content of each text."""
    words = Words.of(texts)
    word_ids, vocabulary = words.numbered()
    vocab_indices = word_ids.astype(np.intp)
    text_indices = parent_indices(words.offsets)

    def sum_per_text(vocab_values: pa.Array | np.ndarray) -> np.ndarray:
        return totals(np.asarray(vocab_values)[vocab_indices], words.offsets)

    data, byte_offsets = get_utf8_buffers(vocabulary)
    lengths = pc.utf8_length(vocabulary)
    is_plain = pc.match_substring_regex(vocabulary, _PLAIN_WORD_PATTERN)
    n_lines, n_dup_lines = _line_counts(texts)
    return to_struct_array(
        n_words=np.diff(words.offsets),
        word_chars=sum_per_text(lengths),
        n_symbols=sum_per_text(totals(_IS_SYMBOL[data], byte_offsets)),
        n_lines=n_lines,
        n_dup_lines=n_dup_lines,
        n_repeat_words=_find_repeated_words(words, word_ids),
        n_echo_words=totals(
            np.diff(text_indices << 32 | word_ids, prepend=-1) == 0, words.offsets
        ),
        n_distinct_words=_count_distinct(word_ids, text_indices, len(texts)),
        n_lettered_words=sum_per_text(pc.match_substring_regex(vocabulary, r"\pL")),
        n_plain_words=sum_per_text(is_plain),
        n_small_words=sum_per_text(
            pc.and_(
                pc.and_(is_plain, pc.less_equal(lengths, 3)),
                pc.utf8_is_lower(vocabulary),
            )
        ),
        n_shouted_words=sum_per_text(
            pc.and_(pc.utf8_is_upper(vocabulary), pc.greater(lengths, 1))
        ),
        n_noisy_words=sum_per_text(
            pc.match_substring_regex(vocabulary, _NOISE_PATTERN)
        ),
        n_sentences=sum_per_text(
            pc.match_substring_regex(vocabulary, _SENTENCE_END_PATTERN)
        ),
    )
