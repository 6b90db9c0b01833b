"""Convert batches of texts to sequences of 64-bit hashes of their lowercased words and word n-grams."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sunledger.llm.arrays import (
    flat_bytes,
    lengths_to_offsets,
    expand_ranges,
    mix64,
    span_hashes,
    window_hashes,
)

# Sized so that the arrays for one batch fit in the CPU cache.
BATCH_BYTES = 1 << 18


class HashedTexts(NamedTuple):
    """Concatenated hashes for a batch of texts, with the offset of each text."""

    hashes: np.ndarray
    offsets: np.ndarray


class WordRule(NamedTuple):
    """A word-splitting rule: a lookup table of word bytes and a regex for non-ASCII separators."""

    word_bytes: bytes
    other_separators: str


WHITESPACE_RULE = WordRule(
    bytes(code > 127 or not chr(code).isspace() for code in range(256)),
    r"[^\P{Z} ]|\x{85}",
)
ALPHANUMERIC_RULE = WordRule(
    bytes(code > 127 or chr(code).isalnum() for code in range(256)),
    r"[^\x00-\x7F\p{L}\p{M}\p{N}]",
)


def hash_words(texts: pa.Array, rule: WordRule) -> HashedTexts:
    """Lowercase each text, split it into words using `rule`, and hash each word."""
    data, offsets = flat_bytes(
        pc.replace_substring_regex(pc.utf8_lower(texts), rule.other_separators, " ")
    )
    # Insert spaces between texts and at both ends so that no word crosses a text boundary.
    padded = np.insert(data, offsets, ord(" "))
    is_word_byte = np.frombuffer(padded.tobytes().translate(rule.word_bytes), bool)
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts = boundaries[::2]
    hashes = span_hashes(padded, starts, boundaries[1::2] - starts)
    return HashedTexts(
        hashes, np.searchsorted(starts, offsets + np.arange(len(offsets)) + 1)
    )


def hash_ngrams(words: HashedTexts, size: int) -> HashedTexts:
    """Hash each text's n-grams of `size` words, in order. Texts with fewer words produce no n-grams."""
    counts = np.maximum(np.diff(words.offsets) - size + 1, 0)
    return HashedTexts(
        mix64(
            window_hashes(words.hashes, size)[expand_ranges(words.offsets[:-1], counts)]
        ),
        lengths_to_offsets(counts),
    )


def hash_shingles(texts: pa.Array, size: int) -> HashedTexts:
    """Hash n-grams of whitespace-delimited words, padding short texts so that each has at least one shingle."""
    words = hash_words(texts, WHITESPACE_RULE)
    pad_lengths = np.maximum(size - np.diff(words.offsets), 0)
    padded = np.insert(words.hashes, np.repeat(words.offsets[1:], pad_lengths), 0)
    return hash_ngrams(
        HashedTexts(padded, words.offsets + lengths_to_offsets(pad_lengths)), size
    )
