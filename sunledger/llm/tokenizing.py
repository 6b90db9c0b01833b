"""Batch tokenization using a vocabulary file from the `tokenizers` library.

The library encodes about 1 MB/s, and most words in a corpus repeat. Texts are therefore split at boundaries where
the tokenizer would split anyway, and each distinct fragment is encoded once and cached. Fragments that are plain
words skip pre-tokenization and go directly to the library's BPE model. The output is identical to encoding the
full texts. If pre-splitting is not known to be safe for a tokenizer, texts are passed to it whole. Special token
strings that appear in the input are encoded as ordinary text.
"""

import json
import os
import re
from array import array
from codecs import charmap_decode
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from sunledger.llm.arrays import to_binary_array, flat_bytes, span_hashes
from sunledger.llm.tasks import open_file

BATCH_BYTES = 1 << 22

_MEMORY_BYTES = 48 << 20

# Only letters that are unaffected by normalization and have an unambiguous lowercase form.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿА-я]+")
# Byte-level vocabularies map printable Latin-1 bytes to themselves and all other bytes to code points from U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
)

# Serialized normalizer and pre-tokenizer configs (byte-level and word-level BPE) for which pre-splitting is safe.
_BYTE_LEVEL = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": True,
}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    _BYTE_LEVEL | {"use_regex": False},
]
_SPLITTABLE_CONFIGS = (
    (None, _BYTE_LEVEL),
    (
        {"type": "Sequence", "normalizers": _WORD_NORMALIZERS},
        {"type": "Sequence", "pretokenizers": _WORD_SPLITTERS},
    ),
)


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return f"{folder}/{name}"


class Encoder:
    """A tokenizer with a size-bounded cache of encoded fragments."""

    def __init__(self, config_json: str):
        self._tokenizer = Tokenizer.from_str(config_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(config_json)
        self._cuts_texts = (
            config["normalizer"],
            config["pre_tokenizer"],
        ) in _SPLITTABLE_CONFIGS and all(
            token["special"] for token in config["added_tokens"]
        )
        self._model = self._tokenizer.model
        self._lowers_words = config["normalizer"] is not None
        # The cache stores fragments and token ids in insertion order, with a sorted hash-to-row index.
        self._fragments = self._ids = pa.array([b""])
        self._hashes = np.array([np.iinfo(np.uint64).max], np.uint64)
        self._rows = np.zeros(1, np.int32)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and the offset of each text."""
        data, offsets = flat_bytes(texts)
        split_points = (
            _find_safe_split_points(data, offsets)
            if self._cuts_texts
            else np.unique(offsets)
        )
        fragments = to_binary_array(data, split_points).dictionary_encode()
        ids, starts = flat_bytes(
            self._recall(fragments.dictionary).take(fragments.indices)
        )
        token_offsets = starts[np.searchsorted(split_points, offsets)] // 4
        return np.insert(
            ids.view(np.uint32), token_offsets[1:], end_id
        ), token_offsets + np.arange(len(token_offsets))

    def _recall(self, fragments: pa.Array) -> pa.Array:
        """Look up ids for distinct fragments, encoding cache misses. An equality check guards against collisions."""
        while self._fragments.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            # Evict the newest half of the cache, since fragments first seen later tend to be rarer.
            count = (len(self._fragments) + 1) // 2
            self._fragments, self._ids, keep_mask = (
                self._fragments[:count],
                self._ids[:count],
                self._rows < count,
            )
            self._hashes, self._rows = self._hashes[keep_mask], self._rows[keep_mask]

        data, offsets = flat_bytes(fragments)
        hashes = span_hashes(data, offsets[:-1], np.diff(offsets))
        order = np.argsort(hashes)
        rows = np.empty(len(hashes), np.int32)
        positions = np.searchsorted(self._hashes, hashes[order])
        rows[order] = self._rows[positions]
        is_miss = pc.not_equal(self._fragments.take(rows), fragments).to_numpy(
            zero_copy_only=False
        )[order]
        misses = order[is_miss]
        positions = positions[is_miss]

        rows[misses] = len(self._fragments) + np.arange(len(misses))
        texts = fragments.take(misses).cast(pa.string()).to_numpy(zero_copy_only=False)
        self._ids = pa.concat_arrays(
            [self._ids, pa.array(list(map(self._encode_fragment, texts)), pa.binary())]
        )
        self._fragments = pa.concat_arrays([self._fragments, fragments.take(misses)])
        self._hashes = np.insert(self._hashes, positions, hashes[misses])
        self._rows = np.insert(self._rows, positions, rows[misses])
        pa.default_memory_pool().release_unused()
        return self._ids.take(rows)

    def _encode_fragment(self, text: str) -> bytes:
        if not (self._cuts_texts and _PLAIN_WORD.fullmatch(text)):
            return array(
                "I", self._tokenizer.encode(text, add_special_tokens=False).ids
            ).tobytes()
        word = text.lstrip().lower() if self._lowers_words else text
        byte_level_word, _ = charmap_decode(word.encode(), "strict", _BYTE_TO_UNICODE)
        return array(
            "I", [token.id for token in self._model.tokenize(byte_level_word)]
        ).tobytes()


@lru_cache(maxsize=1)
def load_encoder(vocabulary: str) -> Encoder:
    """Load the encoder for a vocabulary file. Each Python worker reuses it and its cache across tasks."""
    with open_file(vocabulary) as file:
        return Encoder(file.read().decode())


def _find_safe_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return text boundaries, plus positions that no token can span and where both sides tokenize independently."""
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    # The excluded values are the UTF-8 lead bytes of all non-ASCII whitespace.
    starts_visible = (data > 0x20) & (data != 0xC2) & (data - np.uint8(0xE1) > 2)
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    split_mask[:-2] |= (data[:-1] == ord(" ")) & starts_visible[1:]
    split_mask[2:-1] |= (
        (data[:-2] - np.uint8(0x21) < 0x5E)
        & (data[1:-1] == ord("\n"))
        & starts_visible[2:]
    )
    split_mask[offsets] = True
    return np.flatnonzero(split_mask)
