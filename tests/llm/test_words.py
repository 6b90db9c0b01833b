"""Tests comparing batch word hashing and tokenization with regex splitting and the tokenizer library."""

import json
import re
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sunledger.llm.tokenizing import Encoder, resolve_vocabulary_path
from sunledger.llm.words import (
    WHITESPACE_RULE,
    ALPHANUMERIC_RULE,
    hash_shingles,
    hash_words,
)
from tests.llm.support import load_reference_tokenizer

_TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    " ",
    "　",
    "a",
    "Be",
    "longerthaneight",
    "é",
]
_EXTRA_TEXT_FRAGMENTS = [
    "'s",
    "'",
    "ll",
    "12",
    ".",
    "!!",
    "́",
    "Σ",
    "İ",
    "中",
    "😀",
    "\0",
    "\x7f",
    "<|endoftext|>",
    "«",
    "≠",
]


def text_batches(fragments):
    return st.lists(
        st.lists(st.sampled_from(fragments), max_size=14).map("".join), max_size=6
    )


@cache
def tokenizers(name):
    return load_reference_tokenizer(name), Encoder(
        load_reference_tokenizer(name).to_str()
    )


def rows(values, offsets):
    return [part.tolist() for part in np.split(values, offsets[1:])[:-1]]


@pytest.mark.parametrize(
    ("rule", "pattern"), [(WHITESPACE_RULE, r"\S+"), (ALPHANUMERIC_RULE, r"\w+")]
)
@given(texts=text_batches([*_TEXT_FRAGMENTS, ".", "«", "7", "É"]))
@settings(deadline=None)
def test_word_hashes_are_consistent_and_collision_free(rule, pattern, texts):
    hashes = rows(*hash_words(pa.array(["skipped", *texts], pa.string())[1:], rule))
    words = [re.findall(pattern, text.lower()) for text in texts]
    assert list(map(len, hashes)) == list(map(len, words))
    pairs = {
        pair
        for row in zip(words, hashes, strict=True)
        for pair in zip(*row, strict=True)
    }
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_every_text_has_at_least_one_shingle():
    shingles = rows(
        *hash_shingles(pa.array([None, " ", "a b", "b a", "a b c d e a b c d e"]), 5)
    )
    assert [len(set(row)) for row in shingles] == [1, 1, 1, 1, 5]
    assert shingles[0] == shingles[1] != shingles[2] != shingles[3]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@given(
    texts=text_batches(_TEXT_FRAGMENTS + _EXTRA_TEXT_FRAGMENTS)
    | st.lists(st.text(), max_size=3)
)
@settings(deadline=None, max_examples=600)
def test_text_splitting_preserves_token_ids(name, texts):
    reference, encoder = tokenizers(name)
    expected = [
        [*reference.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]
    assert rows(*encoder.encode(pa.array(texts, pa.string()), 7)) == expected


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_on_european_alphabets(name):
    reference, encoder = tokenizers(name)
    text = "".join(
        f" {letter} a{letter}\n{letter}a" for letter in map(chr, range(0x500))
    )
    assert encoder.encode(pa.array([text]), 7)[0].tolist() == [
        *reference.encode(text, add_special_tokens=False).ids,
        7,
    ]


def test_unrecognized_tokenizer_falls_back_to_unsplit_text():
    reference = load_reference_tokenizer("byte_bpe_50k.json")
    reference.pre_tokenizer.add_prefix_space = True
    assert json.loads(reference.to_str())["pre_tokenizer"]["add_prefix_space"]
    ids, _ = Encoder(reference.to_str()).encode(pa.array(["One.\nTwo, three"]), 7)
    assert ids.tolist() == [*reference.encode("One.\nTwo, three").ids, 7]


def test_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr("sunledger.llm.tokenizing._MEMORY_BYTES", 200)
    reference, encoder = tokenizers("byte_bpe_50k.json")
    for text in (" ".join(f"w{i}" for i in range(count)) for count in (50, 60)):
        assert encoder.encode(pa.array([text]), 7)[0].tolist() == [
            *reference.encode(text).ids,
            7,
        ]


def test_vocabulary_directory_is_required(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR", raising=False)
    assert resolve_vocabulary_path("v.json", "/models") == "/models/v.json"
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        resolve_vocabulary_path("v.json")
