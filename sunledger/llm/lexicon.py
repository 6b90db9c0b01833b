"""Weighted term matching that tolerates obfuscated spellings."""

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import Self

import ahocorasick
import numpy as np

# Maps each Latin letter to its homoglyphs: Cyrillic, Greek and small-capital letters, digits and symbols.
# The digit 1 can stand for either i or l, so both letters normalize to i.
_HOMOGLYPHS = {
    "a": "аαɑᴀ4@",
    "b": "вьβʙ8",
    "c": "сᴄ",
    "d": "ԁᴅ",
    "e": "еєεᴇ3",
    "g": "ɡɢ9",
    "h": "нһʜ",
    "i": "lіӏιıɪłʟ1!",
    "j": "јᴊ",
    "k": "кκᴋ",
    "m": "мμᴍ",
    "n": "пηɴ",
    "o": "оοøᴏ0",
    "p": "рρᴘ",
    "r": "гʀ",
    "s": "ѕꜱ5$",
    "t": "тτᴛ7",
    "u": "υᴜ",
    "v": "ѵνᴠ",
    "w": "ԝωᴡ",
    "x": "хχ",
    "y": "уγʏ",
    "z": "ζᴢ",
}
# Treat symbols at the end of a word as punctuation and standalone digits as numbers, not as homoglyphs.
_LITERAL_PATTERN = re.compile(
    r"[@$!0-9](?:(?<=[@$!])(?<![@$!].)[@$!]*+|(?<=[0-9])(?<!\w.)[0-9]*+)(?!\w)"
)
# Added to every text's word count so that a single match does not dominate a very short text.
_PADDING_WORDS = 50


class _NormalizationTable(dict):
    """A translation table that strips accents and invisible characters and maps non-alphanumerics to spaces."""

    def __missing__(self, codepoint: int) -> str | None:
        character = chr(codepoint)
        is_ignorable = unicodedata.category(character) in ("Mn", "Me", "Cf")
        self[codepoint] = (
            None if is_ignorable else character if character.isalnum() else " "
        )
        return self[codepoint]


_NORMALIZATION_TABLE = _NormalizationTable(
    {ord(glyph): letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs}
)


def fold(text: str) -> str:
    """Normalize case, accents and homoglyphs, leaving one space before, between and after the words."""
    normalized = _LITERAL_PATTERN.sub(
        " ", unicodedata.normalize("NFKD", text).lower()
    ).translate(_NORMALIZATION_TABLE)
    return f" {' '.join(normalized.split())} "


@dataclass(frozen=True)
class Lexicon:
    """Normalized patterns with their weights, and normalized exception phrases that suppress matches inside them."""

    weights: Mapping[str, float]
    exceptions: frozenset[str] = frozenset()

    @classmethod
    def of(cls, terms: Mapping[str, float], exceptions: Iterable[str] = ()) -> Self:
        """Build a lexicon from raw words and phrases. A trailing `*` makes the last word a prefix match."""

        def to_pattern(term: str) -> str:
            if fold(term).isspace():
                raise ValueError(f"{term!r} has no letters")
            return fold(term).rstrip() if term.endswith("*") else fold(term)

        return cls(
            {to_pattern(term): weight for term, weight in terms.items()},
            frozenset(map(to_pattern, exceptions)),
        )

    def __or__(self, other: Self) -> Self:
        return type(self)(
            {**self.weights, **other.weights}, self.exceptions | other.exceptions
        )

    def scan(
        self, normalized_texts: Iterable[str]
    ) -> Iterator[tuple[str, list[tuple[int, str]]]]:
        """Yield each normalized text with its `(start, pattern)` matches, found in a single Aho-Corasick pass."""
        automaton = ahocorasick.Automaton()
        for pattern in (*self.weights, *self.exceptions):
            automaton.add_word(pattern, pattern)
        automaton.make_automaton()
        for text in normalized_texts:
            raw_matches = automaton.iter(text) if self.weights else ()
            matches, exception_end = [], 0
            # Sort by start offset, then longest first, so that an exception precedes the matches inside it.
            for start, _, pattern in sorted(
                (end + 1 - len(matched), -end, matched) for end, matched in raw_matches
            ):
                if pattern in self.exceptions:
                    exception_end = max(exception_end, start + len(pattern))
                elif start + len(pattern.rstrip()) > exception_end:
                    matches.append((start, pattern))
            yield text, matches

    def densities(self, texts: Iterable[str]) -> np.ndarray:
        """Return a column vector of each text's total match weight divided by the square root of its word count.

        The square root tolerates an isolated match in a long text without masking frequent matches. Each word is
        likewise scaled by the square root of its frequency, so repeating one ambiguous word scores lower than using
        many different ones. If several terms start at the same word, only the highest weight counts.
        """
        densities = []
        for text, matches in self.scan(map(fold, texts)):
            max_weights = {}
            for start, pattern in matches:
                max_weights[start] = max(
                    self.weights[pattern], max_weights.get(start, 0.0)
                )
            word_counts = Counter(
                (text[start : text.index(" ", start + 1)], weight)
                for start, weight in max_weights.items()
            )
            total_weight = sum(
                weight * math.sqrt(count) for (_, weight), count in word_counts.items()
            )
            densities.append(
                total_weight / math.sqrt(text.count(" ") - 1 + _PADDING_WORDS)
            )
        return np.reshape(densities, (-1, 1))
