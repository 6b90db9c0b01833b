"""Toxicity classifier based on a weighted lexicon learned from labelled documents. See `lexicon` for matching rules.

Training counts the document frequency of each word and stem in the toxic and clean samples. Terms strongly
associated with toxicity are then selected by greedy set cover: each step picks the term that covers the most
uncovered documents. This excludes benign words that merely co-occur with insults. Phrases that contain a term but
occur only in clean documents become exceptions. Scoring is a single pass over the texts with no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.llm.labelled import Calibration, score_sample, training_sample
from sunledger.llm.lexicon import Lexicon, fold
from sunledger.llm.tasks import Batches, map_batches, split_batches
from sunledger.sources.workspace import stage, temporary_stages

_BATCH_BYTES = 1 << 22
_SHORTEST_STEM, _LONGEST_STEM = 4, 16
_MAX_CANDIDATES = 5000
_MAX_EXCEPTIONS = 5000
_MIN_DOCUMENTS = 2
# Minimum ratio of a candidate's frequency in toxic documents to its frequency in clean ones.
_MIN_LIFT = 5
# Minimum gain (newly covered documents times term weight) required to select a term.
_MIN_GAIN = 1.5
# Number of distinct terms a toxic document must match to count as covered.
_TERMS_THAT_EXPLAIN = 2
# The hit density of two full-weight hits in fifty words.
_CLEARLY_TOXIC_THRESHOLD = 0.2


@dataclass(frozen=True)
class ToxicityClassifier:
    """A lexicon and a calibration curve that maps hit density to a toxicity score."""

    lexicon: Lexicon
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = 12_000,
        known: Lexicon | None = None,
    ) -> Self:
        """Train on a sample of at most `max_rows` documents with a `toxic` label of 1 or 0.

        `known` supplies custom terms and exceptions. Without labels, only these terms can flag a text as toxic.
        """
        with temporary_stages():
            sample = training_sample(docs, labels, "toxic", max_rows)
            normalized = stage(
                map_batches(
                    sample, _normalize_texts, "text string, label int, draw long"
                )
            )
            lexicon = _select_terms(normalized, _find_candidate_terms(normalized)) | (
                known or Lexicon({})
            )
            lexicon |= Lexicon({}, _find_exception_phrases(normalized, lexicon))
            densities, toxic = score_sample(sample, lexicon.densities)
        # Synthetic points make texts with no hits score as clean regardless of labels, and keep the curve increasing.
        mask = (densities[:, 0] > 0) | (toxic == 0)
        synthetic = np.append(
            np.zeros(1 + max(np.sum(toxic == 1) - np.sum(toxic == 0), 0)), 1
        )
        points = np.append(densities[mask], synthetic * _CLEARLY_TOXIC_THRESHOLD)[
            :, None
        ], np.append(toxic[mask], synthetic)
        return cls(lexicon, Calibration.fit(*points))

    def score(self, docs: DataFrame) -> Column:
        """Return the probability that the full `text` of each row in `docs` is toxic.

        Only the text is read, so null ids, duplicate rows and extra columns have no effect, and identical texts
        score the same. Null or empty text scores like any text with no hits. Empty input produces no scores.
        """
        return self.calibration.score(docs, self.lexicon.densities)


def _normalize_texts(batches: Batches) -> Batches:
    for batch in split_batches(batches, "text", _BATCH_BYTES):
        yield batch.set_column(
            0, "text", pa.array(map(fold, batch["text"].to_pylist()), pa.string())
        )


def _count_by_label(occurrences: DataFrame) -> DataFrame:
    return occurrences.groupBy("pattern").agg(
        F.expr("sum(label) AS toxic"), F.expr("sum(1 - label) AS clean")
    )


def _find_candidate_terms(normalized: DataFrame) -> dict[str, tuple[int, int]]:
    """Return the words and stems most associated with toxicity, with their counts in toxic and clean documents."""
    n_toxic, n_clean = normalized.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    words = _count_by_label(
        normalized.selectExpr(
            "label", "explode(array_distinct(split(trim(text), ' '))) AS pattern"
        )
    )
    stems = f"transform(sequence({_SHORTEST_STEM}, least(length(pattern), {_LONGEST_STEM})), n -> left(pattern, n))"
    patterns = f"array_append(IF(length(pattern) < {_SHORTEST_STEM}, array(), {stems}), pattern || ' ')"
    counts = (
        words.where("pattern <> ''")
        .selectExpr(f"explode({patterns}) AS pattern", "toxic", "clean")
        .groupBy("pattern")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    high_lift = counts.where(
        f"toxic >= {_MIN_DOCUMENTS} AND toxic * {n_clean} >= {_MIN_LIFT * n_toxic} * (clean + 1)"
    )
    candidates = high_lift.orderBy(
        F.expr("-toxic * toxic / (toxic + clean + 1)"), "pattern"
    ).limit(_MAX_CANDIDATES)
    return {
        f" {pattern}": (toxic, clean) for pattern, toxic, clean in candidates.collect()
    }


def _select_terms(
    normalized: DataFrame, candidates: dict[str, tuple[int, int]]
) -> Lexicon:
    """Select terms by greedy set cover of the toxic documents, weighting each by its smoothed precision."""
    # Break ties in favour of longer patterns, which are less likely to match benign words.
    patterns = sorted(candidates, key=lambda pattern: (-len(pattern), pattern))
    find_hits = partial(_list_hits, lexicon=Lexicon(dict.fromkeys(patterns, 1.0)))
    rows = map_batches(
        normalized.where("label = 1"), find_hits, "hits binary"
    ).collect()
    weights = {}
    if not rows or not patterns:
        return Lexicon(weights)
    hit_matrix = np.unpackbits(
        [np.frombuffer(row.hits, np.uint8) for row in rows], axis=1, count=len(patterns)
    ).view(bool)
    terms_needed = np.full(len(hit_matrix), _TERMS_THAT_EXPLAIN)
    precisions = np.array(
        [toxic / (toxic + clean + 1) for toxic, clean in map(candidates.get, patterns)]
    )
    gains = hit_matrix.sum(axis=0)
    while (gains * precisions).max() >= _MIN_GAIN:
        best_index = (gains * precisions).argmax()
        term = patterns[best_index]
        weights[term] = float(precisions[best_index])
        terms_needed -= hit_matrix[:, best_index]
        gains -= hit_matrix[hit_matrix[:, best_index] & (terms_needed == 0)].sum(axis=0)
        gains[[pattern.startswith(term) for pattern in patterns]] = 0
        # Stems of the selected term add no coverage in documents that the term already matches.
        stem_indices = [
            index for index, pattern in enumerate(patterns) if term.startswith(pattern)
        ]
        overlap = np.ix_(hit_matrix[:, best_index] & (terms_needed > 0), stem_indices)
        gains[stem_indices] -= hit_matrix[overlap].sum(axis=0)
        hit_matrix[overlap] = False
    return Lexicon(weights)


def _list_hits(batches: Batches, lexicon: Lexicon) -> Batches:
    """Yield a bitmap of hits for each text, with one bit per lexicon pattern."""
    pattern_indices = {pattern: index for index, pattern in enumerate(lexicon.weights)}
    for batch in split_batches(batches, "text", _BATCH_BYTES):
        hit_matrix = np.zeros((len(batch), len(pattern_indices)), bool)
        for row, (_, hits) in enumerate(lexicon.scan(batch["text"].to_pylist())):
            hit_matrix[row, [pattern_indices[pattern] for _, pattern in hits]] = True
        yield pa.record_batch(
            {"hits": [row.tobytes() for row in np.packbits(hit_matrix, axis=1)]}
        )


def _find_exception_phrases(normalized: DataFrame, lexicon: Lexicon) -> frozenset[str]:
    phrases = map_batches(
        normalized, partial(_list_phrases, lexicon=lexicon), "label int, pattern string"
    )
    clean_only = _count_by_label(phrases).where(
        f"toxic = 0 AND clean >= {_MIN_DOCUMENTS}"
    )
    return frozenset(
        row.pattern
        for row in clean_only.orderBy(F.desc("clean"), "pattern").take(_MAX_EXCEPTIONS)
    )


def _list_phrases(batches: Batches, lexicon: Lexicon) -> Batches:
    for batch in split_batches(batches, "text", _BATCH_BYTES):
        columns = defaultdict(list)
        for label, (text, hits) in zip(
            batch["label"], lexicon.scan(batch["text"].to_pylist()), strict=True
        ):
            phrases = {
                phrase
                for start, pattern in hits
                for phrase in _context_phrases(text, start, pattern)
            }
            columns["label"] += [label] * len(phrases)
            columns["pattern"] += phrases
        if columns["label"]:
            yield pa.record_batch(columns)


def _context_phrases(text: str, start: int, pattern: str) -> Iterator[str]:
    """Yield a hit extended to word boundaries: alone, with the preceding word, and with the following word."""
    end = text.index(" ", start + len(pattern) - 1)
    yield text[start : end + 1]
    if start:
        yield text[text.rindex(" ", 0, start) : end + 1]
    if end + 1 < len(text):
        yield text[start : text.index(" ", end + 1) + 1]
