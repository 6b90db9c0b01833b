"""A quality classifier that compares how well two zstandard dictionaries compress a text.

One dictionary is trained on texts labelled good and the other on texts labelled bad. The difference in compressed
size, per byte of text, is calibrated into a probability on texts that neither dictionary was trained on. Neither
dictionary helps on a purely repetitive text or one too short to compress, so the compression ratio itself is a
second calibration feature. Texts are compressed in short chunks, because on longer input the compressor references
earlier parts of the text instead of the dictionary.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame

from sunledger.llm.labelled import Calibration, score_sample, training_sample
from sunledger.sources.workspace import temporary_stages

_CHUNK_SIZE_BYTES = 1024
_CHUNKS_PER_EXAMPLE = 3
_COMPRESSION_LEVEL = 3
_MIN_DICTIONARY_BYTES = 1024
_CALIBRATION_FILTER = "pmod(draw, 3) = 0"


@dataclass(frozen=True)
class CompressionDictionaries:
    """Two zstandard dictionaries, one trained on good text and one on bad text."""

    good: bytes
    bad: bytes

    def measure(self, texts: Iterable[str]) -> np.ndarray:
        """Return the good dictionary's savings over the bad one and its compressed size, per byte of each text."""
        compressors = (_get_compressor(self.good), _get_compressor(self.bad))
        raw_scores = []
        for data in map(str.encode, texts):
            chunks = [
                data[start : start + _CHUNK_SIZE_BYTES]
                for start in range(0, len(data), _CHUNK_SIZE_BYTES)
            ]
            good_ratio, bad_ratio = (
                sum(len(compressor.compress(chunk)) for chunk in chunks)
                / max(len(data), 1)
                for compressor in compressors
            )
            raw_scores.append((bad_ratio - good_ratio, good_ratio))
        return np.reshape(raw_scores, (-1, 2))


@dataclass(frozen=True)
class CompressionClassifier:
    """Scores text quality using two compression dictionaries and a logistic calibration."""

    dictionaries: CompressionDictionaries
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = 12_000,
        dictionary_bytes: int = 1 << 19,
    ) -> Self:
        """Train on a sample of at most `max_rows` documents with a `quality` label (1 for good, 0 for bad).

        Two thirds of the sampled texts contribute up to three chunks each to the dictionaries, which split
        `dictionary_bytes` in proportion to their chunk counts. The remaining third is the calibration set. If it is
        missing either class, every text scores the smoothed positive rate, which is 0.5 when there are no labels.
        """
        with temporary_stages():
            sample = training_sample(docs, labels, "quality", max_rows)
            chunks = _sample_chunks(
                sample.where(f"NOT {_CALIBRATION_FILTER}")
            ).collect()
            good_chunks, bad_chunks = (
                [bytes(chunk) for label, chunk in chunks if label == target_label]
                for target_label in (1, 0)
            )
            bytes_per_chunk = dictionary_bytes / max(len(chunks), 1)
            dictionaries = CompressionDictionaries(
                _train_dictionary(good_chunks, bytes_per_chunk),
                _train_dictionary(bad_chunks, bytes_per_chunk),
            )
            return cls(
                dictionaries,
                Calibration.fit(
                    *score_sample(
                        sample.where(_CALIBRATION_FILTER), dictionaries.measure
                    )
                ),
            )

    def score(self, docs: DataFrame) -> Column:
        """Return the probability that each row's full `text` is good quality.

        Only `text` is read, so null ids, duplicate rows and other columns have no effect, and identical texts get
        the same score. A null or empty text scores like a purely repetitive one. Empty input returns no scores.
        """
        return self.calibration.score(docs, self.dictionaries.measure)


def _sample_chunks(sample: DataFrame) -> DataFrame:
    """Extract a few evenly spaced chunks from each text, along with its label."""
    step_expr = f"greatest({_CHUNK_SIZE_BYTES}, int(ceil(octet_length(text) / {_CHUNKS_PER_EXAMPLE})))"
    chunks_expr = f"transform(sequence(1, octet_length(text), {step_expr}), at -> substring(binary(text), at, {_CHUNK_SIZE_BYTES}))"
    return sample.where("text <> ''").selectExpr("label", f"explode({chunks_expr})")


def _train_dictionary(chunks: list[bytes], bytes_per_chunk: float) -> bytes:
    size = max(int(len(chunks) * bytes_per_chunk), _MIN_DICTIONARY_BYTES)
    chunks = sorted(chunks)
    try:
        return zstandard.train_dictionary(
            size, chunks, k=500, d=8, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Fall back to a raw-content dictionary when there is too little text to train on.
        return b"".join(chunks)[:size]


def _get_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    return zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, zstd_dict, write_content_size=False, write_dict_id=False
    )
