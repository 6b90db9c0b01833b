"""Shared classifier utilities: a held-out fold, a bounded training sample, and probability calibration."""

from collections.abc import Callable, Iterable
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.llm.corpus import document_texts
from sunledger.llm.tasks import prepare_session
from sunledger.sources.workspace import stage

# Maps texts to a matrix of raw scores, with one row per text.
RawScorer = Callable[[Iterable[str]], np.ndarray]

_FOLDS = 5
_NEWTON_STEPS = 100


def is_held_out() -> Column:
    """Return whether `doc_id` is in the held-out fold, the 20% of documents that no classifier trains on."""
    return F.crc32(F.col("doc_id").cast("string")) % _FOLDS == 0


def training_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return a staged, deterministic sample of at most `max_rows` labelled texts outside the held-out fold.

    The columns are `text`, `label` and `draw`, a hash of the text. Labels other than 0 and 1 are ignored, and
    conflicts resolve to the higher label. Texts are deduplicated so that no single text dominates a model.
    """
    valid_labels = labels.selectExpr(
        "bigint(doc_id) AS doc_id", f"int(`{label_col}`) AS label"
    ).where("label IN (0, 1)")
    train_labels = (
        valid_labels.where(~is_held_out())
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    sampled_labels = train_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    texts = (
        document_texts(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.max("label").alias("label"))
    )
    return stage(texts.withColumn("draw", F.xxhash64("text")))


def score_sample(sample: DataFrame, scorer: RawScorer) -> tuple[np.ndarray, np.ndarray]:
    """Collect the raw scores and labels of a training sample. The texts stay on the executors."""
    prepare_session(sample.sparkSession)

    @F.arrow_udf("array<double>")
    def compute_raw_scores(texts: pa.Array) -> pa.Array:
        return pa.array(scorer(_iter_strings(texts)).tolist(), pa.list_(pa.float64()))

    rows = sorted(sample.select(compute_raw_scores("text"), "label").collect())
    return np.vstack([scorer([]), *(scores for scores, _ in rows)]), np.array(
        [label for _, label in rows]
    )


class Calibration(NamedTuple):
    """A logistic model that maps raw scores to the probability of label 1."""

    slopes: tuple[float, ...]
    intercept: float

    @classmethod
    def fit(cls, raw_scores: np.ndarray, labels: np.ndarray) -> Self:
        """Fit by Platt scaling. Smoothed targets keep the weights finite even for perfectly separable classes."""
        num_positive = np.sum(labels == 1)
        num_negative = np.sum(labels == 0)
        features = np.column_stack([raw_scores, np.ones(len(raw_scores))])
        targets = np.where(
            labels == 1, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
        )

        def loss(weights: np.ndarray) -> float:
            return np.sum(
                np.logaddexp(0, features @ weights) - targets * (features @ weights)
            )

        weights = np.append(
            np.zeros(raw_scores.shape[1]),
            np.log((num_positive + 1) / (num_negative + 1)),
        )
        for _ in range(_NEWTON_STEPS if num_positive and num_negative else 0):
            predicted = _logistic(features @ weights)
            hessian = (
                features.T * predicted * (1 - predicted)
            ) @ features + 1e-9 * np.eye(len(weights))
            step = np.linalg.solve(hessian, features.T @ (predicted - targets))
            while loss(weights - step) > loss(weights):
                step /= 2
            weights -= step
            if np.abs(step).max() < 1e-9:
                break
        return cls(tuple(weights[:-1].tolist()), float(weights[-1]))

    def score(self, docs: DataFrame, scorer: RawScorer) -> Column:
        """Return the calibrated probability, from 0 to 1, for each row's `text`. Null is treated as empty."""
        prepare_session(docs.sparkSession)

        @F.arrow_udf("double")
        def predict_proba(texts: pa.Array) -> pa.Array:
            return pa.array(
                _logistic(
                    (scorer(_iter_strings(texts)) * self.slopes).sum(axis=1)
                    + self.intercept
                )
            )

        return predict_proba(docs["text"].cast("string"))


def _iter_strings(texts: pa.Array) -> Iterable[str]:
    return (text.as_py() or "" for text in texts)


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
