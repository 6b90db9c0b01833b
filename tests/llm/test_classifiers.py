"""Test the quality and toxicity classifiers for held-out accuracy, label leakage and edge cases."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from sunledger.llm.corpus import read_table
from sunledger.llm.labelled import Calibration, training_sample
from sunledger.llm.lexicon import Lexicon, fold
from sunledger.llm.quality import CompressionClassifier, CompressionDictionaries
from sunledger.llm.queries import quality_scores, toxicity_scores
from sunledger.llm.toxicity import ToxicityClassifier
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    read_shared_rows,
    random_text,
    table,
)
from tests.support import shared_tables_path, collect_sorted_rows

CLASSIFIERS = [CompressionClassifier, ToxicityClassifier]


def make_labels(spark, rows):
    return table(
        spark,
        [(*row, row[1]) for row in rows],
        doc_id=pa.int64(),
        quality=pa.int32(),
        toxic=pa.int32(),
    )


def score_texts(spark, model, texts):
    docs = documents(spark, list(enumerate(texts)))
    return [
        score
        for _, score in collect_sorted_rows(docs.select("doc_id", model.score(docs)))
    ]


@pytest.mark.parametrize(
    ("query", "label", "cut"),
    [(quality_scores, "quality", 0.3), (toxicity_scores, "toxic", 0.5)],
)
def test_held_out_recall_is_high_for_both_classes(spark, query, label, cut):
    source = shared_tables_path("sf0.1")
    true_labels = dict(read_shared_rows(source, "labels", "doc_id", label))
    result = collect_sorted_rows(query(spark, source))
    assert [(doc_id,) for doc_id, *_ in result] == sorted(
        read_shared_rows(source, "documents", "doc_id")
    )
    for doc_id, held_out, score, predicted in result:
        assert (held_out, predicted) == (
            zlib.crc32(str(doc_id).encode()) % 5 == 0,
            score >= cut,
        )
        assert 0 <= score <= 1
    for expected in (0, 1):
        predictions = [
            predicted
            for doc_id, held_out, _, predicted in result
            if held_out and true_labels.get(doc_id) == expected
        ]
        assert predictions.count(expected) >= 0.93 * len(predictions) > 0


@pytest.mark.parametrize("classifier", CLASSIFIERS)
def test_model_is_independent_of_held_out_labels_and_partitioning(spark, classifier):
    docs, labels = (
        read_table(spark, shared_tables_path("sf0.01"), name)
        for name in ("documents", "labels")
    )
    flip_exprs = (
        f"IF(crc32(string(doc_id)) % 5 = 0, 1 - {name}, {name}) AS {name}"
        for name in ("quality", "toxic")
    )
    assert classifier.fit(docs, labels) == classifier.fit(
        docs.repartition(3), labels.selectExpr("doc_id", *flip_exprs)
    )


def test_training_sample_is_bounded_and_skips_invalid_labels(spark):
    docs = documents(spark, [(doc_id, f"text {doc_id}") for doc_id in range(200)])
    edge_case_labels = [(None, 1), (1, None), (2, 7), (3, 0), (3, 1), (5, 1), (500, 1)]
    assert zlib.crc32(b"3") % 5 and zlib.crc32(b"5") % 5
    assert collect_sorted_rows(
        training_sample(docs, make_labels(spark, edge_case_labels), "toxic", 9),
        "text",
        "label",
    ) == [
        ("text 3", 1),
        ("text 5", 1),
    ]
    assert (
        training_sample(
            docs, make_labels(spark, [(doc_id, 0) for doc_id in range(200)]), "toxic", 9
        ).count()
        == 9
    )


@pytest.mark.parametrize("classifier", CLASSIFIERS)
@pytest.mark.parametrize(
    "label",
    [None, lambda doc_id: 1, lambda doc_id: doc_id % 2],
    ids=["none", "one", "both"],
)
def test_scores_all_edge_case_rows_regardless_of_labels(strained, classifier, label):
    docs = documents(strained, EDGE_CASE_ROWS, "score", "label", "draw")
    model = classifier.fit(
        docs,
        make_labels(
            strained, [(doc_id, label(doc_id)) for doc_id in range(9) if label]
        ),
    )
    scored = docs.select("text", model.score(docs)).collect()
    assert len(scored) == len(EDGE_CASE_ROWS)
    assert all(0 <= score <= 1 for _, score in scored)
    assert len({(text or "", score) for text, score in scored}) == len(
        {text or "" for _, text in EDGE_CASE_ROWS}
    )
    assert classifier is CompressionClassifier or dict(scored)[None] < 0.5


@pytest.mark.parametrize("classifier", CLASSIFIERS)
def test_empty_tables(spark, classifier):
    assert (
        score_texts(
            spark, classifier.fit(documents(spark, []), make_labels(spark, [])), []
        )
        == []
    )


def test_calibration_recovers_known_logistic_curve():
    rng = np.random.default_rng(0)
    features = rng.normal(size=20_000) / 10
    labels = rng.random(len(features)) < 1 / (1 + np.exp(1 - 20 * features))
    (slope,), intercept = Calibration.fit(features[:, None], labels)
    assert (slope, intercept) == pytest.approx((20, -1), rel=0.06)


def test_quality_measure_includes_end_of_long_text():
    dictionaries = CompressionDictionaries(
        random_text(1, 500).encode(), random_text(1, 500).upper().encode()
    )
    clean_score, degraded_score = dictionaries.measure(
        [LONG_TEXT, LONG_TEXT + 2 * LONG_TEXT.upper()]
    )[:, 0]
    assert clean_score > 0 > degraded_score


# The insults and obfuscated spellings below are synthetic test data.
@pytest.mark.parametrize(
    "spelling",
    ["SLOB", "5l0b", "$1ob", "ѕlоb", "ｓｌｏｂ", "slöb", "sl​ob", "slob!!", "*slob$$$"],
)
def test_obfuscated_spellings_are_normalized(spelling):
    assert fold(f"you {spelling}, you") == fold("you slob you")


def test_lexicon_weights_whole_word_matches_and_skips_exceptions():
    lexicon = Lexicon.of(
        {"slob": 1, "slo*": 0.25, "rotten egg": 2}, ["slob ice", "slow*", "sloth"]
    )
    weights = {
        "slob slob slob slob": 2,
        "slob sloppy": 1.25,
        "sloppy": 0.25,
        "a rotten\n egg": 2,
        "slob ice": 0,
        "slob ice slob": 1,
        "slowly sloth": 0,
        "aslob 5108": 0,
        "": 0,
        f"{'word ' * 99_999}slob": 1,
    }
    expected = [
        weight / (len(fold(text).split()) + 50) ** 0.5
        for text, weight in weights.items()
    ]
    assert list(lexicon.densities(weights)) == pytest.approx(expected)
    with pytest.raises(ValueError, match="no letters"):
        Lexicon.of({"*": 1})


def test_learns_stems_and_exceptions_but_not_cooccurring_words(spark):
    toxic = [
        f"{random_text(n, 20)} zorp {random_text(n + 50, 9)} grubn{random_text(n, 1)} {'weather' * (n < 9)}"
        for n in range(40)
    ]
    clean = [
        f"{random_text(n, 30)} {'zorp cake' * (n % 25 == 0)}" for n in range(100, 300)
    ]
    labels = make_labels(
        spark, [(doc_id, int(doc_id < len(toxic))) for doc_id in range(240)]
    )
    docs = documents(spark, list(enumerate(toxic + clean)))
    model = ToxicityClassifier.fit(docs, labels, known=Lexicon.of({"blockhead": 1}))
    texts = [
        "Z0RP! Grubnxyz!",
        "blockhead blockhead",
        "zorp cake and zorp cake",
        "weather weather",
        random_text(7, 50),
    ]
    assert [score >= 0.5 for score in score_texts(spark, model, texts)] == [
        True,
        True,
        False,
        False,
        False,
    ]
