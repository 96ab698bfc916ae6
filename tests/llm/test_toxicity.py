"""The insults and their misspellings are synthetic test data."""

import tracemalloc
import zlib

import numpy as np
import pytest

from tests.llm import corpus
from tests.llm.corpus import random_text
from tests.support import read_table_rows
from tillworks.llm.queries import toxicity_scores, with_toxicity
from tillworks.llm.toxicity import TrainingConfig, score_toxicity, train_classifier

INSULTS = ("blockhead", "nincompoop", "dunderhead")
LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def examples(spark):
    texts = [
        (
            f"{random_text(40, n)} {INSULTS[n % 3]} {INSULTS[n % 2]}."
            if n % 5 == 0
            else random_text(42, n)
        )
        for n in range(400)
    ]
    labels = spark.createDataFrame(
        [(n, int(n % 5 == 0)) for n in range(400)], LABELS_SCHEMA
    )
    return corpus.documents(spark, enumerate(texts)), labels


@pytest.fixture(scope="module")
def model(examples):
    return train_classifier(*examples)


def score_texts(spark, model, texts: list) -> list[float]:
    return [
        row.score
        for row in sorted(
            score_toxicity(corpus.documents(spark, enumerate(texts)), model).collect()
        )
    ]


@pytest.mark.parametrize(
    ("folder", "least"), [("medium_dir", 0.8), ("large_dir", 0.95)]
)
def test_held_out_f1_meets_threshold(spark, request, folder, least):
    """Check held-out F1. About 5% of toxic labels are on junk text with no insult, which caps F1 at about 0.97."""
    data_dir = request.getfixturevalue(folder)
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(data_dir, "labels")
    }
    rows = toxicity_scores(spark, data_dir).collect()
    assert len(rows) == len(read_table_rows(data_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    predicted, actual = np.array(
        [
            (row.predicted, labels[row.doc_id])
            for row in rows
            if row.held_out and row.doc_id in labels
        ]
    ).T
    assert 2 * (predicted & actual).sum() / (predicted.sum() + actual.sum()) >= least


def test_generalizes_to_unseen_misspellings(spark, model):
    misspellings = [
        "BLOCKHEADS, blokhead nincompoops!",
        "dunderh3ad ninc0mpoop blockhed dunderheadish",
    ]
    assert (
        min(
            score_texts(
                spark,
                model,
                [f"{random_text(30, 999)} {words}" for words in misspellings],
            )
        )
        > 0.5
    )
    assert (
        max(
            score_texts(
                spark, model, [random_text(40, seed) for seed in range(1000, 1050)]
            )
        )
        < 0.1
    )


def test_every_labelled_word_moves_the_score_towards_its_label(spark):
    words = [chr(0x4E00 + i) * 3 for i in range(4400)]
    labels = spark.createDataFrame(
        [(doc_id, doc_id % 2) for doc_id in range(len(words))], LABELS_SCHEMA
    )
    model = train_classifier(corpus.documents(spark, enumerate(words)), labels)
    *word_scores, baseline_score = score_texts(spark, model, [*words, ""])
    assert max(word_scores[::2]) < baseline_score < min(word_scores[1::2])


def test_edge_case_texts_score_low_and_long_texts_are_not_truncated(spark, model):
    long_text = random_text(100_000, 999)
    *clean_scores, toxic_score = score_texts(
        spark,
        model,
        [
            *corpus.EDGE_CASE_TEXTS,
            long_text,
            long_text + " blockhead nincompoop" * 4000,
        ],
    )
    assert max(clean_scores) < 0.1 < 0.9 < toxic_score


def test_scores_are_independent_of_held_out_labels_and_row_order(spark, examples):
    documents, labels = examples
    flipped = labels.selectExpr(
        "doc_id", "if(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic) AS toxic"
    )
    noisy_labels = flipped.union(flipped).union(
        spark.createDataFrame([(None, 1), (1, None), (9999, 1)], LABELS_SCHEMA)
    )
    assert sorted(
        with_toxicity(documents.repartition(3), noisy_labels).collect()
    ) == sorted(with_toxicity(*examples).collect())


@pytest.mark.parametrize("bound", [{"max_examples": 80}, {"max_bytes": 30_000}])
def test_classifier_learns_from_size_limited_sample(spark, examples, bound):
    clean_score, toxic_score = score_texts(
        spark,
        train_classifier(*examples, TrainingConfig(**bound)),
        [random_text(40, 999), " ".join(INSULTS)],
    )
    assert clean_score < 0.3 < toxic_score


def test_training_peak_memory_is_bounded(spark):
    documents = corpus.documents(spark, [(n, random_text(2000, n)) for n in range(100)])
    labels = spark.createDataFrame([(n, n % 2) for n in range(100)], LABELS_SCHEMA)
    tracemalloc.start()
    try:
        model = train_classifier(documents, labels, TrainingConfig(steps=2))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1.5 * model.vectors.nbytes + 40 * 2**20


@pytest.mark.parametrize("condition", ["false", "toxic = 0"])
def test_predicts_non_toxic_without_positive_examples(spark, examples, condition):
    documents, labels = examples
    [score] = set(
        score_texts(
            spark,
            train_classifier(documents, labels.filter(condition)),
            [None, "blockhead"],
        )
    )
    assert score < 0.3
