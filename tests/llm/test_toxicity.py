"""Tests for the toxicity classifier, using synthetic insults."""

import random

import numpy as np
import pytest

from regionflow.llm import queries
from regionflow.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    create_corpus,
    generate_words,
    table,
)
from tests.support import DataSet, records, rows

INSULTS = ["Zorkface", "zorkbrain!", "(zorkish)"]


def generate_toxicity_documents() -> list[tuple[int, str]]:
    rng = random.Random(9)
    vocabulary = generate_words(13, 200)
    texts = [rng.choices(vocabulary, k=30) for _ in range(1000)]
    for words in texts[::5]:
        words.append(rng.choice(INSULTS))
    return [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model with only half of the toxic documents labelled as positive."""
    docs = create_corpus(spark, [*generate_toxicity_documents(), *EDGE_CASE_DOCUMENTS])
    positives_df = table(
        spark,
        "doc_id long",
        [(doc_id,) for doc_id in [*range(0, 1000, 10), 0, None, -7]],
    )
    return fit_toxicity(
        docs, positives_df, 0.2, TrainingConfig(max_positives=80, max_unlabelled=700)
    )


def test_detects_unseen_variants_at_any_position_without_flagging_edge_cases(
    spark, model
):
    docs = create_corpus(
        spark,
        [(1, "you ZORKING fool"), (2, f"{LONG_TEXT} zorkface"), *EDGE_CASE_DOCUMENTS],
    )
    scored = records(score_toxicity(docs, model))
    assert [row["predicted"] for row in scored] == [1, 1] + [0] * len(
        EDGE_CASE_DOCUMENTS
    )
    assert all(0 < row["score"] < 1 for row in scored)
    assert records(drop_toxic(docs, model)) == records(docs)[2:]


def test_heavily_duplicated_toxic_document_does_not_bias_benign_words(spark):
    documents = generate_toxicity_documents()
    near_duplicates = [
        (doc_id, f"{documents[0][1]} {doc_id}") for doc_id in range(1000, 3500, 5)
    ]
    docs = create_corpus(spark, documents + near_duplicates)
    model = fit_toxicity(docs, docs.where("doc_id % 10 = 0"), prior=700 / 1500)
    assert (
        rows(score_toxicity(docs, model).where("predicted <> int(doc_id % 5 = 0)"))
        == []
    )


def test_learns_every_word_in_large_toxic_vocabulary(spark):
    rng = random.Random(4)
    toxic_words = generate_words(14, 3000)
    benign_words = generate_words(13, 200)
    texts = [
        rng.sample(benign_words if doc_id % 5 else toxic_words, 50)
        for doc_id in range(7500)
    ]
    docs = create_corpus(
        spark, [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    )
    model = fit_toxicity(docs, docs.where("doc_id % 5 = 0"), prior=0.2)
    single_word_docs = create_corpus(spark, list(enumerate(toxic_words + benign_words)))
    assert sorted(
        row["text"] for row in records(drop_toxic(single_word_docs, model))
    ) == sorted(benign_words)


def test_score_equal_to_threshold_is_toxic(spark, model):
    docs = create_corpus(spark, [(1, "")])
    score = score_toxicity(docs, model).first().score
    assert score_toxicity(docs, model, threshold=score).first().predicted == 1


def test_score_falls_back_to_prior_without_training_data(spark):
    empty_df = create_corpus(spark, [])
    model = fit_toxicity(empty_df, empty_df, prior=0.1)
    assert rows(score_toxicity(empty_df, model)) == []
    assert rows(score_toxicity(create_corpus(spark, [(1, "a")]), model)) == [
        (1, pytest.approx(0.1), 0)
    ]


def test_held_out_precision_and_recall_meet_minimum(spark, sample):
    dataset = DataSet(sample.folder.with_name("sf0.1"))
    labels = {row["doc_id"]: row["toxic"] for row in dataset.records("labels")}
    scored = records(queries.toxicity(spark, dataset.path).where("held_out"))
    pairs = [
        (labels[row["doc_id"]], row["predicted"])
        for row in scored
        if row["doc_id"] in labels
    ]
    toxic, predicted = np.array(pairs, bool).T
    assert predicted[toxic].mean() >= 0.9 and toxic[predicted].mean() >= 0.9
