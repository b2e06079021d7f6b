"""Tests for the attention model and for attention and unigram language model scoring."""

import math
import random
from collections import Counter
from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from regionflow.llm import queries
from regionflow.llm.arrays import Ragged
from regionflow.llm.attention import Architecture, AttentionModel, Network, Windows
from regionflow.llm.lm_scoring import score_language
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    create_corpus,
    lower_ascii,
    split_words,
)
from tests.support import records, rows

SMALL_ARCHITECTURE = Architecture(
    width=4, context=4, stride=2, classes=3, windows_per_step=50
)
VOCAB_SIZE = 4


@pytest.fixture(scope="module")
def tokenizer():
    return queries.standard_pieces().processor


@pytest.fixture
def model():
    initial_model = AttentionModel.initial(
        np.array([9, 5, 2, 1]), np.zeros(VOCAB_SIZE, bool), 0, SMALL_ARCHITECTURE
    )
    return replace(
        initial_model,
        weights=np.random.default_rng(1).normal(0, 0.5, len(initial_model.weights)),
    )


def to_ragged(texts) -> Ragged:
    return Ragged.of_sizes(np.concatenate(texts), [len(text) for text in texts])


def test_fixed_length_sequence_probabilities_sum_to_one(model):
    # This holds only if attention is causal and overlapping windows score each token once.
    texts = to_ragged(list(product(range(VOCAB_SIZE), repeat=5)))
    assert np.exp(model.log_probabilities(texts)).sum() == pytest.approx(1)


def test_batched_scores_match_individual_scores(model):
    texts = [[1], [2, 3, 1, 1, 0, 2, 3], [3, 3]]
    individual_scores = [
        model.log_probabilities(to_ragged([text]))[0] for text in texts
    ]
    assert model.log_probabilities(to_ragged(texts)) == pytest.approx(individual_scores)


def test_gradient_matches_finite_differences(model):
    texts = to_ragged([[2, 3, 1, 1, 0, 2, 3], [3]])
    windows = Windows.of(texts, model.shape, 0)
    network = Network(model)
    [(inputs, targets, is_text)] = windows.batches(windows.starts.values, model.shape)
    network.forward(inputs, targets, is_text)
    network.backward(inputs, is_text)

    def loss(delta):
        return (
            -replace(model, weights=model.weights + delta)
            .log_probabilities(texts)
            .sum()
        )

    expected = [
        (loss(step) - loss(-step)) / 2e-6 for step in 1e-6 * np.eye(len(model.weights))
    ]
    np.testing.assert_allclose(network.gradient, expected, atol=1e-6)


def test_counts_and_base_scores_match_python_reference(spark, tokenizer):
    documents = [
        (1, "A b a c"),
        (2, "b c d d"),
        (-1, "a c d unseen"),
        (-2, None),
        *EDGE_CASE_DOCUMENTS,
    ]
    docs = create_corpus(spark, documents)
    actual = records(
        score_language(docs, tokenizer, F.col("doc_id") < 0, common_words=2)
    )

    tokens = {row[0]: [*split_words(lower_ascii(row[1])), None] for row in documents}
    counts = Counter(
        token for row in documents if (row[0] or 0) >= 0 for token in tokens[row[0]]
    )
    assert len(actual) == len(documents)
    for row in actual:
        frequencies = [counts[token] for token in tokens[row["doc_id"]]]
        expected_score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in frequencies
        )
        assert row["base_score"] == pytest.approx(expected_score, rel=1e-12)
        assert (row["n_tokens"], row["n_known"]) == (
            len(frequencies),
            len(frequencies) - frequencies.count(0),
        )
        assert row["train_tokens"] == counts.total()
        assert row["held_out"] == (row["doc_id"] in (-1, -2))
        assert -math.inf < row["score"] < 0


def test_held_out_text_has_lower_perplexity_than_shuffled_text(spark, tokenizer):
    rng = random.Random(7)
    phrases = ["red fox runs", "old king sleeps", "cold rain falls", "new ship sinks"]
    texts = [" ".join(rng.choices(phrases, k=400)) for _ in range(150)]
    shuffled = " ".join(rng.sample(texts[0].split(), 1200))
    docs = create_corpus(spark, [(-1, shuffled), *enumerate(texts)])
    architecture = Architecture(windows_per_step=32)
    scored_df = score_language(
        docs, tokenizer, F.col("doc_id") <= 0, architecture
    ).where("held_out")
    shuffled_perplexity, ordered_perplexity = [
        row["perplexity"] for row in records(scored_df.orderBy("doc_id"))
    ]
    assert ordered_perplexity < 2.5 and shuffled_perplexity > 12


def test_held_out_rows_are_excluded_from_training(spark, tokenizer):
    [row] = records(
        score_language(create_corpus(spark, [(1, "the the")]), tokenizer, F.lit(True))
    )
    assert (row["n_known"], row["train_tokens"], row["base_score"]) == (0, 0, 0)
    assert row["perplexity"] == pytest.approx(len(tokenizer), rel=1e-4)


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert rows(score_language(create_corpus(spark, []), tokenizer, F.lit(False))) == []
