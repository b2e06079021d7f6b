"""Tests for the Jaccard similarity join against a brute-force Python reference."""

import random
from collections import Counter

import pytest

from regionflow.llm import tiles
from regionflow.llm.jaccard import drop_near_duplicates, find_near_duplicates
from regionflow.llm.shingles import SimilarityConfig
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    brute_force_components,
    create_corpus,
    edited,
    generate_words,
)
from tests.support import records, rows


def generate_near_duplicate_documents() -> list[tuple]:
    """Generate borderline near-duplicates, chains, shared boilerplate, short texts and edge cases."""
    rng, texts = random.Random(10), []
    for seed, length in enumerate((30, 70, 120)):
        base = generate_words(seed, length)
        texts += [
            edited(base, *rng.sample(range(length), rng.randrange(5)))
            for _ in range(40)
        ]
    texts += [generate_words(4, 400)[start : start + 60] for start in range(0, 200, 8)]
    texts += [generate_words(5, length) for length in range(1, 30)]
    texts += [
        generate_words(6, 60) + generate_words(100 + extra, extra)
        for extra in range(40)
    ]
    texts += [
        generate_words(7, 10),
        generate_words(7, 12),
        ["Two", "WORDS"],
        ["two", "words"],
        ["É"],
        ["é"],
    ]
    rng.shuffle(texts)
    documents = [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    return [
        *documents,
        *EDGE_CASE_DOCUMENTS,
        (1000, f"{LONG_TEXT} more"),
        (None, "two words"),
    ]


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(block_sets=5),
        SimilarityConfig(3, 60, 9, block_shingles=200, frequent_shingles=10),
    ],
    ids=["standard", "loose_with_few_frequent_shingles"],
)
def test_links_and_components_match_brute_force(spark, similarity):
    documents = generate_near_duplicate_documents()
    result_df = find_near_duplicates(create_corpus(spark, documents), similarity)
    assert Counter(rows(result_df)) == Counter(
        brute_force_components(documents, similarity)
    )


def test_skewed_near_duplicates_and_templates_skip_pairwise_comparison(
    spark, monkeypatch
):
    original_tile_seats = tiles._tile_seats
    assignment_counts = []

    def count_tile_assignments(*args):
        assignments_df = original_tile_seats(*args)
        assignment_counts.append(assignments_df.count())
        return assignments_df

    monkeypatch.setattr(tiles, "_tile_seats", count_tile_assignments)
    shared_text, template = (" ".join(generate_words(seed, 40)) for seed in (8, 9))
    near_duplicates = [
        (doc_id, f"{shared_text} {doc_id}") for doc_id in range(1000, 5000)
    ]
    pages = [
        (doc_id, " ".join([template, *generate_words(doc_id, 8)]))
        for doc_id in range(5000, 6000)
    ]
    docs = create_corpus(spark, [*EDGE_CASE_DOCUMENTS, *near_duplicates, *pages])
    input_rows = records(docs)
    expected = [
        input_rows[8],
        *input_rows[:7],
        input_rows[9],
        *input_rows[-len(pages) :],
    ]
    assert records(drop_near_duplicates(docs).orderBy("doc_id")) == expected
    assert assignment_counts == [0]


def test_empty_input_returns_no_rows(spark):
    assert rows(find_near_duplicates(create_corpus(spark, []))) == []
