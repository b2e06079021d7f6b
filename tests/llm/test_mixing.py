"""Tests for mixing data sources according to target weights."""

import random
from collections import Counter
from dataclasses import replace
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from regionflow.llm.mixing import (
    Recipe,
    capped_shares,
    mix_documents,
    plan_mix,
    sainte_lague,
)
from regionflow.llm.queries import STANDARD_MIX
from tests.llm.support import EDGE_CASE_DOCUMENTS, create_corpus, split_words
from tests.support import records, rows


def allocate_seats_sequentially(votes, limits, seats) -> list[int]:
    allocated = [0] * len(votes)
    for _ in range(seats):
        if eligible := [
            i for i in range(len(votes)) if votes[i] and allocated[i] < limits[i]
        ]:
            allocated[
                max(eligible, key=lambda i: Fraction(votes[i], 2 * allocated[i] + 1))
            ] += 1
    return allocated


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(st.integers(0, 9), st.integers(0, 40)), max_size=6),
    st.integers(0, 120),
)
def test_apportionment_matches_sequential_allocation(parties, seats):
    votes = [party[0] for party in parties]
    limits = [party[1] for party in parties]
    assert sainte_lague(votes, limits, seats).tolist() == allocate_seats_sequentially(
        votes, limits, seats
    )


def test_apportionment_scales_to_a_trillion_seats():
    assert sainte_lague([3, 1], [10**12] * 2, 10**12).tolist() == [
        75 * 10**10,
        25 * 10**10,
    ]


def test_capped_shares_redistributes_all_excess():
    assert capped_shares([3, 1, 2, 0], [10, 500, 55, 9], 100).tolist() == [
        10,
        35,
        55,
        0,
    ]


def test_each_source_meets_target_regardless_of_partitioning(spark):
    rng = random.Random(4)
    sources = ["hot"] * 600 + ["Z", "é", None] * 100 + ["tiny"] * 3
    documents = [
        (doc_id, "w " * rng.randrange(200), source)
        for doc_id, source in enumerate(sources)
    ]
    docs = create_corpus(spark, documents)
    recipe = replace(STANDARD_MIX, shard_documents=50, max_shards=7)
    plan = records(plan_mix(docs, recipe).orderBy("doc_id"))
    assert plan == records(plan_mix(docs.repartition(5), recipe).orderBy("doc_id"))
    assert [row["size"] for row in plan] == [
        len(split_words(row[1])) for row in documents
    ]
    assert all(0 <= row["taken"] <= 2 * row["size"] for row in plan)

    names = ["Z", "hot", "tiny", "é", None]
    sizes = [
        sum(row["size"] for row in plan if row["source"] == name) for name in names
    ]
    targets = [2.0 * size for size in sizes]
    targets[1] += 1.5 * sum(sizes) - sum(targets)
    for name, size, target in zip(names, sizes, targets, strict=True):
        source_rows = [row for row in plan if row["source"] == name]
        assert {(row["source_size"], row["target"]) for row in source_rows} == {
            (size, target)
        }
        assert sum(row["taken"] for row in source_rows) == pytest.approx(
            target, abs=5 * recipe.block_words
        )


def test_edge_case_documents_are_planned_and_repeated_in_full(spark):
    docs = create_corpus(spark, [*EDGE_CASE_DOCUMENTS, (1, "has no weight", "other")])
    recipe = Recipe({"a": 1, "b": 1, None: 1}, budget=9, max_repeats=2, block_words=1)
    allocations = Counter(rows(plan_mix(docs, recipe).select("doc_id", "taken")))
    doubled_sizes = [
        (row[0], 2 * len(split_words(row[1]))) for row in EDGE_CASE_DOCUMENTS
    ]
    assert allocations == Counter([(1, 0), *doubled_sizes])

    expected = [row for row in records(docs)[:-1] if split_words(row["text"])] * 2
    assert sorted(records(mix_documents(docs, recipe)), key=repr) == sorted(
        expected, key=repr
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(plan_mix(create_corpus(spark, []), STANDARD_MIX)) == []
