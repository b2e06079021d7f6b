"""Tests for exact deduplication."""

import pytest
from pyspark.sql import functions as F

from regionflow.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    sha256,
)
from tests.llm.support import LONG_TEXT, create_corpus
from tests.support import records, rows

DOCUMENTS = [
    (1, "aa", "first"),
    (2, "aa", "second"),
    (None, "aa"),
    (3, "Aa"),
    (4, ""),
    (5, None),
    (6, LONG_TEXT),
    (7, LONG_TEXT),
    (8, LONG_TEXT[:-1] + "!"),
    (9, "twice", "x"),
    (9, "twice", "y"),
    (None, "alone"),
]


@pytest.mark.parametrize("digest", [sha256, F.length], ids=["sha256", "colliding"])
def test_keeps_max_id_per_text_regardless_of_hash_collisions(spark, digest):
    result = find_exact_duplicates(create_corpus(spark, DOCUMENTS), digest=digest).drop(
        "digest"
    )
    assert rows(result) == [
        (None, None, 1, True),
        (None, 2, 3, False),
        (1, 2, 3, False),
        (2, 2, 3, True),
        (3, 3, 1, True),
        (4, 5, 2, False),
        (5, 5, 2, True),
        (6, 7, 2, False),
        (7, 7, 2, True),
        (8, 8, 1, True),
        (9, 9, 2, True),
        (9, 9, 2, True),
    ]


def test_drop_duplicates_returns_retained_rows_unchanged(spark):
    docs = create_corpus(spark, DOCUMENTS)
    deduplicated = drop_exact_duplicates(docs, digest=F.length)
    input_records = records(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert records(deduplicated.orderBy("doc_id")) == [
        input_records[i] for i in (11, 1, 3, 5, 7, 8, 10)
    ]


def test_merges_hot_key_across_salts_after_normalization(spark):
    docs = create_corpus(
        spark, [(doc_id, "Hot" if doc_id % 2 else "hot") for doc_id in range(3000)]
    )
    result = find_exact_duplicates(docs, normalise=F.lower, salts=7)
    groups = result.groupBy("keep_id", "group_size", "kept").count()
    assert rows(groups) == [(2999, 3000, False, 2999), (2999, 3000, True, 1)]


def test_empty_input_returns_no_rows(spark):
    empty_df = create_corpus(spark, [])
    assert (
        rows(find_exact_duplicates(empty_df))
        == rows(drop_exact_duplicates(empty_df))
        == []
    )
