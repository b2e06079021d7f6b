"""Property-based tests comparing the batch helpers with pure Python equivalents."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from regionflow.llm.arrays import (
    HashIndex,
    Ragged,
    Words,
    distinct_per_row,
    slice_batches,
)
from tests.llm.support import split_words

deterministic_settings = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)
PARTS = st.sampled_from(["a", "é", "\0", "b" * 7, "c" * 31, " ", "\n", "\x1c"])
TEXTS = st.lists(st.lists(PARTS, max_size=12).map("".join), max_size=6)
ROWS = st.lists(st.lists(st.integers(-5, 5), max_size=6), max_size=6)


def to_ragged(rows: list[list[int]]) -> Ragged:
    return Ragged.of_lists(pa.array(rows, pa.list_(pa.int64())))


@deterministic_settings
@given(TEXTS)
def test_word_hashes_match_iff_words_match(texts):
    hashes = Words.of(pa.array(["sliced off", *texts])[1:]).hashes()
    assert hashes.sizes.tolist() == [len(split_words(text)) for text in texts]
    words = split_words(" ".join(texts))
    pairs = set(zip(words, hashes.values.tolist(), strict=True))
    assert len(pairs) == len(set(words)) == len(set(hashes.values))


@deterministic_settings
@given(TEXTS, st.integers(1, 50))
def test_slice_batches_preserves_rows_and_order(texts, limit):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    assert [
        text.as_py()
        for chunk in slice_batches([batch], limit=limit)
        for text in chunk["text"]
    ] == texts


@deterministic_settings
@given(ROWS)
def test_counts_distinct_values_per_row(rows):
    distinct, counts = distinct_per_row(to_ragged(rows))
    assert distinct.to_lists().to_pylist() == [sorted(set(row)) for row in rows]
    assert counts.tolist() == [
        n for row in rows for _, n in sorted(Counter(row).items())
    ]


@deterministic_settings
@given(ROWS, st.sets(st.integers(-5, 5)))
def test_hash_index_returns_positions_of_known_hashes_only(rows, known_hashes):
    positions = HashIndex.of(np.array(list(known_hashes), np.int64)).numbers_in(
        to_ragged(rows)
    )
    expected = [
        [sorted(known_hashes).index(value) for value in row if value in known_hashes]
        for row in rows
    ]
    assert positions.to_lists().to_pylist() == expected
