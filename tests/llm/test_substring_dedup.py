"""Tests for substring deduplication: chaining, alignment and removal of repeated passages."""

import math
import os
import random
from contextlib import suppress

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter

from regionflow.llm import contexts, substring_dedup
from regionflow.llm.arrays import Words
from regionflow.llm.chaining import (
    Match,
    MatchConfig,
    align_chain,
    collinear_chains,
    edit_distance,
    passage_around,
)
from regionflow.llm.substring_dedup import remove_repeated_passages
from regionflow.session import temporary_settings
from regionflow.workspace import get_shared_folder
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    create_corpus,
    edited,
    generate_words,
    split_words,
)
from tests.support import records, rows

PASSAGE = generate_words(1, 120)
HIDDEN = generate_words(2, 52)
FUZZY_PASSAGE = [
    *edited(PASSAGE, 6, 30)[:55],
    "inserted",
    *PASSAGE[55:85],
    *PASSAGE[87:],
]
TEXTS = {
    10: [*generate_words(3, 20), *PASSAGE, *generate_words(4, 20)],
    11: ["Before:\n", *PASSAGE, "\tafter"],
    12: [*generate_words(5, 7), *FUZZY_PASSAGE, *generate_words(6, 7)],
    13: [*generate_words(7, 30), *PASSAGE[:49]],
    14: [*generate_words(8, 30), *PASSAGE[-50:]],
    15: [*PASSAGE[:55], *generate_words(9, 20), *PASSAGE[60:]],
    16: generate_words(10, 70) * 2,
    20: HIDDEN[:49],
    21: HIDDEN[3:],
    22: HIDDEN,
    23: [*generate_words(11, 5), *HIDDEN],
    999: [LONG_TEXT],
}


@pytest.fixture(scope="module")
def cut(spark):
    documents = [(doc_id, " ".join(words)) for doc_id, words in TEXTS.items()]
    documents += [documents[1], (None, " ".join(PASSAGE)), *EDGE_CASE_DOCUMENTS]
    results = records(remove_repeated_passages(create_corpus(spark, documents)))
    assert len(results) == len(documents)
    return lambda doc_id: [row for row in results if row["doc_id"] == doc_id]


def passages(row: dict) -> list[tuple]:
    return [tuple(passage.values()) for passage in row["passages"]]


def test_removes_exact_passage_from_later_document_and_its_duplicate_row(cut):
    first, second = cut(11)
    assert first == second
    assert passages(first) == [(1, 121, 10, 20, 140, 0)]
    assert first["text"] == "Before:\n after"
    assert (first["n_words"], first["removed_words"]) == (122, 120)


def test_aligns_passage_across_substitutions_insertions_and_deletions(cut):
    assert passages(*cut(12)) == [(7, 126, 10, 20, 140, 5)]


def test_removes_minimum_length_passage_and_keeps_text_between_passages(cut):
    assert passages(*cut(14)) == [(30, 80, 10, 90, 140, 0)]
    assert split_words(cut(15)[0]["text"]) == generate_words(9, 20)


def test_finds_passage_when_all_seeds_first_occur_in_fragments(cut):
    assert cut(23)[0]["removed_words"] == 52


def test_removes_very_long_duplicate_entirely(cut):
    assert (passages(*cut(999)), cut(999)[0]["text"]) == (
        [(0, 30_000, 905, 0, 30_000, 0)],
        "",
    )


def test_preserves_sources_fragments_intra_document_repeats_and_edge_cases(cut):
    unchanged = [
        (doc_id, " ".join(TEXTS[doc_id])) for doc_id in (10, 13, 16, 20, 21, 22)
    ]
    for doc_id, text, *_ in [
        *unchanged,
        *EDGE_CASE_DOCUMENTS,
        (None, " ".join(PASSAGE)),
    ]:
        assert (text or "", []) in [
            (row["text"], row["passages"]) for row in cut(doc_id)
        ]


def test_removes_all_exact_repeats_from_overlapping_excerpts(spark):
    rng = random.Random(5)
    pool = generate_words(12, 700)
    starts = [[rng.randrange(640) for _ in range(3)] for _ in range(60)]
    texts = [
        [w for pos in doc_starts for w in pool[pos : pos + rng.randrange(25, 60)]]
        for doc_starts in starts
    ]
    docs = create_corpus(
        spark, [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    )

    seen, total_repeated = set(), 0
    for row in records(remove_repeated_passages(docs).orderBy("doc_id")):
        words = texts[row["doc_id"]]
        windows = [tuple(words[pos : pos + 50]) for pos in range(len(words) - 49)]
        repeated = {
            pos + i
            for pos, window in enumerate(windows)
            if window in seen
            for i in range(50)
        }
        removed = {pos for start, end, *_ in passages(row) for pos in range(start, end)}
        assert repeated <= removed
        assert split_words(row["text"]) == [
            w for pos, w in enumerate(words) if pos not in removed
        ]
        for start, end, source_id, source_start, source_end, edits in passages(row):
            assert source_id < row["doc_id"]
            assert (
                levenshtein(words[start:end], texts[source_id][source_start:source_end])
                <= edits
            )
        seen.update(windows)
        total_repeated += len(repeated)
    assert total_repeated


def with_random_edits(
    words: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    """Return a copy with random substitutions, insertions or deletions, keeping both end words."""
    copy = list(words)
    for pos in sorted(rng.sample(range(1, len(words) - 1), num_edits), reverse=True):
        new_word = f"new-{rng.random()}"
        copy[pos : pos + 1] = rng.choice([[new_word], [new_word, words[pos]], []])
    return copy


def removed_words(spark, texts: list[list[str]]) -> list[int]:
    docs = create_corpus(
        spark, [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    )
    results = records(remove_repeated_passages(docs))
    return [
        row["removed_words"] for row in sorted(results, key=lambda row: row["doc_id"])
    ]


def test_finds_all_duplicates_within_edit_threshold(spark):
    rng, pairs = random.Random(3), []
    for size, step in [(200, 10), (51, 10), (50, 9), *[(61, 12)] * 20]:
        source = generate_words(100 + len(pairs), size)
        pairs.append((source, edited(source, *range(step - 1, size - 1, step))))
    evenly_edited_lengths = [len(copy) for _, copy in pairs]
    for percent in [2, 4, 6, 8, 10] * 60:
        source = generate_words(
            100 + len(pairs), rng.choice([50, 52, 60, 80, 100, 150])
        )
        pairs.append(
            (source, with_random_edits(source, len(source) * percent // 100, rng))
        )

    removed_counts = removed_words(spark, [text for pair in pairs for text in pair])
    assert not any(removed_counts[::2])
    assert removed_counts[1::2][: len(evenly_edited_lengths)] == evenly_edited_lengths
    for (source, copy), count in zip(pairs, removed_counts[1::2], strict=True):
        if len(copy) >= max(50, 10 * levenshtein(source, copy)):
            assert count >= 50


def test_finds_near_duplicate_when_seeds_first_occur_in_fragments(spark):
    passage = generate_words(20, 80)
    texts = [passage[:49], passage[32:], passage, edited(passage, 40)]
    assert removed_words(spark, texts) == [0, 0, 0, 80]


def test_finds_source_among_many_documents_sharing_a_line(spark):
    line = generate_words(21, 9)
    texts = [
        [*generate_words(1000 + n, 25), *line, *generate_words(2000 + n, 16)]
        for n in range(80)
    ]
    copy = edited(texts[57], 8, 16, 24, 34, 42)
    fragments = [texts[57][:30], texts[57][30:]]
    assert removed_words(spark, [*fragments, *texts, copy]) == [0] * 82 + [50]


def test_documents_sharing_only_a_short_line_are_not_compared(spark, monkeypatch):
    line = generate_words(22, 12)
    compared_ids = set()
    original_contexts = substring_dedup._contexts

    def record_compared_ids(occurrences_df, config):
        compared_ids.update(
            doc_id for (doc_id,) in rows(occurrences_df.select("doc_id"))
        )
        return original_contexts(occurrences_df, config)

    monkeypatch.setattr(substring_dedup, "_contexts", record_compared_ids)
    texts = [
        [*generate_words(1000 + n, 30), *line, *generate_words(2000 + n, 30)]
        for n in range(200)
    ]
    assert removed_words(spark, texts) == [0] * 200
    assert not compared_ids


def get_working_file_sizes(spark) -> dict[str, int]:
    """Return the size in bytes of each shuffle file and intermediate table file, keyed by path."""
    block_manager = spark._jsc.sc().env().blockManager().diskBlockManager()
    sizes = {}
    for root in [get_shared_folder(spark), *block_manager.localDirsString()]:
        for path in (
            f"{folder}/{name}" for folder, _, names in os.walk(root) for name in names
        ):
            with suppress(FileNotFoundError):
                sizes[path] = os.path.getsize(path)
    return sizes


def test_disk_usage_is_bounded_with_many_short_quotations(spark, monkeypatch):
    rng = random.Random(9)
    sources = [generate_words(3000 + n, 1000) for n in range(100)]
    texts = [*sources, *(edited(source, 500) for source in sources[:20])]
    for i in range(400):
        quoted = [
            word for source in rng.sample(sources, 12) for word in source[500:508]
        ]
        texts.append([*generate_words(4000 + i, 900), *quoted])
    existing_files = get_working_file_sizes(spark)
    disk_usage = []
    original_write = DataFrameWriter.parquet

    def write_and_measure(*args, **kwargs):
        original_write(*args, **kwargs)
        disk_usage.append(
            sum(
                size
                for path, size in get_working_file_sizes(spark).items()
                if path not in existing_files
            )
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_measure)
    # Simulate a large corpus: disable broadcast joins and let the text size determine the batch size.
    monkeypatch.setattr(substring_dedup, "_LEAST_WAVE_BYTES", 0, raising=False)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert removed_words(spark, texts) == [0] * 100 + [1000] * 20 + [0] * 400
    assert max(disk_usage) < 3 * sum(len(" ".join(words).encode()) for words in texts)


def test_short_quotations_require_no_excerpts_or_extra_batches(spark, monkeypatch):
    batches = []
    original_excerpts = substring_dedup._excerpts

    def record_pairs(texts, chains):
        batches.append(rows(chains.select("doc_id", "source_id")))
        return original_excerpts(texts, chains)

    monkeypatch.setattr(substring_dedup, "_excerpts", record_pairs)
    monkeypatch.setattr(substring_dedup, "_LEAST_WAVE_BYTES", 0)
    sources = [generate_words(3000 + n, 300) for n in range(30)]
    quoting_texts = [
        [*generate_words(100 + n, 60), *source[150:160], *generate_words(n, 60)]
        for n, source in enumerate(sources)
    ]
    assert removed_words(spark, [*sources, *quoting_texts, sources[7]]) == [0] * 60 + [
        300
    ]
    assert batches == [[(60, 7)], []]


def test_removes_all_duplicates_across_multiple_batches(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "_LEAST_WAVE_BYTES", 0)
    sources = [generate_words(3000 + n, 600) for n in range(8)]
    assert removed_words(spark, sources * 3) == [0] * 8 + [600] * 16


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(20, 0.2), MatchConfig(12, 0)]
)
def test_sketch_filter_has_no_false_negatives(spark, matching):
    rng, texts, matches = random.Random(11), [], []
    for i in range(1500):
        pool, seed = generate_words(i, rng.choice([5, 200])), generate_words(
            i, matching.seed_words
        )
        flanks = [
            rng.choices(pool, k=rng.choice([2, 9, 25, 45, 120])) for _ in range(2)
        ]
        edit_rates = [rng.choice([0, 0.05, 0.1, 0.2, 0.9]) for _ in flanks]
        copies = [
            [*generate_words(9000 + i, rng.choice([0, 1, 3, 8])), *edited_flank]
            for flank, rate in zip(flanks, edit_rates, strict=True)
            for edited_flank in [
                with_random_edits(flank, int(rate * (len(flank) - 2)), rng)
            ]
        ]
        # Place some matches at a chunk boundary of a long sketch.
        padding = ["far"] * (rng.randrange(2000, 2100) - len(flanks[0])) * (i % 10 == 0)
        texts += [
            [*padding, *flanks[0][::-1], *seed, *flanks[1]],
            [*copies[0][::-1], *seed, *copies[1]],
        ]
        start = len(copies[0])
        source_start = len(padding) + len(flanks[0])
        matches.append((2 * i + 1, 2 * i, start, source_start, len(seed)))

    docs = create_corpus(
        spark, [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    )
    schema = "doc_id long, source_id long, start int, source_start int, words int"
    matches_df = spark.createDataFrame(matches, schema)
    sketches_df = substring_dedup.build_sketches(docs)
    candidates = set(
        rows(
            substring_dedup.filter_alignment_candidates(
                matches_df, sketches_df, matching
            )
        )
    )
    aligned_matches = {
        (doc_id, source_id, *match)
        for doc_id, source_id, *match in matches
        if align_chain([Match(*match)], texts[doc_id], texts[source_id], matching)
    }
    assert set() < aligned_matches <= candidates < set(matches)


def test_different_texts_sharing_an_id_are_deduplicated_independently(spark):
    unrelated_words = generate_words(25, 130)
    texts = [(1, PASSAGE), (2, [*PASSAGE, "end"]), (2, unrelated_words)]
    docs = create_corpus(spark, [(doc_id, " ".join(words)) for doc_id, words in texts])
    results = records(remove_repeated_passages(docs).where("doc_id = 2"))
    actual = sorted((row["removed_words"], row["text"]) for row in results)
    assert actual == [(0, " ".join(unrelated_words)), (120, "end")]


def find_first_sources(
    texts: list[list[str]], occurrences: list[tuple[int, int]]
) -> dict[tuple, tuple]:
    """Map each ``(doc_id, start)`` occurrence of one seed to its source, omitting unmatched ones."""
    ids, starts = np.array(occurrences).T
    word_hashes = Words.of(pa.array([" ".join(text) for text in texts])).hashes()
    seed_contexts = contexts.contexts_at(
        word_hashes, word_hashes.offsets[ids] + starts, MatchConfig()
    )
    columns = dict.fromkeys(["seed", "row", "column"], np.zeros(len(ids), int))
    columns |= {"doc_id": ids, "start": starts, "context": seed_contexts}
    join_sides = [
        pa.table(columns | {"seeks": [is_probe] * len(ids)})
        for is_probe in (True, False)
    ]
    results = contexts.find_sources(
        pa.concat_tables(join_sides), MatchConfig()
    ).to_pylist()
    return {(row["doc_id"], row["runs"][1]): tuple(row["runs"][::2]) for row in results}


def brute_force_first_sources(
    texts: list[list[str]], occurrences: list[tuple[int, int]]
) -> dict[tuple, tuple]:
    return {
        (doc_id, start): (source_id, source_start)
        for doc_id, start in occurrences
        for source_id, source_start in reversed(occurrences)
        if source_id < doc_id
        and passage_around(
            Match(start, source_start, 0),
            texts[doc_id],
            texts[source_id],
            MatchConfig(),
        )
    }


def test_shared_paragraph_avoids_all_pairs_alignment(monkeypatch):
    paragraph = generate_words(23, 40)
    pair_counts = []
    original_may_align = contexts._may_align

    def count_pairs(*args):
        candidate_mask = original_may_align(*args)
        pair_counts.append(candidate_mask.size)
        return candidate_mask

    monkeypatch.setattr(contexts, "_may_align", count_pairs)
    texts = [
        [*generate_words(1000 + n, 20), *paragraph, *generate_words(2000 + n, 20)]
        for n in range(600)
    ]
    texts.append(edited(texts[400], 18, 61, 70))
    assert find_first_sources(texts, [(n, 20) for n in range(601)]) == {
        (600, 20): (400, 20)
    }
    assert sum(pair_counts) < len(texts)


@pytest.mark.parametrize("vocabulary, stutter", [(4, 1), (3000, 1), (4, 30), (40, 30)])
def test_selects_first_source_that_aligns(vocabulary, stutter):
    rng = random.Random(7)
    pool = generate_words(24, vocabulary)

    def sample_words(count: int) -> list[str]:
        words = rng.choices(pool, k=count)
        return [word for word in words for _ in range(rng.randint(1, stutter))][:count]

    seed = sample_words(6)
    flanks = [
        [sample_words(rng.randrange(12, 80)) for _ in range(2)] for _ in range(12)
    ]
    edited_flanks = [
        [
            with_random_edits(flank, rng.randrange(6), rng)
            for flank in rng.choice(flanks)
        ]
        for _ in range(40)
    ]
    texts = [[*prefix, *seed, *suffix] for prefix, suffix in edited_flanks]
    occurrences = [
        (doc_id, len(prefix)) for doc_id, (prefix, _) in enumerate(edited_flanks)
    ]
    assert (
        find_first_sources(texts, occurrences)
        == brute_force_first_sources(texts, occurrences)
        != {}
    )


def test_finds_first_source_for_each_position_in_repeated_word_run():
    # Synthetic low-quality text: a few words, each repeated many times.
    rng = random.Random(8)
    runs = [[rng.choice("ab"), "w", rng.choice("abc")] for _ in range(9)]
    texts = [
        [word for word in run_words for _ in range(rng.randrange(7, 32))]
        for run_words in runs
    ]
    occurrences = [
        (doc_id, start)
        for doc_id, text in enumerate(texts)
        for start in range(len(text))
        if text[start : start + 6] == ["w"] * 6
    ]
    assert (
        find_first_sources(texts, occurrences)
        == brute_force_first_sources(texts, occurrences)
        != {}
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(remove_repeated_passages(create_corpus(spark, []))) == []


def test_chains_are_collinear_and_split_at_long_gaps():
    collinear = [Match(0, 100, 20), Match(22, 121, 15), Match(60, 160, 30)]
    crossing = Match(40, 0, 12)
    distant = Match(400, 500, 40)
    chains = collinear_chains([distant, crossing, *collinear], MatchConfig())
    assert chains == [collinear, [distant], [crossing]]


def levenshtein(left, right) -> int:
    row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_item in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_item != right_item),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.text("abc", max_size=9), st.text("abc", max_size=9), st.integers(0, 9))
def test_bounded_edit_distance_matches_levenshtein(left, right, max_edits):
    expected = levenshtein(left, right)
    assert edit_distance(left, right, max_edits) == (
        expected if expected <= max_edits else math.inf
    )
