"""Tests for the quality rules against a Python reference and labelled data."""

import random
from collections import Counter

from regionflow.llm import queries
from regionflow.llm.quality import Rule, evaluate_quality
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    create_corpus,
    generate_words,
    split_words,
)
from tests.support import get_physical_plan, records, rows

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def expected_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated = {
        start + i
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for i in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices("aab#  \n\n\r", k=length)) for length in range(120)]
    documents = [*enumerate(texts), *EDGE_CASE_DOCUMENTS, (1000, "la " * 50_000)]
    result_df = evaluate_quality(create_corpus(spark, documents)).select(
        "doc_id", *COUNT_COLUMNS
    )
    assert Counter(rows(result_df)) == Counter(
        (row[0], *expected_counts(row[1])) for row in documents
    )


def test_each_quality_defect_fails_only_its_rule(spark):
    lines = [f"the {' '.join(generate_words(seed, 5))}" for seed in range(12)]
    valid_text = "\n".join(lines)
    cases = {
        valid_text: [],
        "\n".join(lines[:8]): ["too_short"],
        " ".join(lines * 2): ["repetitive"],
        valid_text + " " + "y" * 500: ["word_length"],
        valid_text.replace("the ", "the #"): ["symbols"],
        valid_text.replace("the ", "thy "): ["few_stop_words"],
        valid_text.upper(): ["capitals"],
        valid_text.replace(" ", "\n", 30): ["short_lines"],
        valid_text.replace("the ", "- the "): ["bullet_lines"],
        valid_text.replace("\n", "...\r\n"): ["cut_off_lines"],
    }
    actual = records(
        evaluate_quality(create_corpus(spark, list(enumerate(cases)))).orderBy("doc_id")
    )
    assert [row["failed_rules"] for row in actual] == list(cases.values())
    assert [row["doc_id"] for row in actual if row["kept"]] == [0]


def test_boundary_value_and_zero_denominator_pass(spark):
    rule = Rule("symbols", "n_symbols", per="n_words", at_least=0.5, at_most=0.5)
    result_df = evaluate_quality(
        create_corpus(spark, [(1, "a #"), (2, "a b #"), (3, "#"), (4, None)]), [rule]
    )
    assert rows(result_df.select("doc_id", "kept")) == [
        (1, True),
        (2, False),
        (3, False),
        (4, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(evaluate_quality(create_corpus(spark, []))) == []


def test_plan_is_single_pass_without_shuffles_or_python_udfs(spark, sample):
    plan = get_physical_plan(
        evaluate_quality(spark.read.parquet(f"{sample.path}/documents.parquet"))
    )
    assert not any(operator in plan for operator in ("Exchange", "Python", "Arrow"))
    assert plan.count("regexp_extract_all") == 1


def test_quality_filter_agrees_with_labels(spark, sample):
    labels = {row["doc_id"]: row["quality"] for row in sample.records("labels")}
    actual = records(queries.quality_rules(spark, sample.path))
    labelled = [
        row for row in actual if row["doc_id"] in labels and row["n_words"] >= 50
    ]
    assert (
        sum(row["kept"] == labels[row["doc_id"]] for row in labelled)
        >= 0.98 * len(labelled)
        > 0
    )
    assert not any(row["kept"] and row["base_failed"] for row in actual)
