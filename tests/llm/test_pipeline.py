"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from regionflow.filesystem import find_paths
from regionflow.llm.shingles import SimilarityConfig
from regionflow.sources.tables import Tables
from regionflow.workspace import materialize, get_shared_folder
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    brute_force_components,
    create_corpus,
    split_words,
)
from tests.support import records, rows


def test_each_stage_transforms_previous_stage_output(spark, sample):
    edge_cases = [(doc_id and -doc_id, *rest) for doc_id, *rest in EDGE_CASE_DOCUMENTS]
    documents = Tables(spark, sample.path)["documents"]
    docs = documents.unionByName(
        create_corpus(spark, edge_cases), allowMissingColumns=True
    )
    results = [records(docs)]
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, sample.path))
        results.append(records(docs))
    input_rows, non_toxic, exact_deduped, near_deduped, mixed, encoded = results
    for before, after in zip(results[:4], results[1:5], strict=True):
        assert set(map(repr, after)) < set(map(repr, before))

    labels = {row["doc_id"]: row["toxic"] for row in sample.records("labels")}
    dropped_ids = {row["doc_id"] for row in input_rows} - {
        row["doc_id"] for row in non_toxic
    }
    dropped_by_label = Counter(labels[doc_id] for doc_id in dropped_ids & labels.keys())
    assert (
        dropped_by_label[1] >= sum(labels.values()) / 2
        and dropped_by_label[0] <= len(labels) / 100
    )

    assert sorted(row["text"] or "" for row in exact_deduped) == sorted(
        {r["text"] or "" for r in non_toxic}
    )
    components = brute_force_components(
        [(row["doc_id"], row["text"]) for row in exact_deduped], SimilarityConfig()
    )
    assert Counter(row["doc_id"] for row in near_deduped) == Counter(
        {row[2] for row in components}
    )

    words_before, words_after = (
        sum(len(split_words(r["text"])) for r in output) for output in results[3:5]
    )
    assert 1.45 < words_after / words_before < 1.55
    copy_counts = Counter(row["doc_id"] for row in mixed)
    assert set(copy_counts.values()) == {1, 2}
    assert (
        Counter(row["doc_id"] for row in encoded if row["round_trips"]) == copy_counts
    )


def test_run_leaves_only_final_output_in_shared_folder(spark, sample):
    table_glob = f"{get_shared_folder(spark)}/*/*"
    existing_paths = set(find_paths(spark, table_glob))
    result_df = corpus_pipeline.run(spark, sample.path)
    assert len(set(find_paths(spark, table_glob)) - existing_paths) == 1
    assert result_df.where("round_trips").count() == result_df.count() > 0


def test_empty_input_returns_no_rows(spark, sample, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(pq.read_table(sample.folder / name).slice(0, 0), tmp_path / name)
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []
