"""Test incremental tables with replayed batches, late-arriving data, failures and restarts."""

import random
import shutil
from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from regionflow.plans.ads_table import AdsTable, upsert_ads, write_ad_history
from regionflow.plans.flow_history import backfill_flows
from regionflow.plans.town_routes import merge_deliveries, open_town_routes
from regionflow.queries import sql_for
from regionflow.sources.keyed_table import KeyedTable
from regionflow.sources.sighting_log import log_new_sightings
from regionflow.sources.tables import Tables
from tests.support import (
    SimulatedJobFailure,
    assert_frames_equal,
    create_input_df,
    rows,
    stop_at_commit,
)


def open_counts_table(spark, path, **table_options):
    return KeyedTable(
        spark, path, "key bigint, amount bigint", ["key"], **table_options
    )


def ones(spark, start, end):
    return spark.range(start, end, numPartitions=1).selectExpr(
        "id AS key", "1L AS amount"
    )


def add_up(amounts):
    return amounts.groupBy("key").agg(F.sum("amount").alias("amount"))


def list_parquet_files(directory):
    return set(Path(directory).rglob("*.parquet"))


def test_batches_are_idempotent_and_superseded_folders_are_safe_to_delete(
    spark, out_dir
):
    table_options = {"partitions": 2, "max_live_versions": 2}
    expected = Counter()
    for start in range(6):
        table, keys = open_counts_table(spark, out_dir, **table_options), range(
            start, start + 5
        )
        for _ in range(2):
            if start == 4:
                table.upsert("from-4", ones(spark, keys.start, keys.stop))
            else:
                table.merge(f"from-{start}", ones(spark, keys.start, keys.stop), add_up)
        expected.update({key: 1 - expected[key] if start == 4 else 1 for key in keys})
        assert dict(rows(table.read())) == expected
    assert table.batches == [f"from-{start}" for start in range(6)]

    assert len(table.superseded_folders()) >= 4
    for folder in table.superseded_folders():
        shutil.rmtree(folder)
    reopened = open_counts_table(spark, out_dir, partitions=5)
    assert reopened.superseded_folders() == []
    assert (
        dict(rows(reopened.read(matching=ones(spark, 0, 99).select("key")))) == expected
    )


def test_single_key_batch_reads_and_rewrites_only_affected_partition(spark, out_dir):
    table = open_counts_table(spark, out_dir, max_live_versions=2)
    single_key_df = ones(spark, 7, 8)
    table.merge("many", ones(spark, 0, 800), add_up)
    [partition_file] = table.read(matching=single_key_df.select("key")).inputFiles()
    partition_amounts = dict(rows(spark.read.parquet(partition_file)))
    # Corrupt the other partitions so that reading any of them fails the test.
    for file in list_parquet_files(out_dir):
        if not partition_file.endswith(str(file)):
            file.write_bytes(b"unreadable")

    for label, expected in (("changes", {7: 2}), ("whole", partition_amounts | {7: 3})):
        files_before = list_parquet_files(out_dir)
        table.merge(label, single_key_df, add_up)
        [new_file] = list_parquet_files(out_dir) - files_before
        assert dict(rows(spark.read.parquet(str(new_file)))) == expected
    assert len(partition_amounts) < 200


def test_sighting_deduplication_reads_only_matching_date_partitions(spark, out_dir):
    def log_batch(label, committed_batches, day, sighting_ids):
        input_rows = [
            {"sighting_id": sighting_id, "landed_at": datetime(2026, 4, day)}
            for sighting_id in sighting_ids
        ]
        sightings = create_input_df(spark, "job_postings", input_rows).select(
            "sighting_id", "landed_at"
        )
        return [
            row[0]
            for row in rows(
                log_new_sightings(sightings, out_dir, label, committed_batches)
            )
        ]

    assert log_batch("a", [], 1, [1, 1]) == [1] and log_batch("b", ["a"], 2, [2]) == [2]
    [first_day_file] = list_parquet_files(f"{out_dir}/days/landed_on=2026-04-01")
    first_day_file.write_bytes(b"corrupted on purpose")
    assert log_batch("c", ["a", "b"], 2, [2, 3]) == [3]


def test_write_ad_history_overwrites_existing_table(spark, awkward, out_dir):
    postings = Tables(spark, awkward.path)["job_postings"]
    write_ad_history(postings.withColumn("title", F.lit("earlier")), out_dir)
    write_ad_history(postings, out_dir)
    history_df = spark.read.parquet(f"{out_dir}/ad_history")
    assert_frames_equal(history_df, awkward.sql(sql_for("ad_change_history")))


def test_late_arriving_data_recomputes_only_affected_days(spark, out_dir):
    def run_backfill(posting_days, deliveries):
        postings = [
            {"state": "B", "title": "", "fetched_at": datetime(2026, 4, d)}
            for d in posting_days
        ]
        route = {"state_of_last_residence": "A", "state_of_enumeration": "B"}
        moves = [
            {
                **route,
                "reason_for_migration": "work",
                "persons": n,
                "received_on": date(2026, 4, d),
            }
            for d, n in deliveries
        ]
        tables = create_input_df(spark, "job_postings", postings), create_input_df(
            spark, "migration_records", moves
        )
        history_df = backfill_flows(*tables, out_dir)
        return rows(history_df.selectExpr("day(day)", "migrants", "dest_job_openings"))

    assert run_backfill([1, 2, 3, 4], [(1, 10)]) == [
        (day, 10, 1) for day in (1, 2, 3, 4)
    ]
    files_before = list_parquet_files(f"{out_dir}/flow_history")
    updated_rows = run_backfill([1, 1, 2, 3, 4], [(1, 10), (3, 5)])
    assert updated_rows == [(1, 10, 2), (2, 10, 1), (3, 15, 1), (4, 15, 1)]
    [unchanged_file] = files_before & list_parquet_files(f"{out_dir}/flow_history")
    assert unchanged_file.parent.name == "day=2026-04-02"
    assert run_backfill([1, 1, 2, 3], [(3, 5)]) == [(3, 5, 1)]


def test_batch_without_success_marker_is_ignored(spark, out_dir):
    writer = ones(spark, 0, 9).write
    no_marker_writer = writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    no_marker_writer.parquet(
        f"{out_dir}/version=0/kind=changes/parts=8/batch=first/part=0/whole=false"
    )
    table = open_counts_table(spark, out_dir)
    assert table.batches == [] and table.read().isEmpty()
    table.upsert("first", ones(spark, 0, 1))
    assert rows(open_counts_table(spark, out_dir).read()) == [(0, 1)]


def test_rejects_path_traversal_in_batch_label(spark, out_dir):
    with pytest.raises(ValueError, match="folder name"):
        open_counts_table(spark, out_dir).upsert("../other", ones(spark, 0, 1))


def test_ads_merge_is_independent_of_batch_boundaries(spark, awkward, out_dir):
    sightings = awkward.records("job_postings")
    random.Random(2).shuffle(sightings)
    overlapping_chunks = (sightings[:400], sightings[300:], sightings[::7])
    first, second, third = (
        create_input_df(spark, "job_postings", chunk) for chunk in overlapping_chunks
    )
    AdsTable(spark, out_dir).merge("first", first)
    # This batch fails after logging its sightings; an overlapping batch commits before the retry.
    with stop_at_commit(1), pytest.raises(SimulatedJobFailure):
        AdsTable(spark, out_dir).merge("second", second)
    table = AdsTable(spark, out_dir)
    for label, batch in (("third", third), ("second", second), ("first", first)):
        table.merge(label, batch)

    assert_frames_equal(table.read(), awkward.sql(sql_for("ads_upsert")))
    ids_without_url = {(row["sighting_id"],) for row in sightings if not row["url"]}
    assert rows(table.set_aside().select("sighting_id")) == sorted(ids_without_url)


def test_upsert_ads_resumes_from_first_uncommitted_week(spark, awkward, out_dir):
    postings = Tables(spark, awkward.path)["job_postings"]
    with stop_at_commit(3), pytest.raises(SimulatedJobFailure):
        upsert_ads(postings, out_dir, period="week")
    committed_files = list_parquet_files(f"{out_dir}/ads")
    assert len(AdsTable(spark, out_dir).batches) == 2

    assert_frames_equal(
        upsert_ads(postings, out_dir, period="week"), awkward.sql(sql_for("ads_upsert"))
    )
    assert committed_files < list_parquet_files(f"{out_dir}/ads")


def test_deliveries_are_merged_exactly_once(spark, awkward, out_dir):
    moves = Tables(spark, awkward.path)["migration_records"]
    with stop_at_commit(2), pytest.raises(SimulatedJobFailure):
        merge_deliveries(moves, out_dir)
    assert open_town_routes(spark, out_dir).batches == ["2026-03-09"]
    for _ in range(2):
        assert_frames_equal(
            merge_deliveries(moves, out_dir), awkward.sql(sql_for("town_routes_merge"))
        )
    assert open_town_routes(spark, out_dir).batches == [
        "2026-03-09",
        "2026-04-12",
        "2026-04-13",
    ]


def test_backfill_adds_missing_days_and_recomputes_only_requested_days(
    spark, awkward, out_dir
):
    tables = Tables(spark, awkward.path)
    postings = tables["job_postings"]
    moves = tables["migration_records"]
    history_path = f"{out_dir}/flow_history"

    backfill_flows(postings.where("month(fetched_at) = 3"), moves, out_dir)
    march_files = list_parquet_files(history_path)
    expected = awkward.sql(sql_for("daily_flows_backfill"))
    assert_frames_equal(backfill_flows(postings, moves, out_dir), expected)
    all_files = list_parquet_files(history_path)
    assert march_files and march_files < all_files
    assert_frames_equal(backfill_flows(postings, moves, out_dir), expected)
    assert list_parquet_files(history_path) == all_files

    # In-place corrections do not change the row count, so only an explicit redo picks them up.
    day = date(2026, 4, 12)
    recomputed_df = backfill_flows(
        postings, moves.withColumn("persons", F.lit(0)), out_dir, redo=[day]
    )
    assert rows(recomputed_df.where(F.col("day") != day)) == [
        r for r in rows(expected) if r[0] != day
    ]
    assert rows(
        recomputed_df.where(F.col("day") == day).select("migrants").distinct()
    ) == [(0,)]
