"""Tests for census loading and validation. All file contents, valid or malformed, are synthetic."""

import csv
import io
import random
from datetime import datetime

import pytest

from regionflow.operators import census
from regionflow.plans.ingest import load_census, validate_census_records
from regionflow.schemas import MOVES, TABLES, MissingColumnsError
from regionflow.session import temporary_settings
from regionflow.sources.census_table import (
    UnusableCensusError,
    load_migration,
    read_migration_csv,
)
from regionflow.sources.fallback import MissingSourceError
from regionflow.sources.tables import Tables
from tests.awkward import CENSUS_FILES, HEADER
from tests.support import with_scan_counter, create_input_df, records, rows


@pytest.fixture
def census_file(tmp_path):
    def write(content: str) -> str:
        file = tmp_path / "census.csv"
        file.write_bytes(content.encode())
        return str(file)

    return write


@pytest.mark.parametrize("lines_of", [census.census_lines, census.stored_census_lines])
def test_python_csv_output_round_trips(spark, lines_of):
    rng = random.Random(1)
    files, expected = [], []
    for file_id in range(30):
        buffer = io.StringIO()
        writer = csv.DictWriter(
            buffer,
            rng.sample(MOVES.names, len(MOVES.names)),
            quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
            lineterminator=rng.choice(["\n", "\r\n"]),
        )
        writer.writeheader()
        for _ in range(rng.randrange(20)):
            states = [
                "".join(rng.choices('aé ,"\n\\', k=rng.randrange(1, 6)))
                for _ in range(2)
            ]
            move = (*states, "Work", rng.randrange(-9, 10**12), None, 3)
            writer.writerow(dict(zip(MOVES.names, move, strict=True)))
            expected.append((file_id, *move))
        files.append(
            {
                "file_id": file_id,
                "received_at": datetime.min,
                "content": buffer.getvalue(),
            }
        )

    # About half of the files exceed the size threshold, so their records are repartitioned.
    lines = lines_of(
        create_input_df(spark, "census_files", files), large_file_bytes=500
    )
    rejected = census.rejected_files(census.census_verdicts(lines))
    assert rows(census.census_moves(lines, rejected)) == sorted(expected)


def test_invalid_files_are_quarantined_with_reason(spark, awkward, out_dir):
    moves = load_census(Tables(spark, awkward.path)["census_files"], out_dir)
    rejected = records(
        spark.read.parquet(f"{out_dir}/rejected_files").orderBy("file_id")
    )
    reasons = ["empty"] * 3 + ["malformed"] * 2 + ["duplicate_header", "missing_column"]
    assert [file["reason"] for file in rejected] == reasons + ["bad_persons"] * 3
    assert [file["content"] for file in rejected] == CENSUS_FILES[6:]
    assert moves.where("file_id >= 6").isEmpty()


@pytest.mark.parametrize("large_file_bytes", [-1, 80, census.LARGE_FILE_BYTES])
def test_materializing_lines_scans_once_for_any_file_size(
    spark, awkward, large_file_bytes
):
    input_df = Tables(spark, awkward.path)["census_files"]
    files, scan_count = with_scan_counter(input_df)
    lines = census.stored_census_lines(files, large_file_bytes)
    assert rows(lines) == rows(census.census_lines(input_df))
    assert scan_count() == 1


def test_large_quoted_file_is_fully_parsed(spark):
    content = f'{HEADER}\n"{'"",' * 50_000}",B,1\n' + '"A","B","2"\n' * 50_000
    files = create_input_df(spark, "census_files", [{"file_id": 1, "content": content}])
    [result] = records(census.census_verdicts(census.census_lines(files)))
    assert (result["verdict"], result["records"]) == ("ok", 50_001)


def test_validation_passes_or_quarantines_every_record(spark, awkward, out_dir):
    tables = Tables(spark, awkward.path)
    input_df = tables["migration_records"]
    validate_census_records(input_df, tables["search_states"], tables["towns"], out_dir)
    passed, quarantined = (
        spark.read.parquet(f"{out_dir}/records/result={name}")
        for name in ("passed", "quarantined")
    )
    assert rows(
        passed.union(quarantined).select(*TABLES["migration_records"].names)
    ) == rows(input_df)
    assert passed.where("persons IS NULL OR persons < 0").isEmpty()
    for record in records(quarantined):
        assert ("missing_persons" in record["failed_checks"]) == (
            record["persons"] is None
        )


def test_csv_reader_normalizes_headers_and_parses_integers(spark, census_file):
    path = census_file(
        f'﻿{HEADER},No.  Of,Males\r\n"A\nB",NA,12.0,1,x\r\n\r\n C,D,N/A\r\n'
    )
    df = read_migration_csv(spark, path)
    assert df.columns[1:] == ["state_of_enumeration", "persons", "no.__of", "males"]
    assert rows(df) == [("A\nB", None, 12, "1", None), (" C", "D", None, None, None)]


@pytest.mark.parametrize(
    ("content", "error", "message"),
    [
        (f"{HEADER},persons\nA,B,1,1", ValueError, "several headers stand for persons"),
        ("persons\n1", MissingColumnsError, "state_of_enumeration"),
        (
            f'{HEADER}\nA,B,"1,200"',
            UnusableCensusError,
            "persons is not a whole number: 1,200",
        ),
        (
            f"{HEADER}\nA,B,1\nA,C,4,750\nB,A,2",
            UnusableCensusError,
            "malformed: a record",
        ),
        (
            f'{HEADER}\nA,B,1\n"A,C,4\nB,A,2\nB,C,3',
            UnusableCensusError,
            "malformed: a quote",
        ),
        (f"{HEADER}\nA,B,1\n{HEADER}", UnusableCensusError, "bad_persons"),
        ("\r\n", UnusableCensusError, "empty"),
    ],
)
def test_invalid_census_file_raises(spark, census_file, content, error, message):
    with pytest.raises(error, match=message):
        read_migration_csv(spark, census_file(content))


@pytest.mark.parametrize(
    "alphabet", ['aé ,"', 'aé ,"\n\r'], ids=["one_line", "several_lines"]
)
def test_large_file_is_read_losslessly_in_parallel(spark, census_file, alphabet):
    rng, buffer = random.Random(2), io.StringIO()
    names = ["".join(rng.choices(alphabet, k=rng.randrange(1, 9))) for _ in range(3000)]
    expected = [(names[i], names[-i], i) for i in range(len(names))]
    csv.writer(buffer).writerows(expected)
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        df = read_migration_csv(spark, census_file(f"{HEADER}\n{buffer.getvalue()}"))
    assert rows(df) == sorted(expected)
    assert "\n" in alphabet or len(df.inputFiles()) > 2


def test_fallback_is_used_only_when_file_is_missing(spark, census_file, out_dir):
    routes = create_input_df(
        spark, "fallback_routes", [{"origin": "A", "destination": "B", "persons": 7}]
    )
    assert rows(load_migration(spark, out_dir, routes)) == [
        ("A", "B", 7, "work/employment")
    ]
    assert load_migration(spark, census_file(HEADER), routes).isEmpty()
    with pytest.raises(MissingSourceError):
        load_migration(spark, out_dir)
