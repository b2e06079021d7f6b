"""Test the single-site daily job and the CLI."""

import json
from datetime import datetime

import pytest

from regionflow.cli import main
from regionflow.plans.site import SiteSources, refresh_site
from regionflow.queries import named_queries, run_query
from regionflow.sources.board import RecordedBoard
from regionflow.sources.fallback import MissingSourceError
from tests import brute_force
from tests.support import create_input_df, rows

PAGE = (
    "<b>Draft data</b>\r\n<script>\nconst STATE_COORDS_PROJ = {};\n</script> \U0001f5fa"
)


@pytest.fixture
def census_path(tmp_path):
    file = tmp_path / "census.csv"
    file.write_text(
        "State Of Last Residence,State Of Enumeration,Persons\nA,B,30\nB,A,4\n"
    )
    return str(file)


@pytest.fixture
def command(spark, monkeypatch):
    """Return a function that runs the CLI with the test SparkSession."""
    monkeypatch.setattr("regionflow.cli.build_session", lambda cores: spark)
    return lambda *args: main([str(arg) for arg in args])


def test_refreshes_site_from_job_board(spark, census_path, out_dir):
    responses = [
        {
            "run_id": 7,
            "state": state,
            "page": 1,
            "status": 200,
            "body": '{"results": [{}, {}]}',
        }
        for state in "BC"
    ]
    board = RecordedBoard(create_input_df(spark, "api_pages", responses))
    sources = SiteSources(["A", "B", "B"], board, census_path, max_pages=2)
    summary = refresh_site(spark, sources, out_dir, datetime(2026, 5, 1), run_id=7)
    assert rows(summary) == [(2, 2, 34, 2)]


def test_refresh_without_board_or_fallback_raises(spark, census_path, out_dir):
    with pytest.raises(MissingSourceError, match="job board"):
        refresh_site(
            spark,
            SiteSources(["A"], None, census_path),
            out_dir,
            datetime.min,
            run_id=1,
        )


def test_cli_rejects_endpoint_without_regions(command, census_path, out_dir):
    board_args = ["--endpoint", "https://board.example/search"]
    with pytest.raises(SystemExit):
        command("refresh", "--out", out_dir, "--census", census_path, *board_args)


def test_publish_after_refresh_is_idempotent(command, census_path, tmp_path):
    postings_path = tmp_path / "postings.csv"
    pages_dir = tmp_path / "pages"
    output_dir = tmp_path / "my site"
    header = "title,company,location,state,category,salary_min,salary_max,created,url"
    postings_path.write_text(f"{header}\nClerk,,,B,Office,,,,\nCook,,,B,Food,,,,\n")
    pages_dir.mkdir()
    (pages_dir / "front page.html").write_bytes(PAGE.encode())

    site_args = ["--out", output_dir, "--as-of", "2026-08-22T20:46"]
    command(
        "refresh",
        *site_args,
        "--census",
        census_path,
        "--fallback-postings",
        postings_path,
    )
    command(
        "publish", *site_args, "--pages", pages_dir, "--initial-badge", "Draft data"
    )
    html = (output_dir / "site" / "front page.html").read_bytes().decode()
    command("publish", *site_args, "--pages", output_dir / "site")

    [report_file] = (output_dir / "report").rglob("*.json")
    report = json.loads(report_file.read_text())
    assert report["migration_flows"][0]["migration_pressure"] == 10.0
    dated_page = PAGE.replace("Draft data", "Live · Updated 23 Aug 2026")
    _, expected = brute_force.expected_publish_result(
        dated_page, report, datetime(2026, 8, 22, 20, 46)
    )
    assert brute_force.normalize_json_payloads(html) == expected
    assert {
        file.name: file.read_bytes().decode()
        for file in (output_dir / "site").iterdir()
    } == {
        "front page.html": html,
        "last_updated.txt": "23 Aug 2026, 02:16 IST",
    }


@pytest.mark.parametrize("name", ["top_routes", "build_flows"])
def test_query_command_writes_result(spark, command, awkward, out_dir, name):
    command("query", name, "--tables", awkward.path, "--out", out_dir)
    expected = run_query(name, spark, awkward.path)
    assert rows(spark.read.parquet(f"{out_dir}/result")) == rows(expected)


def test_list_command_prints_all_queries_with_descriptions(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == sorted(named_queries())
    assert all(line.endswith(".") for line in lines)
