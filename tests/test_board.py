"""Tests for job board pagination and for parsing API responses into postings."""

import json
import uuid
from dataclasses import dataclass, replace
from datetime import datetime
from pathlib import Path
from urllib.parse import parse_qsl, urlsplit

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from regionflow.functions.json_values import is_json_object
from regionflow.operators.postings import load_postings, union_postings
from regionflow.plans.ingest import ingest_postings
from regionflow.plans.refresh import RunInputs, fetch_and_refresh
from regionflow.sources.board import (
    CREDENTIALS,
    HttpBoard,
    RecordedBoard,
    has_credentials,
    redact,
    scan_pages,
)
from regionflow.sources.run_outputs import RunOutputs
from tests.support import (
    with_scan_counter,
    read_csv_records,
    create_input_df,
    records,
    rows,
)

# Fake credentials, used only in tests.
SECRETS = {"app_id": "made-up-id", "app_key": "made up/key"}


@dataclass(frozen=True)
class ScriptedTransport:
    """Fake transport that responds by state and page, and logs each request as a file in ``log``."""

    log: Path
    stop_at: int | None = None

    def __call__(self, url: str, timeout: float) -> tuple[int, str]:
        url_parts = urlsplit(url)
        query = dict(parse_qsl(url_parts.query))
        page = int(url_parts.path.rsplit("/", 1)[1])
        log_entry = {**query, "page": page, "timeout": timeout}
        (self.log / uuid.uuid4().hex).write_text(json.dumps(log_entry))
        if len(list(self.log.iterdir())) == self.stop_at:
            raise RuntimeError("stopped for the test")
        match query["where"], page:
            case "slow", 2:
                raise TimeoutError(url)
            case "limited", 2:
                return 429, f"too many requests for {url}"
            case "broken", 1:
                return 200, "<html>"
            case "small & quiet", 3:
                return 200, '{"results": []}'
        return 200, '{"results": [{"title": "Clerk"}]}'

    def requests(self) -> list[dict]:
        return [json.loads(file.read_text()) for file in self.log.iterdir()]


@pytest.fixture
def board(spark, tmp_path_factory, monkeypatch):
    for name, env_var in CREDENTIALS.items():
        monkeypatch.setitem(spark.sparkContext.environment, env_var, SECRETS[name])
    transport = ScriptedTransport(tmp_path_factory.mktemp("requests"))
    return HttpBoard("https://board.example/search", connections=2, transport=transport)


def searches(spark, *states):
    search_rows = [{"run_id": 1, "state": state} for state in states]
    return create_input_df(spark, "api_pages", search_rows).select("run_id", "state")


def make_response(state, page, body, status=200):
    request = {
        "run_id": 1,
        "state": state,
        "page": page,
        "fetched_at": datetime(2026, 4, 1),
    }
    return {**request, "status": status, "body": body}


def test_each_search_stops_at_first_failed_or_empty_page(spark, board, out_dir):
    searches_df = searches(spark, "big", "slow", "limited", "broken", "small & quiet")
    responses = scan_pages(searches_df, board, out_dir)

    last_pages = responses.where("outcome <> 'ok'")
    assert rows(last_pages.select("state", "page", "status", "outcome")) == [
        ("slow", 2, None, "no_response"),
        ("broken", 1, 200, "bad_body"),
        ("limited", 2, 429, "http_error"),
        ("small & quiet", 3, 200, "empty"),
    ]
    state_counts = load_postings(responses).groupBy("state").count()
    assert rows(state_counts) == [
        ("big", 5),
        ("limited", 1),
        ("slow", 1),
        ("small & quiet", 2),
    ]
    assert len(board.transport.requests()) == responses.count() == 13


def test_credentials_are_sent_but_not_stored(spark, board, out_dir):
    responses = scan_pages(searches(spark, "limited"), board, out_dir)
    expected = {**SECRETS, "results_per_page": "50", "timeout": 10}
    assert all(
        expected.items() <= request.items() for request in board.transport.requests()
    )
    stored = repr(records(responses))
    assert "too many requests" in stored and "made" not in stored


def test_resumed_scan_does_not_repeat_requests(spark, board, out_dir):
    scan_pages(searches(spark, "big", "slow"), board, out_dir, max_pages=2)
    responses = scan_pages(searches(spark, "big", "slow", "broken"), board, out_dir)
    requests = sorted(
        (request["where"], request["page"]) for request in board.transport.requests()
    )
    assert requests == rows(responses.select("state", "page"))
    assert len(set(requests)) == len(requests) == 8


def test_interrupted_scan_repeats_at_most_one_batch(spark, board, out_dir):
    searches_df = searches(spark, *[f"state {i}" for i in range(20)])
    failing_transport = replace(board.transport, stop_at=19)
    board = replace(
        board, connections=1, requests_per_commit=5, transport=failing_transport
    )
    with pytest.raises(Exception, match="stopped for the test"):
        scan_pages(searches_df, board, out_dir, max_pages=1)
    assert rows(
        scan_pages(searches_df, board, out_dir, max_pages=1)["run_id", "state"]
    ) == rows(searches_df)
    assert 20 < len(board.transport.requests()) < 30


def test_refresh_uses_live_responses(spark, board, out_dir):
    run = {
        "run_id": 1,
        "site_id": 1,
        "started_at": datetime(2026, 4, 1),
        "has_credentials": True,
    }
    route = {"origin": "big", "destination": "slow", "persons": 7}
    inputs = RunInputs(
        create_input_df(spark, "refresh_runs", [run]),
        create_input_df(spark, "api_pages", []),
        create_input_df(spark, "census_files", []),
        fallback_routes=create_input_df(spark, "fallback_routes", [route]),
    )
    requested_states = [
        {"state": state, "requested": True} for state in ("big", "slow")
    ]
    states = create_input_df(spark, "search_states", requested_states)
    run_summary = fetch_and_refresh(inputs, states, board, RunOutputs(out_dir))
    fetched_runs = run_summary.where("last_fetched_at IS NOT NULL").drop(
        "last_fetched_at"
    )
    assert rows(fetched_runs) == [(1, 7, 1, None, 6, 1, 7, 1)]


def test_replay_and_ingest_each_scan_responses_once(spark, tmp_path):
    responses = [make_response("A", page, '{"results": [{}]}') for page in range(1, 6)]
    pages, scan_count = with_scan_counter(
        create_input_df(spark, "api_pages", responses)
    )
    assert (
        scan_pages(
            searches(spark, "A"), RecordedBoard(pages), f"{tmp_path}/store"
        ).count()
        == 5
    )
    assert scan_count() == 1
    assert ingest_postings(pages, f"{tmp_path}/out").count() == 5
    assert scan_count() == 2


def test_redaction_preserves_json_numbers_and_handles_escapes():
    # The id and the key are fake.
    body = r'{"salary": 450000, "url": "/ad?id=5000&key=a\/b"}'
    secrets = ["5000", "a/b"]
    expected = {"salary": 450000, "url": "/ad?id=REDACTED&key=REDACTED"}
    assert json.loads(redact(body, secrets)) == expected
    assert (
        redact("unknown id 5000 or key a%2Fb", secrets)
        == "unknown id REDACTED or key REDACTED"
    )


def test_page_with_very_long_string_is_not_treated_as_malformed(spark):
    body = json.dumps(
        {"results": [{"title": "Clerk", "description": "x" * 21_000_000}]}
    )
    pages = create_input_df(
        spark,
        "api_pages",
        [make_response("A", 1, body), make_response("B", 1, body[:-1])],
    )
    assert rows(load_postings(pages).select("state", "title")) == [("A", "Clerk")]


def test_oversized_json_raises_unless_malformed(spark):
    def is_parseable(suffix: str) -> bool:
        padding = F.repeat(F.lit("x"), (F.col("id") + 129 * 2**20).cast("int"))
        text = F.concat(F.lit('{"description": "'), padding, F.lit(suffix))
        return spark.range(1).select(is_json_object(text)).first()[0]

    assert not is_parseable('"')
    with pytest.raises(SparkRuntimeException, match="too large to be read"):
        is_parseable('"}')


def test_both_credentials_are_required(monkeypatch):
    monkeypatch.setenv(CREDENTIALS["app_id"], SECRETS["app_id"])
    monkeypatch.setenv(CREDENTIALS["app_key"], "")
    assert not has_credentials()
    monkeypatch.setenv(CREDENTIALS["app_key"], SECRETS["app_key"])
    assert has_credentials()


def test_non_http_endpoint_is_rejected():
    with pytest.raises(ValueError, match="not an HTTP endpoint"):
        HttpBoard("file:///board")


def test_defaults_apply_only_to_missing_keys(spark):
    results = [
        {},
        {
            "title": None,
            "company": None,
            "category": {"label": None},
            "salary_min": "9",
        },
    ]
    pages = create_input_df(
        spark, "api_pages", [make_response("A", 1, json.dumps({"results": results}))]
    )
    postings = load_postings(pages).select("title", "company", "category", "salary_min")
    assert rows(postings) == [(None, "", None, None), ("", "", "Other", 0.0)]
    assert (
        union_postings(postings, postings.select(*postings.columns[::-1])).count() == 4
    )


def test_duplicate_json_key_keeps_last_value(spark):
    body = '{"results": [{"title": "first", "title": "last"}]}'
    pages = create_input_df(spark, "api_pages", [make_response("A", 1, body)])
    assert rows(load_postings(pages).select("title")) == [("last",)]


def test_ingest_reports_failures_and_overwrites_csv(spark, out_dir):
    body = '{"results": [{"title": "Clerk, senior"}]}'
    responses = [
        make_response("A", 1, body),
        make_response("A", 2, body, 503),
        make_response("A", 3, body),
    ]
    pages = create_input_df(
        spark, "api_pages", [*responses, *responses, make_response("B", 1, body)]
    )
    for _ in range(2):
        ingest_postings(pages, out_dir)
    written = sorted(
        (row["state"], row["title"]) for row in read_csv_records(f"{out_dir}/postings")
    )
    assert written == [("A", "Clerk, senior"), ("B", "Clerk, senior")]
    assert rows(spark.read.parquet(f"{out_dir}/failed_pages")) == [
        (1, "A", 2, 503, "http_error")
    ]
