"""Paginated data source for the job board.

All active searches request the same page number together. Responses are written in chunks, and only
searches whose page was ok advance to the next one. The stored responses are the only state, so an
interrupted scan resumes where it stopped. The same loop drives the live API and recorded replays.
"""

import json
import math
import os
import re
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property
from http.client import HTTPException
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionflow.filesystem import path_exists
from regionflow.operators.postings import MAX_PAGES, SEARCH_KEYS, parse_responses
from regionflow.workspace import materialize, release

# Maps each credential query parameter to the environment variable that holds its value.
CREDENTIALS = {"app_id": "JOB_BOARD_APP_ID", "app_key": "JOB_BOARD_APP_KEY"}

PAGE_SIZE = 50
TIMEOUT_SECONDS = 10

_RESPONSE_SCHEMA = (
    "run_id bigint, state string, fetched_at timestamp_ntz, status int, body string"
)
_STORED_RESPONSE_SCHEMA = (
    f"{_RESPONSE_SCHEMA}, listings bigint, matches bigint, outcome string"
)

_SHELVES = 16
_REDACTED = "REDACTED"
_JSON_STRING = re.compile(r'"(?:[^"\\]++|\\.)*+"')


@dataclass(frozen=True)
class PageRequest:
    """Request parameters shared by all searches for one page number."""

    page: int
    page_size: int
    timeout: float


class Board(Protocol):
    """Interface for job board clients that serve page requests.

    Responses are committed roughly every ``requests_per_commit`` requests, which limits the work
    lost on interruption. None means that requests are free to repeat.
    """

    requests_per_commit: int | None

    def respond(self, searches: DataFrame, request: PageRequest) -> DataFrame:
        """Add ``fetched_at``, ``status`` and ``body``; the last two are null without a response."""


@dataclass(frozen=True)
class RecordedBoard:
    """Job board client that replays a table of recorded responses, scanning it only once."""

    pages: DataFrame
    requests_per_commit: int | None = None

    def respond(self, searches: DataFrame, request: PageRequest) -> DataFrame:
        """Look up each search's recorded response for the requested page."""
        page_filter = (F.col("page") == request.page) & (
            F.col("shelf") == request.page % _SHELVES
        )
        responses = self._shelved.where(page_filter).select(
            *SEARCH_KEYS, "fetched_at", "status", "body"
        )
        return searches.join(
            responses.dropDuplicates(list(SEARCH_KEYS)), list(SEARCH_KEYS), "left"
        )

    @cached_property
    def _shelved(self) -> DataFrame:
        """Recorded responses partitioned by page bucket, so each lookup reads one partition."""
        return materialize(
            self.pages.withColumn("shelf", F.col("page") % _SHELVES), "shelf"
        )


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """Send a GET request and return the status code and body, including for HTTP errors."""
    try:
        response = urllib.request.urlopen(url, timeout=timeout)
    except urllib.error.HTTPError as error:
        response = error
    with response:
        return response.status, response.read().decode("utf-8", errors="replace")


def has_credentials() -> bool:
    """Return whether the board's credentials are set in this process's environment."""
    return all(os.environ.get(env_var) for env_var in CREDENTIALS.values())


@dataclass(frozen=True)
class HttpBoard:
    """Client for the live job board at ``endpoint``, using up to ``connections`` concurrent tasks.

    Each executor reads credentials from its own environment, so they never appear in a query plan.
    They are redacted from response bodies. Errors are not logged because they may contain the URL.
    """

    endpoint: str
    connections: int = 8
    transport: Callable[[str, float], tuple[int, str]] = http_get
    requests_per_commit: int = 1000

    def respond(self, searches: DataFrame, request: PageRequest) -> DataFrame:
        """Fetch the requested page once per search, without retries."""

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            secrets = {
                name: os.environ[env_var] for name, env_var in CREDENTIALS.items()
            }
            for batch in batches:
                for index, state in enumerate(batch["state"].to_pylist()):
                    status, body = self._ask(state, request, secrets)
                    now = pa.array(
                        [datetime.now(UTC).replace(tzinfo=None)], pa.timestamp("us")
                    )
                    row = batch.slice(index, 1).append_column("fetched_at", now)
                    row = row.append_column("status", pa.array([status], "int32"))
                    yield row.append_column("body", pa.array([body], "string"))

        return (
            searches.select(*SEARCH_KEYS)
            .repartition(self.connections)
            .mapInArrow(fetch_partition, _RESPONSE_SCHEMA)
        )

    def _ask(
        self, state: str, request: PageRequest, secrets: dict[str, str]
    ) -> tuple[int | None, str | None]:
        # Query parameters expected by the job board API.
        params = secrets | {
            "where": state,
            "results_per_page": request.page_size,
            "content-type": "application/json",
        }
        url = f"{self.endpoint.rstrip('/')}/{request.page}?{urllib.parse.urlencode(params)}"
        try:
            status, body = self.transport(url, request.timeout)
        except (OSError, HTTPException):
            return None, None
        return status, redact(body, secrets.values())

    def __post_init__(self) -> None:
        if urllib.parse.urlsplit(self.endpoint).scheme not in ("http", "https"):
            raise ValueError(f"not an HTTP endpoint: {self.endpoint}")


def scan_pages(
    searches: DataFrame,
    board: Board,
    store_path: str,
    max_pages: int = MAX_PAGES,
    page_size: int = PAGE_SIZE,
    timeout: float = TIMEOUT_SECONDS,
) -> DataFrame:
    """Paginate ``searches`` (``run_id``, ``state``) and return all responses in ``store_path``.

    Failures are stored like any other response, and stored requests are never repeated. Stored
    searches that are not in ``searches`` are left unchanged.
    """
    spark = searches.sparkSession
    join_keys = list(SEARCH_KEYS)
    reader = spark.read.schema(_STORED_RESPONSE_SCHEMA)
    for page in range(1, max_pages + 1):
        page_path = f"{store_path}/page={page}"
        pending = searches
        if is_resumed := path_exists(spark, page_path):
            pending = searches.join(reader.parquet(page_path), join_keys, "left_anti")
        for chunk in _split_into_chunks(pending, board.requests_per_commit):
            responses = board.respond(chunk, PageRequest(page, page_size, timeout))
            parse_responses(responses).write.parquet(page_path, mode="append")
        ok_searches = (
            reader.parquet(page_path).where("outcome = 'ok'").select(*join_keys)
        )
        searches = (
            ok_searches.join(searches, join_keys, "left_semi")
            if is_resumed
            else ok_searches
        )
    return spark.read.schema(f"{_STORED_RESPONSE_SCHEMA}, page int").parquet(store_path)


def redact(body: str, secrets: Collection[str]) -> str:
    """Redact ``secrets`` from ``body``. In JSON, only strings are changed so that it stays valid."""
    variants = {
        form for secret in secrets for form in (secret, urllib.parse.quote_plus(secret))
    }
    secret_pattern = re.compile(
        "|".join(map(re.escape, sorted(variants, key=len, reverse=True)))
    )

    def redact_string(token: re.Match) -> str:
        text, num_replacements = secret_pattern.subn(_REDACTED, json.loads(token[0]))
        return json.dumps(text) if num_replacements else token[0]

    try:
        json.loads(body)
    except (ValueError, RecursionError):
        return secret_pattern.sub(_REDACTED, body)
    return _JSON_STRING.sub(redact_string, body)


def _split_into_chunks(
    searches: DataFrame, chunk_size: int | None
) -> Iterator[DataFrame]:
    """Split ``searches`` into chunks of about ``chunk_size`` rows, yielding at least one chunk."""
    num_chunks = math.ceil(searches.count() / chunk_size) if chunk_size else 1
    if num_chunks <= 1:
        yield searches
        return
    chunk_col = F.pmod(F.xxhash64(*SEARCH_KEYS), F.lit(num_chunks))
    chunked_searches = materialize(
        searches.withColumn("chunk", chunk_col).orderBy("chunk")
    )
    for chunk_id in range(num_chunks):
        yield chunked_searches.where(F.col("chunk") == chunk_id).drop("chunk")
    release(chunked_searches)
