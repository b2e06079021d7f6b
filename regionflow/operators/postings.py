"""Parse the job board's paginated responses into flat postings.

A *search* is the sequence of pages that one run requests for one state. It ends at the first
missing, failed or empty page; responses for later pages are ignored.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionflow.functions.basics import array_sum
from regionflow.functions.json_values import (
    is_absent,
    json_number,
    json_text,
    json_whole,
    parse_object,
)
from regionflow.operators.frames import evaluate_once, cross_join_axis
from regionflow.operators.skew import lookup
from regionflow.workspace import materialize

SEARCH_KEYS = ("run_id", "state")
MAX_PAGES = 5
FIRST_ERROR_STATUS = 400

# The outcomes of a request that got no usable response. The others are ``empty`` and ``ok``.
FAILURES = ("no_response", "http_error", "bad_body")

# Maps each posting column to its JSON path in a result and its default when the key is absent.
POSTING_FIELDS = {
    "title": ("$.title", ""),
    "company": ("$.company.display_name", ""),
    "location": ("$.location.display_name", ""),
    "category": ("$.category.label", "Other"),
    "salary_min": ("$.salary_min", 0.0),
    "salary_max": ("$.salary_max", 0.0),
    "created": ("$.created", ""),
    "url": ("$.redirect_url", ""),
}


def parse_responses(pages: DataFrame, with_results: bool = False) -> DataFrame:
    """Add each response's ``outcome``, ``listings`` count and, optionally, parsed ``results``.

    The outcome is ``bad_body`` if the body is not a JSON object, and ``empty`` if it lacks a
    non-empty results array. Only ``ok`` pages have listings. ``matches`` is the total that the
    job board reports for the search.
    """
    status = F.col("status")
    element_type = "variant" if with_results else "struct<>"
    body_schema = f"count variant, results array<{element_type}>"
    parsed_body = F.when(status < FIRST_ERROR_STATUS, parse_object("body", body_schema))
    listings = F.zeroifnull(F.array_size("reply.results")).cast("bigint")
    outcome = (
        F.when(status.isNull(), "no_response")
        .when(status >= FIRST_ERROR_STATUS, "http_error")
        .when(F.isnull("reply"), "bad_body")
        .when(listings == 0, "empty")
        .otherwise("ok")
    )
    new_columns = {
        "listings": listings,
        "matches": json_whole("reply.count"),
        "outcome": outcome,
    }
    if with_results:
        new_columns["results"] = F.col("reply.results")
    return (
        evaluate_once(pages, reply=parsed_body).withColumns(new_columns).drop("reply")
    )


def aggregate_searches(
    responses: DataFrame, extra_columns: Sequence[str] = (), max_pages: int = MAX_PAGES
) -> DataFrame:
    """Aggregate batch or streaming :func:`parse_responses` output into one row per search.

    ``slots`` has one element per page: its ``listings`` and ``extra_columns``, or null if the page
    has not arrived. ``pages_kept`` counts the valid pages before the cutoff. Duplicate responses
    share a slot, so they are deduplicated before the shuffle and per-search state stays bounded.
    """
    page_data = F.struct("listings", *extra_columns)
    slots = [
        F.first(F.when(F.col("page") == page_number, page_data), ignorenulls=True)
        for page_number in range(1, max_pages + 1)
    ]
    searches = responses.groupBy(*SEARCH_KEYS).agg(F.array(*slots).alias("slots"))
    cutoffs = [
        F.when(F.zeroifnull(F.col("slots")[page_index]["listings"]) == 0, page_index)
        for page_index in range(max_pages)
    ]
    return searches.withColumn("pages_kept", F.coalesce(*cutoffs, F.lit(max_pages)))


def sum_over_kept_pages(measure: str) -> Column:
    """Sum ``measure`` over the pages before the cutoff in an :func:`aggregate_searches` row."""
    return array_sum(_kept_slots()[measure])


def cut_off_pages(
    pages: DataFrame, max_pages: int = MAX_PAGES, with_results: bool = True
) -> DataFrame:
    """Return deduplicated pages before the cutoff, with ``listings`` and parsed ``results``."""
    return filter_kept_pages(parse_responses(pages, with_results), max_pages)


def filter_kept_pages(responses: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Apply the :func:`cut_off_pages` filter to rows already parsed by :func:`parse_responses`."""
    extra_columns = ["results"] if "results" in responses.columns else []
    searches = aggregate_searches(responses, extra_columns, max_pages)
    valid_pages = searches.select(
        *SEARCH_KEYS, F.posexplode(_kept_slots()).alias("before", "slot")
    )
    return valid_pages.select(
        *SEARCH_KEYS, (F.col("before") + 1).alias("page"), "slot.*"
    )


def explode_results(pages: DataFrame) -> DataFrame:
    """Explode each page into one row per ``result``, with its zero-based ``position``."""
    return pages.select(
        *SEARCH_KEYS, "page", F.posexplode("results").alias("position", "result")
    )


def posting_field(result: Column, name: str) -> Column:
    """Extract a posting field: its default if the key is absent, null if null or wrongly typed."""
    path, default = POSTING_FIELDS[name]
    extract = json_text if isinstance(default, str) else json_number
    return F.coalesce(extract(result, path), F.when(is_absent(result, path), default))


def flatten_postings(results: DataFrame) -> DataFrame:
    """Flatten the nested ``result`` into the posting columns."""
    fields = {name: posting_field(F.col("result"), name) for name in POSTING_FIELDS}
    return results.withColumns(fields).drop("result")


def load_postings(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Extract postings from responses, keeping duplicate ads. ``state`` is the searched state."""
    return (
        cut_off_pages(pages, max_pages)
        .transform(explode_results)
        .transform(flatten_postings)
    )


def union_postings(*batches: DataFrame) -> DataFrame:
    """Union batches of postings, keeping duplicates. The batches must have the same columns."""
    return reduce(DataFrame.unionByName, batches)


def failed_pages(responses: DataFrame) -> DataFrame:
    """Return the distinct failed requests in :func:`parse_responses` output."""
    failed = responses.where(F.col("outcome").isin(*FAILURES))
    return failed.select(*SEARCH_KEYS, "page", "status", "outcome").distinct()


def planned_searches(runs: DataFrame, states: DataFrame) -> DataFrame:
    """Cross join the runs that have credentials with the requested states."""
    eligible_runs = runs.where("has_credentials").select("run_id")
    return cross_join_axis(eligible_runs, states.where("requested").select("state"))


def search_yields(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Count ``pages_kept`` and ``listings`` per search without shuffling response bodies."""
    searches = aggregate_searches(parse_responses(pages), max_pages=max_pages)
    return searches.select(
        *SEARCH_KEYS, "pages_kept", sum_over_kept_pages("listings").alias("listings")
    )


def listings_per_region(
    searches: DataFrame, pages: DataFrame, max_pages: int = MAX_PAGES
) -> DataFrame:
    """Return page and listing counts per planned search, zeros included, with its run's total.

    ``at_cap`` flags searches that hit the page limit and so understate their state's job supply.
    """
    joined = searches.join(search_yields(pages, max_pages), list(SEARCH_KEYS), "left")
    search_counts = materialize(joined.fillna(0, subset=["pages_kept", "listings"]))
    run_totals = search_counts.groupBy("run_id").agg(
        F.sum("listings").alias("run_listings")
    )
    flagged = search_counts.withColumn("at_cap", F.col("pages_kept") == max_pages)
    return lookup(flagged, run_totals, ["run_id"])


def _kept_slots() -> Column:
    return F.slice("slots", 1, F.col("pages_kept"))
