"""Request failure and search coverage metrics for the job board."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionflow.functions.basics import total
from regionflow.functions.clock import local_day
from regionflow.operators.postings import (
    FAILURES,
    MAX_PAGES,
    SEARCH_KEYS,
    aggregate_searches,
    sum_over_kept_pages,
    parse_responses,
)
from regionflow.operators.skew import lookup
from regionflow.workspace import materialize

RATE_LIMIT_STATUS = 429


def fetch_health(pages: DataFrame) -> DataFrame:
    """Count failed requests and listings lost past the pagination cutoff, per day and state."""
    requests = materialize(parse_responses(pages).drop("body", "matches").distinct())
    cutoffs = aggregate_searches(requests).select(*SEARCH_KEYS, "pages_kept")
    within_cutoff = F.col("page").between(1, F.col("pages_kept"))

    outcome = F.col("outcome")
    rate_limited = F.col("status") == RATE_LIMIT_STATUS
    return (
        lookup(requests, cutoffs, SEARCH_KEYS)
        .groupBy(local_day("fetched_at").alias("day"), "state")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(outcome == "no_response").alias("no_response"),
            F.count_if(rate_limited).alias("rate_limited"),
            F.count_if((outcome == "http_error") & ~rate_limited).alias("http_errors"),
            F.count_if(outcome == "bad_body").alias("bad_bodies"),
            (F.count_if(outcome.isin(*FAILURES)) / F.count("*")).alias("failure_rate"),
            total("listings", ~within_cutoff).alias("lost_listings"),
        )
    )


def search_coverage(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Compare fetched ``listings`` with the match counts reported by the job board, per state.

    The page limit truncates searches, which overstates migration pressure in the largest job
    markets; this quantifies the gap. Missed matches are attributed to the page limit or to an
    earlier stop. All searches count towards ``searches`` and ``listings``, but missed matches are
    unknown for ``failed_searches`` (first page failed or missing) and ``unannounced_searches`` (no
    match count on the first page). ``coverage`` is computed over the remaining searches and is null
    if they had no matches.
    """
    searches = aggregate_searches(
        parse_responses(pages), ["matches", "outcome"], max_pages
    )
    listings = sum_over_kept_pages("listings")
    first_page = F.col("slots")[0]
    has_failed = first_page.isNull() | first_page["outcome"].isin(*FAILURES)
    has_match_count = first_page["matches"].isNotNull()
    expected = F.when(has_match_count, F.greatest(first_page["matches"], listings))
    at_page_limit = F.col("pages_kept") == max_pages
    return searches.groupBy("state").agg(
        F.count("*").alias("searches"),
        F.count_if(has_failed).alias("failed_searches"),
        F.count_if(~has_failed & ~has_match_count).alias("unannounced_searches"),
        F.sum(listings).alias("listings"),
        total(expected - listings, at_page_limit).alias("missed_at_cap"),
        total(expected - listings, ~at_page_limit).alias("missed_after_stop"),
        F.try_divide(total(listings, has_match_count), F.sum(expected)).alias(
            "coverage"
        ),
    )
