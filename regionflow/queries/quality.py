"""Data quality queries for postings, job board requests and census data."""

from pyspark.sql import DataFrame, SparkSession

from regionflow.analytics import census_quality, fetch_quality, posting_quality
from regionflow.operators.flows import work_routes
from regionflow.plans.ingest import validate_census_records
from regionflow.sources.tables import Tables
from regionflow.workspace import new_temp_path


def openings_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the headline, flow table and heat map counts of openings per state.

    The headline counts all postings, the flow table those with a title, and the heat map those with
    a category. States where ``on_route`` is false are absent from the flow table.
    """
    tables = Tables(spark, data_dir)
    routes = work_routes(tables["migration_records"])
    return posting_quality.openings_reconciliation(tables["job_postings"], routes)


def posting_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the daily completeness of each posting field, counting nulls and defaults separately.

    Defaults mask keys missing from the board's response, so a spike in ``defaults`` is the first
    sign of schema drift.
    """
    return posting_quality.field_profile(Tables(spark, data_dir)["job_postings"])


def location_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match posting locations to the gazetteer to find openings not attributed to any town.

    ``match`` is ``exact``, ``folded`` (ignoring case and surrounding spaces), ``state`` (no town
    given) or ``none``.
    """
    tables = Tables(spark, data_dir)
    postings = tables["job_postings"]
    towns = tables["towns"]
    states = tables["search_states"]
    return posting_quality.match_locations(postings, towns, states)


def fetch_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily request failure rates and listings lost to the pagination cutoff, per state.

    ``lost_listings`` counts listings on successful pages that are discarded because an earlier page
    failed or they exceed the five-page limit.
    """
    return fetch_quality.fetch_health(Tables(spark, data_dir).documents("api_pages"))


def search_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of the board's reported job supply that was fetched for each state.

    Low ``coverage`` means the state's migration pressure is overstated. A higher page limit would
    recover ``missed_at_cap``. Retries would recover ``missed_after_stop`` and the results of the
    ``failed_searches``.
    """
    return fetch_quality.search_coverage(Tables(spark, data_dir).documents("api_pages"))


def census_record_checks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate census records, quarantine invalid ones and return counts per delivery.

    Each quarantined record is stored with the names of all the checks it failed. Duplicates are
    counted but pass validation.
    """
    tables = Tables(spark, data_dir)
    out_dir = out_dir or new_temp_path(spark, "census-checks")
    return validate_census_records(
        tables["migration_records"], tables["search_states"], tables["towns"], out_dir
    )


def state_name_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each state name spelling in the census to the reference state list.

    Names without an exact match get no openings in the flow table. ``match`` is ``exact``,
    ``folded``, ``fuzzy`` (edit distance of at most two) or ``none``.
    """
    tables = Tables(spark, data_dir)
    return census_quality.match_state_names(
        tables["migration_records"], tables["search_states"]
    )


def cleaned_state_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the flow table with misspelt state names corrected, and count the migrants reassigned.

    Records whose state name has no close match are dropped.
    """
    tables = Tables(spark, data_dir)
    routes = work_routes(tables["migration_records"])
    return census_quality.repaired_flows(
        routes, tables["search_states"], tables["job_postings"]
    )
