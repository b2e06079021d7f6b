"""Jobs that publish reports to each site's pages.

Refreshed pages are written to the output directory and input pages are never modified, so
restarts are idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionflow.functions.clock import Time
from regionflow.functions.json_values import is_json_object
from regionflow.functions.markup import DEFAULT_LAYOUT, PageLayout
from regionflow.operators.publishing import refresh_pages, render_blocks
from regionflow.operators.saved_reports import latest_per_site
from regionflow.plans.refresh import RunInputs, refresh_runs
from regionflow.sources.run_outputs import RunOutputs
from regionflow.sources.tables import write_table
from regionflow.workspace import materialize


def publish_dashboards(
    reports: DataFrame,
    pages: DataFrame,
    out_dir: str,
    as_of: Time,
    layout: PageLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Publish each site's latest readable report to all its pages and return the pages.

    Writes the refreshed ``pages``, each published site's ``last_updated`` timestamp, and the ids of
    the ``unreadable_reports``. ``as_of`` is a timestamp or a timestamp column of ``reports``.
    """
    # Select reports from a narrow index so that only their bodies are rendered or shuffled.
    index = materialize(
        reports.withColumn("readable", is_json_object("body")).drop("body")
    )
    write_table(
        index.where(~F.col("readable")).drop("readable"),
        f"{out_dir}/unreadable_reports",
    )
    latest_ids = latest_per_site(index.where("readable")).select("report_id")

    blocks = render_blocks(
        reports.join(latest_ids, "report_id", "left_semi"), as_of, layout
    )
    refreshed = refresh_pages(pages, blocks, layout).withColumnRenamed(
        "stamp", "last_updated"
    )
    published = write_table(refreshed, f"{out_dir}/pages")

    timestamps = published.where(F.col("action") != "skipped")
    timestamps = timestamps.select("site_id", "report_id", "last_updated").distinct()
    write_table(timestamps, f"{out_dir}/last_updated")
    return published


def refresh_and_publish(
    inputs: RunInputs,
    pages: DataFrame,
    outputs: RunOutputs,
    layout: PageLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Refresh all runs, then publish each site's latest successful run as of its start time.

    Publishing reads the written reports, so a failed run, which has no report, is never published.
    """
    refresh_runs(inputs, outputs)
    run_reports = outputs.read_reports(pages.sparkSession).join(inputs.runs, "run_id")
    reports = run_reports.select(
        F.col("run_id").alias("report_id"),
        "site_id",
        F.col("started_at").alias("saved_at"),
        "body",
    )
    published = publish_dashboards(reports, pages, outputs.folder, "saved_at", layout)
    return published.withColumnRenamed("report_id", "run_id")
