"""Daily job that updates a single site's HTML pages from the job board and a census file.

The output directory contains the snapshot files, the job board ``responses`` and the published
``site``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionflow.functions.markup import DEFAULT_LAYOUT, PageLayout
from regionflow.operators.frames import with_constant_columns
from regionflow.operators.postings import MAX_PAGES, load_postings
from regionflow.operators.publishing import refresh_pages, render_blocks
from regionflow.plans.snapshot import refresh_snapshot
from regionflow.sources.board import Board, scan_pages
from regionflow.sources.census_table import load_migration
from regionflow.sources.fallback import source_or_fallback
from regionflow.sources.page_files import read_page_files, write_named_files
from regionflow.sources.report_files import read_report_bodies, read_written_report
from regionflow.workspace import materialize, materialize_and_measure

DEFAULT_STAMP_FILE = "last_updated.txt"


@dataclass(frozen=True)
class SiteSources:
    """Data source configuration for a site. ``board`` is None if there are no credentials."""

    regions: Sequence[str]
    board: Board | None
    census_path: str
    fallback_postings: DataFrame | None = None
    fallback_routes: DataFrame | None = None
    max_pages: int = MAX_PAGES


def refresh_site(
    spark: SparkSession,
    sources: SiteSources,
    out_dir: str,
    as_of: datetime,
    run_id: int,
) -> DataFrame:
    """Overwrite the site's postings, flows and report, and return the report summary.

    Reusing a ``run_id`` resumes that run's searches instead of refetching from the job board.
    """
    moves = load_migration(spark, sources.census_path, sources.fallback_routes)
    postings = source_or_fallback(
        available=sources.board is not None,
        primary=lambda: _fetch_postings(
            spark, sources, f"{out_dir}/responses/{run_id}", run_id
        ),
        fallback=sources.fallback_postings,
        what="the job board",
    )
    refresh_snapshot(postings, moves, out_dir, as_of)
    return read_written_report(spark, f"{out_dir}/report").heads.select("summary.*")


def publish_site(
    spark: SparkSession,
    pages_path: str,
    out_dir: str,
    as_of: datetime,
    layout: PageLayout = DEFAULT_LAYOUT,
    stamp_file: str = DEFAULT_STAMP_FILE,
) -> None:
    """Embed the report from ``out_dir`` in the HTML pages read from ``pages_path``.

    The pages are written to ``site``, along with a ``stamp_file`` containing the refresh time.
    """
    rendered = render_blocks(
        read_report_bodies(spark, f"{out_dir}/report"), as_of, layout
    )
    block, report_count = materialize_and_measure(
        with_constant_columns(rendered, site_id=0), F.count("*")
    )
    if report_count != 1:
        raise ValueError(
            f"a page takes one report document, but {report_count} are readable"
        )

    pages = with_constant_columns(
        read_page_files(spark, pages_path).toDF("page_id", "html"), site_id=0
    )
    refreshed = refresh_pages(pages, block, layout).select("page_id", "html")
    files = refreshed.union(block.select(F.lit(stamp_file), "stamp"))
    # Materialize before overwriting so that previously published pages can be used as input.
    write_named_files(materialize(files.toDF("name", "text")), f"{out_dir}/site")


def _fetch_postings(
    spark: SparkSession, sources: SiteSources, responses_dir: str, run_id: int
) -> DataFrame:
    regions = F.array_distinct(F.lit(list(sources.regions)).cast("array<string>"))
    searches = spark.range(run_id, run_id + 1, numPartitions=1).select(
        "id", F.explode(regions)
    )
    pages = scan_pages(
        searches.toDF("run_id", "state"),
        sources.board,
        responses_dir,
        sources.max_pages,
    )
    return materialize(load_postings(pages, sources.max_pages))
