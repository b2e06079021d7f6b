"""The command line: list the named queries, run one, or refresh and publish a single site."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from regionflow.functions.markup import DEFAULT_LAYOUT
from regionflow.operators.postings import MAX_PAGES
from regionflow.plans.site import (
    DEFAULT_STAMP_FILE,
    SiteSources,
    publish_site,
    refresh_site,
)
from regionflow.queries import named_queries, run_query
from regionflow.session import build_session
from regionflow.sources.board import CREDENTIALS, HttpBoard, has_credentials
from regionflow.sources.csv_files import read_postings_csv, read_routes_csv
from regionflow.sources.tables import write_table


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the requested command."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "refresh" and bool(options.endpoint) != bool(options.regions):
        parser.error("--endpoint and --regions have to be given together")
    if options.command == "list":
        print(
            "\n".join(
                _describe_query(query) for _, query in sorted(named_queries().items())
            )
        )
    else:
        options.run(build_session(options.local), options)


def _describe_query(query: Callable) -> str:
    return f"{query.__name__:28}{inspect.getdoc(query).splitlines()[0]}"


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    result = run_query(options.name, spark, options.tables, options.out)
    if options.out:
        result = write_table(result, f"{options.out}/result")
    result.show(truncate=40)


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    postings_path = options.fallback_postings
    routes_path = options.fallback_routes
    sources = SiteSources(
        regions=options.regions,
        board=(
            HttpBoard(options.endpoint)
            if options.endpoint and has_credentials()
            else None
        ),
        census_path=options.census,
        fallback_postings=(
            read_postings_csv(spark, postings_path) if postings_path else None
        ),
        fallback_routes=read_routes_csv(spark, routes_path) if routes_path else None,
        max_pages=options.max_pages,
    )
    run_id = int(options.as_of.strftime("%Y%m%d%H%M%S"))
    refresh_site(spark, sources, options.out, options.as_of, run_id).show()


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    layout = replace(DEFAULT_LAYOUT, initial_badge=options.initial_badge)
    publish_site(
        spark, options.pages, options.out, options.as_of, layout, options.stamp_file
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="regionflow", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine alone"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the named queries")

    query = commands.add_parser("query", help="run a named query on a folder of tables")
    query.add_argument("name", choices=sorted(named_queries()), metavar="NAME")
    query.add_argument("--tables", required=True, help="the folder of input tables")
    query.add_argument(
        "--out", help="the folder for the result and the job's own outputs"
    )
    query.set_defaults(run=_query)

    site = argparse.ArgumentParser(add_help=False)
    site.add_argument("--out", required=True, help="the site's output folder")
    site.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="the run time, in UTC unless it names an offset (default: now)",
    )

    refresh = commands.add_parser(
        "refresh", parents=[site], help="rebuild one site's data"
    )
    env_vars = " and ".join(CREDENTIALS.values())
    refresh.add_argument("--endpoint", help=f"the board's search url; needs {env_vars}")
    refresh.add_argument(
        "--regions", nargs="+", default=[], help="the states to search for"
    )
    refresh.add_argument(
        "--max-pages", type=int, default=MAX_PAGES, help="pages per state"
    )
    refresh.add_argument("--census", required=True, help="the census CSV file")
    refresh.add_argument(
        "--fallback-postings", help="CSV postings for use without credentials"
    )
    refresh.add_argument(
        "--fallback-routes", help="CSV routes for use without the census file"
    )
    refresh.set_defaults(run=_refresh)

    publish = commands.add_parser(
        "publish", parents=[site], help="put its report into its pages"
    )
    publish.add_argument(
        "--pages", required=True, help="an HTML file or a folder of them"
    )
    publish.add_argument(
        "--initial-badge",
        default=DEFAULT_LAYOUT.initial_badge,
        help="the badge text of a page that has never been published",
    )
    publish.add_argument(
        "--stamp-file", default=DEFAULT_STAMP_FILE, help="gets the refresh time"
    )
    publish.set_defaults(run=_publish)
    return parser
