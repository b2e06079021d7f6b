"""Run a corpus query on a folder of tables and store its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from regionflow.llm import queries
from regionflow.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the requested query."""
    functions = inspect.getmembers(queries, inspect.isfunction)
    names = [
        name
        for name, func in functions
        if "data_dir" in inspect.signature(func).parameters
    ]
    parser = argparse.ArgumentParser(
        prog="python -m regionflow.llm", description=__doc__
    )
    parser.add_argument("query", choices=names)
    parser.add_argument("--tables", required=True, help="the folder of input tables")
    parser.add_argument("--out", required=True, help="a new folder for the result")
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine alone"
    )
    options = parser.parse_args(argv)
    result = getattr(queries, options.query)(
        build_session(options.local), options.tables
    )
    result.write.parquet(options.out)


if __name__ == "__main__":
    main()
