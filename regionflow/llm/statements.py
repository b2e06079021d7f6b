"""DuckDB statements for the corpus query columns that can be expressed in SQL."""

from importlib.resources import files


def sql_for(query_name: str) -> str:
    """Load the SQL statement for ``query_name``, which reads from a ``documents`` view."""
    return (files(__package__) / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )
