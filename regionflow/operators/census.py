"""Parse and validate census uploads: one CSV document per row, each with its own header.

:func:`census_lines` parses the documents into typed rows. A file's verdict (validation status) is
aggregated from its rows, and its records are loaded only if the whole file passes validation.
"""

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionflow.functions.basics import whole_number
from regionflow.functions.csv_text import (
    csv_fields,
    csv_records,
    normalized_name,
    null_if_missing,
    quotes_are_closed,
    unquote_field,
    strip_byte_order_mark,
)
from regionflow.functions.measures import is_work_reason
from regionflow.operators.frames import (
    evaluate_once,
    rename_columns,
    repartition_by,
    with_constant_columns,
)
from regionflow.operators.skew import lookup
from regionflow.schemas import HEAD_COUNTS, MOVES, REQUIRED_MOVE_COLUMNS
from regionflow.workspace import (
    attach_backing_tables,
    materialize,
    materialize_and_measure,
)

# Validation statuses in order of precedence. A file is malformed if it has an unclosed quote
# or a record with more fields than the header.
VERDICTS = (
    "empty",
    "malformed",
    "duplicate_header",
    "missing_column",
    "bad_persons",
    "ok",
)

# Records from files above this size are repartitioned across all tasks before field parsing.
LARGE_FILE_BYTES = 4 * 2**20

_RAW_LINE_COLUMNS = ("header", "width", "places", "file_finding", "number", "line")


def normalize_headers(df: DataFrame) -> DataFrame:
    """Trim and lower-case the column names, then replace spaces with underscores."""
    names = [name.strip().lower().replace(" ", "_") for name in df.columns]
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise ValueError(f"several headers stand for {', '.join(duplicates)}")
    return df.toDF(*names)


def seed_routes(routes: DataFrame, reason: str = "work/employment") -> DataFrame:
    """Build migration records from rows of ``origin``, ``destination`` and ``persons``."""
    renames = {
        "origin": "state_of_last_residence",
        "destination": "state_of_enumeration",
    }
    return with_constant_columns(
        rename_columns(routes, renames), reason_for_migration=reason
    )


def census_lines(
    files: DataFrame, large_file_bytes: int = LARGE_FILE_BYTES
) -> DataFrame:
    """Parse each file into one header row plus one typed row per record (``is_record``).

    The header row is emitted even if the file has no header. ``finding`` is the index in
    :data:`VERDICTS` of the row's most severe status. ``is_work`` flags the records to load: those
    with a work reason, or all of them if the file has no reason column.
    """
    is_large = _is_larger_than(large_file_bytes)
    large_file_lines = repartition_by(
        _split_into_lines(files.where(is_large)), "file_id", "number"
    )
    return _parse_fields(
        _split_into_lines(files.where(~is_large)).unionByName(large_file_lines)
    )


def stored_census_lines(
    files: DataFrame, large_file_bytes: int = LARGE_FILE_BYTES
) -> DataFrame:
    """Materialise the same rows as :func:`census_lines` with a single scan of ``files``.

    Small files are parsed during the scan. Records from large files are staged as raw text, then
    repartitioned and parsed across all tasks.
    """
    lines = _split_into_lines(files, is_large=_is_larger_than(large_file_bytes))
    lines = lines.withColumn(
        "unread", F.when(F.col("is_large"), F.struct(*_RAW_LINE_COLUMNS))
    )
    lines = lines.withColumn("line", F.when(~F.col("is_large"), F.col("line")))
    staged, raw_count = materialize_and_measure(
        _parse_fields(lines, "unread"), F.count("unread")
    )
    small_file_lines = staged.where("unread IS NULL").drop("unread")
    if not raw_count:
        return attach_backing_tables(small_file_lines, staged)
    raw_lines = staged.where("unread IS NOT NULL").select("file_id", "unread.*")
    large_file_lines = materialize(
        _parse_fields(repartition_by(raw_lines, "file_id", "number"))
    )
    return attach_backing_tables(
        small_file_lines.unionByName(large_file_lines), staged, large_file_lines
    )


def census_verdicts(lines: DataFrame) -> DataFrame:
    """Return each file's ``verdict``, normalised ``header`` if parsable and record count if ok."""
    files = lines.groupBy("file_id").agg(
        F.max("header").alias("header"),
        F.get(F.lit(list(VERDICTS)), F.min("finding")).alias("verdict"),
        F.count_if("is_record").alias("records"),
    )
    verdict = F.col("verdict")
    return files.select(
        "file_id",
        verdict,
        F.when(~verdict.isin("empty", "malformed"), F.col("header")).alias("header"),
        F.when(verdict == "ok", F.col("records")).alias("records"),
    )


def rejected_files(verdicts: DataFrame) -> DataFrame:
    """Return the files that failed validation, with the ``reason``."""
    rejected = verdicts.where(F.col("verdict") != "ok")
    return rejected.select("file_id", F.col("verdict").alias("reason"))


def census_moves(lines: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the work moves from files not in ``rejected``, without deduplicating."""
    moves = lines.where("is_work").select("file_id", *MOVES.names)
    return lookup(moves, rejected.select("file_id"), ["file_id"], "left_anti")


def _is_larger_than(size_bytes: int) -> Column:
    return F.zeroifnull(F.octet_length("content")) > size_bytes


def _split_into_lines(files: DataFrame, **file_cols: Column) -> DataFrame:
    """Explode files into ``number`` and raw ``line``, with header metadata and ``file_cols``."""
    text = strip_byte_order_mark("content").alias("text")
    texts = files.withColumns(file_cols).select("file_id", *file_cols, text)
    split_files = evaluate_once(
        texts, lines=csv_records("text"), closed=quotes_are_closed("text")
    )
    names = F.transform(
        csv_fields(F.get("lines", 0)), lambda name: normalized_name(unquote_field(name))
    )

    column_count = F.array_size("names")
    file_verdict_index = _first_verdict_index(
        malformed=~F.col("closed"),
        empty=F.isnull("names"),
        duplicate_header=F.array_size(F.array_distinct("names")) < column_count,
        missing_column=F.array_size(
            F.array_except(F.lit([*REQUIRED_MOVE_COLUMNS]), "names")
        )
        > 0,
    )
    annotated = evaluate_once(
        split_files.withColumn("names", names),
        header=F.array_join("names", "|"),
        width=column_count,
        places=F.struct(*[_header_index(name).alias(name) for name in MOVES.names]),
        file_finding=file_verdict_index,
    )
    line = F.posexplode_outer("lines").alias("number", "line")
    return annotated.select(
        "file_id", *file_cols, "header", "width", "places", "file_finding", line
    )


def _parse_fields(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse each line into a typed row, keeping ``passthrough_cols``."""
    field_exprs = {
        name: unquote_field(F.get("fields", F.col("places")[name]))
        for name in MOVES.names
    }
    parsed = (
        lines.withColumns(
            {"fields": csv_fields("line"), "is_record": F.zeroifnull("number") > 0}
        )
        .withColumns(field_exprs)
        .withColumns({name: null_if_missing(name) for name in MOVES.names})
        .withColumn("states_persons", F.col("is_record") & F.isnotnull("persons"))
        .withColumns({name: whole_number(name) for name in HEAD_COUNTS})
    )
    line_verdict_index = _first_verdict_index(
        malformed=F.array_size("fields") > F.col("width"),
        bad_persons=F.col("states_persons") & F.isnull("persons"),
    )
    is_work = F.isnull("places.reason_for_migration") | is_work_reason(
        "reason_for_migration"
    )
    return parsed.select(
        "file_id",
        F.when(~F.col("is_record"), F.col("header")).alias("header"),
        F.least("file_finding", line_verdict_index).alias("finding"),
        "is_record",
        (F.col("is_record") & is_work).alias("is_work"),
        *MOVES.names,
        *passthrough_cols,
    )


def _header_index(name: str) -> Column:
    """Return the zero-based index of ``name`` in the header, or null if it is missing."""
    position = F.array_position("names", name).cast("int")
    return F.when(position > 0, position - 1)


def _first_verdict_index(**conditions: Column) -> Column:
    """Return the index in :data:`VERDICTS` of the first true condition, defaulting to ``ok``."""
    indices = [
        F.when(condition, VERDICTS.index(name))
        for name, condition in conditions.items()
    ]
    return F.coalesce(*indices, F.lit(VERDICTS.index("ok")))
