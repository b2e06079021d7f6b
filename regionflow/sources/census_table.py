"""Parallel reader for a census CSV table of any size. An invalid table is rejected in full.

Spark's CSV reader truncates records with extra fields, silently consumes everything after an
unclosed quote, and reads a file with multiline fields in a single task. This module instead reads
text lines and splits them into fields using the same rules as for uploaded files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionflow.filesystem import path_exists
from regionflow.functions.basics import whole_number
from regionflow.functions.csv_text import (
    csv_fields,
    csv_records,
    normalized_name,
    null_if_missing,
    quotes_are_closed,
    unquote_field,
)
from regionflow.operators.census import normalize_headers, seed_routes
from regionflow.operators.flows import filter_reasons
from regionflow.operators.frames import evaluate_once
from regionflow.operators.skew import OrderedGroups
from regionflow.schemas import HEAD_COUNTS, REQUIRED_MOVE_COLUMNS, require_columns
from regionflow.sources.fallback import source_or_fallback
from regionflow.workspace import materialize, materialize_and_measure


class UnusableCensusError(ValueError):
    """Raised when a census table fails validation. ``verdict`` is the same as for an upload."""

    def __init__(self, path: str, verdict: str, detail: str) -> None:
        super().__init__(f"{path}: {verdict}: {detail}")
        self.verdict = verdict


def read_migration_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a census table with normalised headers, nulls for missing values and integer counts.

    ``path`` is a file, or a directory of files with the same header. All input is validated eagerly:
    unclosed quotes, records with more fields than the header, duplicate or missing columns and
    malformed ``persons`` raise an error. Malformed ``males`` and ``females`` become null.
    """
    records, header, col_names, num_files = _read_records_and_header(spark, path)
    raw_cols = [
        null_if_missing(unquote_field(F.get("fields", i)))
        for i in range(len(col_names))
    ]
    persons = (
        raw_cols[col_names.index("persons")]
        if "persons" in col_names
        else F.lit(None).cast("string")
    )
    named_cols = zip(col_names, raw_cols, strict=True)
    typed_cols = [
        whole_number(col) if name in HEAD_COUNTS else col for name, col in named_cols
    ]
    is_header = F.col("record") == header
    parsed_records, metrics = materialize_and_measure(
        evaluate_once(records, fields=csv_fields("record")).select(
            F.struct(*typed_cols).alias("values"),
            is_header.alias("is_header"),
            F.size("fields").alias("width"),
            F.when(~is_header & whole_number(persons).isNull(), persons).alias(
                "bad_persons"
            ),
        ),
        F.struct(F.max("width"), F.max("bad_persons"), F.count_if("is_header")),
    )
    max_fields, bad_persons, num_headers = metrics
    if max_fields > len(col_names):
        raise UnusableCensusError(
            path, "malformed", "a record is longer than the header"
        )
    moves = normalize_headers(
        parsed_records.where(~F.col("is_header")).select("values.*").toDF(*col_names)
    )
    require_columns(moves, REQUIRED_MOVE_COLUMNS, path)
    if bad_persons is not None or num_headers > num_files:
        detail = (
            f"persons is not a whole number: {bad_persons or 'the header is repeated'}"
        )
        raise UnusableCensusError(path, "bad_persons", detail)
    return moves


def load_migration(
    spark: SparkSession, path: str, fallback_routes: DataFrame | None = None
) -> DataFrame:
    """Load work moves from the census table at ``path``, or ``fallback_routes`` if it is missing."""
    records = source_or_fallback(
        available=path_exists(spark, path),
        primary=lambda: read_migration_csv(spark, path),
        fallback=None if fallback_routes is None else seed_routes(fallback_routes),
        what=path,
    )
    return filter_reasons(records)


def _read_records_and_header(
    spark: SparkSession, path: str
) -> tuple[DataFrame, str, list[str], int]:
    """Return all ``record`` rows, the raw header, normalised column names and the file count."""
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias(
            "place"
        ),
        F.col("value").alias("text"),
    )
    if lines.where(~quotes_are_closed("text")).count():
        lines = _rejoin_quoted_lines(materialize(lines), path)
    records = lines.select(
        "file", "place", F.posexplode(csv_records("text")).alias("at", "record")
    )

    first_records = records.groupBy("file").agg(
        F.min(F.struct("place", "at", "record")).alias("first")
    )
    col_names = F.transform(
        csv_fields("record"), lambda name: normalized_name(unquote_field(name))
    )
    headers = (
        first_records.groupBy("first.record")
        .count()
        .select("record", col_names, "count")
        .take(2)
    )
    if not headers:
        raise UnusableCensusError(path, "empty", "there is no header")
    if len(headers) > 1:
        raise UnusableCensusError(path, "malformed", "the files have different headers")
    return records.select("record"), *headers[0]


def _rejoin_quoted_lines(lines: DataFrame, path: str) -> DataFrame:
    """Merge the lines of multiline quoted fields, using running totals to avoid a single-task scan.

    A line resets the quote state (``settles``) if it ends in the same state whether or not it starts
    inside quotes. From that line on, each line that would leave a quote open when starting outside
    quotes (``opens``) toggles the state.
    """

    def add_running_count(
        df: DataFrame, keys: list[str], output_col: str, flag_col: str
    ) -> DataFrame:
        groups = OrderedGroups.of(df, keys, ["place"])
        return materialize(
            groups.with_running_total(output_col, F.expr(f"int({flag_col})")).rows
        )

    opens_quote, stays_in_quote = (
        ~quotes_are_closed(F.concat(F.lit(prefix), "text")) for prefix in ("", '"')
    )
    lines = lines.withColumns(
        {"opens": opens_quote, "settles": opens_quote == stays_in_quote}
    )
    lines = add_running_count(lines, ["file"], "stretch", "settles")
    lines = add_running_count(lines, ["file", "stretch"], "flips", "opens")
    lines = lines.withColumn("ends_record", F.col("flips") % 2 == 0)
    eof_states = lines.groupBy("file").agg(
        F.max_by("ends_record", "place").alias("is_closed")
    )
    if not eof_states.where(~F.col("is_closed")).isEmpty():
        raise UnusableCensusError(path, "malformed", "a quote is never closed")

    sorted_lines = F.sort_array(F.collect_list(F.struct("place", "text")))
    return (
        add_running_count(lines, ["file"], "ended", "ends_record")
        .groupBy("file", F.expr("ended - int(ends_record)"))
        .agg(
            F.min("place").alias("place"),
            F.array_join(sorted_lines["text"], "\n").alias("text"),
        )
    )
