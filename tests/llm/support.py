"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from regionflow.llm.shingles import SimilarityConfig

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

# Column names the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMN_NAMES = (
    """copies digest end held_out key kept n_turns n_words node row row_key salt score
size taken text_hash twins""".split()
)


def table(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame of rows null-padded to the DDL ``schema``, plus conflicting columns."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=False)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
    extra_columns = {
        name: F.create_map(F.lit(name), F.lit(1)) for name in CONFLICTING_COLUMN_NAMES
    }
    return df.coalesce(2).withColumns(extra_columns)


def create_corpus(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame of documents using :func:`table`."""
    return table(spark, DOCUMENT_SCHEMA, rows)


def generate_words(seed: int, count: int) -> list[str]:
    """Generate random words that are unique within and across seeds with high probability."""
    rng = random.Random(seed)
    letters = "abcdefghijklmnoé"
    return ["".join(rng.choices(letters, k=rng.randrange(7, 11))) for _ in range(count)]


def edited(words: list[str], *positions: int) -> list[str]:
    """Return a copy of ``words`` with a new word substituted at each of ``positions``."""
    label = "-".join(map(str, positions))
    return [
        f"edit-{label}-{i}" if i in positions else word for i, word in enumerate(words)
    ]


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, as the reference tokenization."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    """Lowercase only the ASCII letters A to Z."""
    return (text or "").encode().lower().decode()


def brute_force_components(
    documents: list[tuple], similarity: SimilarityConfig
) -> list[tuple]:
    """Return each document's id, shingle count, connected component, component size and degree."""
    shingle_size = similarity.shingle_words
    shingle_sets = []
    for row in documents:
        words = split_words(lower_ascii(row[1]))
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[index : index + shingle_size]) for index in starts}
        )

    def is_similar(a: set, b: set) -> bool:
        overlap = len(a & b)
        return overlap > 0 and 100 * overlap >= similarity.min_percent * (
            len(a) + len(b) - overlap
        )

    neighbors = [
        {j for j, b in enumerate(shingle_sets) if is_similar(a, b)} - {i}
        for i, a in enumerate(shingle_sets)
    ]
    expected = []
    for index, row in enumerate(documents):
        visited = {index}
        while frontier := set().union(*[neighbors[node] for node in visited]) - visited:
            visited |= frontier
        doc_ids = {documents[node][0] for node in visited} - {None}
        component = min(doc_ids, default=None), len(visited)
        expected.append(
            (row[0], len(shingle_sets[index]), *component, len(neighbors[index]))
        )
    return expected


LONG_TEXT = " ".join(generate_words(99, 30_000))

# Null, empty and very long texts, unusual whitespace, duplicate rows and null ids.
EDGE_CASE_DOCUMENTS = [
    (901, None, None),
    (902, "", "a"),
    (903, " \t\n\v\f\r ", "a"),
    (904, "\0 no\N{NO-BREAK SPACE}break \x1c\x85 \U0001f600 İSTANBUL É\r\n", "b"),
    (905, LONG_TEXT, "b"),
    (906, "x" * 20_000, None),
    (907, "the same row twice", "a"),
    (907, "the same row twice", "a"),
    (None, "a text without an id", "b"),
]
