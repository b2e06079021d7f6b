"""Column expressions and DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str = "text") -> Column:
    """Return the column ``name`` with nulls replaced by the empty string."""
    return F.coalesce(F.col(name), F.lit(""))


def id_and_text(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Select only ``doc_id``, non-null ``text`` and ``extra_columns`` to avoid name collisions."""
    columns = {
        "doc_id": F.col("doc_id").cast("long"),
        "text": text_or_empty(),
        **extra_columns,
    }
    return docs.select(*[value.alias(name) for name, value in columns.items()])


def words_of(text: Column) -> Column:
    """Split ``text`` on ASCII whitespace into an array of words, preserving order."""
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def fold_of(n_folds: int) -> Column:
    """Hash ``doc_id`` to a deterministic fold in ``[0, n_folds)``, or null for a null id."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def top_by_count(counts: DataFrame, limit: int) -> pa.Table:
    """Collect at most ``limit`` rows with the highest ``count`` from the materialized ``counts``.

    The cutoff comes from a histogram, because ``orderBy().limit()`` would send ``limit`` rows from
    every partition to a single task.
    """
    bucket = F.floor(16 * F.log2("count"))
    histogram = sorted(counts.groupBy(bucket).count().collect(), reverse=True)
    totals = accumulate(size for _, size in histogram)
    excluded = [
        row[0] for row, total in zip(histogram, totals, strict=True) if total > limit
    ]
    return counts.where(bucket > max(excluded, default=-1)).toArrow().combine_chunks()


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
