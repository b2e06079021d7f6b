"""Shared helpers for models that use job titles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from regionflow.functions.basics import ColumnOrName
from regionflow.functions.clock import Time, utc_time


def title_words(title: ColumnOrName) -> Column:
    """Tokenize a full title into distinct lower-case words; a null title gives an empty array.

    Words must start with a letter. Bare numbers are ad identifiers and say nothing about the job.
    """
    lowercased = F.lower(F.coalesce(title, F.lit("")))
    return F.array_distinct(
        F.regexp_extract_all(lowercased, F.lit(r"\p{L}[\p{L}\p{M}\p{N}]*"), 0)
    )


def train_or_test(test_from: Time) -> Column:
    """Return ``train`` for an ad first fetched before ``test_from``, else ``test``.

    A time-based split matches production use, where a model scores ads newer than its training set.
    """
    return F.when(F.col("fetched_at") < utc_time(test_from), "train").otherwise("test")
