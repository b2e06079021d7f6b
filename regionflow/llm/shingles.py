"""Word shingle sets, and the size and prefix filter bounds implied by a Jaccard threshold."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from regionflow.llm.arrays import (
    LOWER_CASE,
    Ragged,
    Words,
    distinct_per_row,
    window_hashes,
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for the Jaccard similarity join.

    Two documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity
    of at least ``min_percent`` percent.

    The other settings affect only the execution plan, never the result. A block is limited to
    roughly ``block_sets`` sets and ``block_shingles`` shingles, and the ``frequent_shingles`` most
    common shingles are available to every task.
    """

    shingle_words: int = 5
    min_percent: int = 75
    block_sets: int = 128
    block_shingles: int = 2**19
    frequent_shingles: int = 2**18

    def __post_init__(self) -> None:
        if not 0 < self.min_percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "min_percent must be from 1 to 100, and shingle_words at least 1"
            )

    def least_overlap(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap with a matching set, which is also that set's minimum size."""
        return -(-size * self.min_percent // 100)

    def surplus(self, size: np.ndarray) -> np.ndarray:
        """Return how far a prefix extends beyond the minimum that prefix filtering requires."""
        return self.least_overlap(size) // 8

    def prefix(self, size: np.ndarray) -> np.ndarray:
        """Return the prefix length for a set of the given size."""
        return np.minimum(
            size, size - self.least_overlap(size) + 1 + self.surplus(size)
        )

    def spare(self, size: np.ndarray) -> np.ndarray:
        """Return the guaranteed prefix overlap with any matching set, minus one."""
        return self.surplus(self.least_overlap(size))

    def short_prefix(self, size: np.ndarray) -> np.ndarray:
        """Return the prefix length guaranteed to overlap any matching set at least as large."""
        min_overlap = -(-2 * size * self.min_percent // (100 + self.min_percent))
        return size - min_overlap + 1

    def band(self, size: Column) -> Column:
        """Return the size bucket. Matching sets always fall in the same or adjacent buckets."""
        return F.floor(F.log(size) / (math.log(100 / self.min_percent) + 1e-6))

    def sets_of(self, texts: pa.Array) -> Ragged:
        """Return the sorted, distinct 64-bit shingle hashes of each text."""
        words = Words.of(texts, LOWER_CASE).hashes()
        width = self.shingle_words
        shingles = Ragged(window_hashes(words.values, width), words.offsets)
        for row in np.flatnonzero((words.sizes > 0) & (words.sizes < width)):
            shingles[row][:] = window_hashes(words[row], width)
        last_start = np.maximum(words.sizes - width, 0)
        return distinct_per_row(
            shingles.where(words.places() <= words.spread(last_start))
        )[0]
