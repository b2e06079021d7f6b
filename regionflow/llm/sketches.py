"""Prefilter isolated matches before shuffling any text for alignment.

As a corpus grows, more of a document's seeds occur elsewhere by chance or in common phrases.
A text's *sketch* has one non-zero hash byte per word. Equal words hash to equal bytes, so a match
that cannot extend to a passage between two sketches cannot do so between their texts either.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionflow.llm.arrays import Ragged, Words, slice_batches
from regionflow.llm.chaining import FLANK_SKIP, FLANK_WORDS, MatchConfig
from regionflow.llm.contexts import is_long_enough
from regionflow.operators.skew import lookup

# Sketches are joined in overlapping chunks, so the cost per match does not grow with text length.
_PIECE_WORDS = 2048
# Number of flanking words compared for each edit allowed in the flank.
_WORDS_PER_EDIT = 3


def build_sketches(texts: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, text ``size`` in bytes, and ``sketch``."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = Words.of(batch["text"]).hashes()
            sketch = Ragged(
                np.maximum(words.values.astype(np.uint8), 1), words.offsets
            ).to_bytes()
            size = pc.binary_length(batch["text"]).cast(pa.int64())
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "size": size, "sketch": sketch}
            )

    return texts.mapInArrow(sketch_batches, "doc_id long, size long, sketch binary")


def filter_alignment_candidates(
    matches: DataFrame, sketches: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return the distinct isolated ``matches`` that may yield a passage as single-match chains.

    Each match is ``words`` words long, shorter than a passage. It begins at ``start`` in document
    ``doc_id`` and at ``source_start`` in document ``source_id``.
    """
    width = sum(_band(config))
    last_chunk = (F.length("sketch") / _PIECE_WORDS).cast("int")
    overlap = 2 * width + config.min_words
    chunk = F.substring(
        "padded", F.col("piece") * _PIECE_WORDS + 1, _PIECE_WORDS + overlap
    )
    chunks = (
        sketches.where("doc_id IS NOT NULL")
        .withColumn("padded", F.concat(F.lit(bytes(width)), "sketch"))
        .withColumn("piece", F.explode(F.sequence(F.lit(0), last_chunk)))
        .select(F.col("doc_id").alias("owner"), "piece", chunk.alias("sketch"))
    )

    def with_flanks(
        df: DataFrame, output_col: str, id_col: str, start_col: str
    ) -> DataFrame:
        join_keys = {
            "owner": F.col(id_col),
            "piece": (F.col(start_col) / _PIECE_WORDS).cast("int"),
        }
        start = F.col(start_col) % _PIECE_WORDS + 1
        sides = [
            F.substring("sketch", i, width)
            for i in (start, start + width + F.col("words"))
        ]
        flanks = F.rpad(F.concat(*sides), 2 * width, F.lit(bytes(1)))
        joined = lookup(df.withColumns(join_keys), chunks, list(join_keys), "inner")
        return joined.select(*df.columns, flanks.alias(output_col))

    match_cols = matches.columns

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "own"):
            flank_bytes = (
                Ragged.of_bytes(batch[name]).values for name in ("own", "other")
            )
            flanks = (values.reshape(-1, 2 * width).T.copy() for values in flank_bytes)
            is_candidate = _may_extend(*flanks, batch["words"].to_numpy(), config)
            yield batch.select(match_cols).filter(is_candidate)

    with_source_flanks = with_flanks(matches, "other", "source_id", "source_start")
    with_all_flanks = with_flanks(with_source_flanks, "own", "doc_id", "start")
    return with_all_flanks.mapInArrow(filter_batches, matches.schema).distinct()


def _band(config: MatchConfig) -> tuple[int, int]:
    """Return the number of flanking words to compare and the maximum shift that edits can cause."""
    num_words = max(
        _WORDS_PER_EDIT * (config.flank_edits + 1), 2 * FLANK_WORDS + FLANK_SKIP
    )
    return num_words, max(config.flank_edits, FLANK_SKIP)


def _may_extend(
    targets: np.ndarray,
    sources: np.ndarray,
    match_lengths: np.ndarray,
    config: MatchConfig,
) -> np.ndarray:
    """Return a mask of the matches that may yield a passage, given their lengths in words.

    Each column of ``targets`` and ``sources`` holds the left and right flanks of one match.
    """
    middle = len(targets) // 2
    sides = np.s_[middle - 1 :: -1], np.s_[middle:]
    left, right = (
        _diagonal_matches(targets[side], sources[side], config) for side in sides
    )
    max_left = _reaches(left, config)
    max_right = _reaches(right, config)
    long_enough = is_long_enough(
        max_left + (match_lengths - config.seed_words), max_right, config
    )
    return long_enough | _may_continue_chain(left) | _may_continue_chain(right)


def _diagonal_matches(
    targets: np.ndarray, sources: np.ndarray, config: MatchConfig
) -> np.ndarray:
    """Return a mask of equal target and source hashes, indexed by (diagonal, flank word, match)."""
    num_words, max_shift = _band(config)
    targets, sources = targets[:num_words], np.pad(sources, ((max_shift, 0), (0, 0)))
    is_equal = np.stack(
        [sources[i : i + num_words] == targets for i in range(2 * max_shift + 1)]
    )
    return is_equal & (targets > 0)


def _reaches(is_equal: np.ndarray, config: MatchConfig) -> np.ndarray:
    """Return the maximum extension in words, indexed by (edit budget, match).

    Each word that matches on no diagonal costs one edit.
    """
    costs = np.cumsum(~is_equal.any(axis=0), axis=0, dtype=np.int32)
    lengths = np.stack(
        [(costs <= edits).sum(axis=0) for edits in range(config.flank_edits + 1)]
    )
    return np.where(lengths < len(costs), lengths, FLANK_WORDS + config.margin)


def _may_continue_chain(is_equal: np.ndarray) -> np.ndarray:
    """Return whether a chain may continue from each match and lead to an adjacent passage."""
    middle = len(is_equal) // 2
    n_starts = FLANK_WORDS + FLANK_SKIP
    band = is_equal[middle - FLANK_SKIP : middle + FLANK_SKIP + 1]
    return np.all([band[:, i : i + n_starts] for i in range(FLANK_WORDS)], axis=0).any(
        axis=(0, 1)
    )
