"""Join hashed word n-grams (*seeds*) to their first occurrence in a corpus.

A corpus has a seed for every word or two, so seeds are shuffled in binary *packs*, each holding
many records from one hash bucket. A *hit* pairs an occurrence with its *source*, the earliest
occurrence known so far. Within a batch, only a seed's first occurrence is sent to the seed's
bucket. The rest go to a bucket salted with that occurrence's document id, where they later receive
the resolved source. This keeps frequent seeds from causing skew.
"""

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from regionflow.llm.arrays import Ragged, mix64, slice_batches
from regionflow.operators.frames import shuffle_partitions

RUNS_SCHEMA = "doc_id long, runs array<long>"

_PACKS_SCHEMA = "bucket int, hits binary"
_HIT_DTYPE = np.dtype(
    [
        ("seed", "i8"),
        ("doc_id", "i8"),
        ("source_id", "i8"),
        ("start", "i4"),
        ("source_start", "i4"),
    ]
)

# Maximum bytes of input text whose seeds go into one bucket.
_BUCKET_BYTES = 10 * 2**20
_HIT_BATCH_SIZE = 2**18
# Avoid a power of two: that stride would map a hit's bytes to the same CPU cache set.
_HITS_PER_PACK = 4000


def choose_bucket_count(texts: DataFrame, text_bytes: int) -> int:
    """Return the bucket count for ``text_bytes`` of text, a multiple of the partition count."""
    n_partitions = shuffle_partitions(texts)
    return n_partitions * math.ceil(text_bytes / _BUCKET_BYTES / n_partitions)


def match_first_occurrences(
    texts: DataFrame,
    extract_seeds: Callable[[pa.RecordBatch], pa.RecordBatch],
    ngram_size: int,
    n_buckets: int,
    with_firsts: bool = False,
    column: str = "text",
) -> DataFrame:
    """Join seeds to their first occurrences, and merge overlapping or adjacent matches.

    Each seed spans ``ngram_size`` words. ``extract_seeds`` returns the ``seed``, ``doc_id`` and
    ``start`` of the seeds in a batch of ``texts``. A document's ``runs`` holds its matches as
    flattened (source id, start, source start, word count) tuples. If ``with_firsts`` is set, the
    first occurrence of a repeated seed also matches itself. Batches are sliced by the size of
    ``column``.
    """

    def bucket_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hits in _batch_hits(map(extract_seeds, slice_batches(batches, column))):
            _propagate_earliest_source(hits)
            keys = np.where(
                _is_first_occurrence(hits), hits["seed"], _shuffle_keys(hits)
            )
            yield from _pack_hits(hits, keys % n_buckets).to_batches()

    def resolve_sources(packs: pa.Table) -> pa.Table:
        hits = _unpack_hits(packs)
        keys = _shuffle_keys(hits)
        _propagate_earliest_source(hits)
        duplicate_indices = np.flatnonzero(~_is_first_occurrence(hits))
        hits = hits.take(duplicate_indices)
        keys = keys[duplicate_indices]
        if with_firsts:
            first_hits = hits.take(np.unique(hits["seed"], return_index=True)[1])
            first_hits["doc_id"], first_hits["start"] = (
                first_hits["source_id"],
                first_hits["source_start"],
            )
            hits = np.append(hits, first_hits)
            keys = np.append(keys, _shuffle_keys(first_hits))
        return _pack_hits(hits, keys % n_buckets)

    def propagate_sources(packs: pa.Table) -> pa.Table:
        hits = _unpack_hits(packs)
        _propagate_earliest_source(hits)
        # The seed hash is no longer needed; zero it so the shuffle data compresses better.
        hits["seed"] = 0
        return _pack_hits(hits, _hash_ids(hits["doc_id"]) % n_buckets)

    def merge_hits(packs: pa.Table) -> pa.Table:
        return _merged(_unpack_hits(packs), ngram_size)

    df = texts.mapInArrow(bucket_hits, _PACKS_SCHEMA)
    for step, schema in (
        (resolve_sources, _PACKS_SCHEMA),
        (propagate_sources, _PACKS_SCHEMA),
        (merge_hits, RUNS_SCHEMA),
    ):
        partitioned = df.repartitionById(shuffle_partitions(texts), "bucket")
        df = partitioned.groupBy("bucket").applyInArrow(step, schema)
    return df


def _batch_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Combine seed batches into larger hit arrays, initializing each hit as its own source."""
    buffer = []
    for seeds in batches:
        buffer.append(seeds)
        if sum(map(len, buffer)) >= _HIT_BATCH_SIZE:
            yield _as_hits(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield _as_hits(pa.concat_batches(buffer))


def _as_hits(seeds: pa.RecordBatch) -> np.ndarray:
    hits = np.empty(len(seeds), _HIT_DTYPE)
    hits["seed"] = seeds["seed"].to_numpy()
    hits["doc_id"] = hits["source_id"] = seeds["doc_id"].to_numpy()
    hits["start"] = hits["source_start"] = seeds["start"].to_numpy()
    return hits


def _propagate_earliest_source(hits: np.ndarray) -> None:
    """Set each hit's source, in place, to the earliest among all hits with the same seed."""
    order = _find_duplicate_candidates(hits["seed"])
    order = order[np.argsort(hits["seed"][order])]
    seeds = hits["seed"][order]
    is_boundary = np.ones(len(order) + 1, bool)
    is_boundary[1:-1] = seeds[1:] != seeds[:-1]
    is_repeated = ~(is_boundary[:-1] & is_boundary[1:])
    indices = order[is_repeated]
    group_starts = np.flatnonzero(is_boundary[:-1][is_repeated])
    groups = Ragged(indices, np.append(group_starts, len(indices)))
    source_ids = hits["source_id"][indices]
    min_ids = groups.spread(np.minimum.reduceat(source_ids, group_starts))
    source_starts = np.where(
        source_ids == min_ids, hits["source_start"][indices], np.iinfo(np.int32).max
    )
    hits["source_id"][indices] = min_ids
    hits["source_start"][indices] = groups.spread(
        np.minimum.reduceat(source_starts, group_starts)
    )


def _find_duplicate_candidates(seeds: np.ndarray) -> np.ndarray:
    """Return the indices of seeds whose low bits match those of another seed.

    Indices are packed into the sort keys because sorting values is much faster than ``argsort``.
    """
    index_bits = len(seeds).bit_length()
    keys = seeds << index_bits
    keys |= np.arange(len(seeds))
    keys.sort()
    matches_previous = np.zeros(len(seeds) + 1, bool)
    matches_previous[1:-1] = (keys[1:] ^ keys[:-1]).view(np.uint64) < 2**index_bits
    return keys[matches_previous[:-1] | matches_previous[1:]] & (2**index_bits - 1)


def _is_first_occurrence(hits: np.ndarray) -> np.ndarray:
    return (hits["doc_id"] == hits["source_id"]) & (
        hits["start"] == hits["source_start"]
    )


def _shuffle_keys(hits: np.ndarray) -> np.ndarray:
    return hits["seed"] ^ _hash_ids(hits["source_id"])


def _hash_ids(ids: np.ndarray) -> np.ndarray:
    return mix64(ids.astype(np.uint64)).view(np.int64)


def _pack_hits(hits: np.ndarray, buckets: np.ndarray) -> pa.Table:
    """Serialize hits into packs by bucket, transposing the bytes for better compression."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    hits = _xor_sources(hits.take(order))
    buckets = buckets[order]
    is_pack_start = np.diff(buckets, prepend=-1) != 0
    is_pack_start[::_HITS_PER_PACK] = True
    data = hits.view(np.uint8).reshape(-1, _HIT_DTYPE.itemsize)
    bounds = pairwise([*np.flatnonzero(is_pack_start).tolist(), len(hits)])
    # Without the copy, NumPy takes ten times as long to gather the bytes.
    packs = pa.array(
        [data[start:stop].T.copy().tobytes() for start, stop in bounds], pa.binary()
    )
    return pa.table({"bucket": buckets[is_pack_start].astype(np.int32), "hits": packs})


def _unpack_hits(table: pa.Table) -> np.ndarray:
    packs = Ragged.of_bytes(table["hits"].combine_chunks())
    data = np.empty_like(packs.values)
    itemsize = _HIT_DTYPE.itemsize
    for start, stop in pairwise(packs.offsets.tolist()):
        data[start:stop].reshape(-1, itemsize).T[:] = packs.values[start:stop].reshape(
            itemsize, -1
        )
    return _xor_sources(data.view(_HIT_DTYPE))


def _xor_sources(hits: np.ndarray) -> np.ndarray:
    """XOR-encode sources against their hits in place, giving mostly zeros. Reapply to decode."""
    hits["source_id"] ^= hits["doc_id"]
    hits["source_start"] ^= hits["start"]
    return hits


def _merged(hits: np.ndarray, ngram_size: int) -> pa.Table:
    keys = (
        hits["start"],
        hits["source_start"] - hits["start"],
        hits["source_id"],
        hits["doc_id"],
    )
    order = np.lexsort(keys)
    start, offset, source_id, doc_id = (key[order] for key in keys)
    is_run_start = np.ones(len(hits), bool)
    is_run_start[1:] = (
        (np.diff(doc_id) != 0) | (np.diff(source_id) != 0) | (np.diff(offset) != 0)
    )
    is_run_start[1:] |= np.diff(start) > ngram_size
    run_starts = np.flatnonzero(is_run_start)
    run_lengths = (
        start[np.append(run_starts[1:], len(hits)) - 1] + ngram_size - start[run_starts]
    )
    runs = np.column_stack(
        [
            source_id[run_starts],
            start[run_starts],
            (start + offset)[run_starts],
            run_lengths,
        ]
    )
    ids, counts = np.unique(doc_id[run_starts], return_counts=True)
    return pa.table(
        {"doc_id": ids, "runs": Ragged.of_sizes(runs.ravel(), 4 * counts).to_lists()}
    )
