"""Vectorised NumPy and Arrow helpers for processing batches of text within a task."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Intermediate arrays use roughly 30 times as much memory as the input text.
SLICE_BYTES = 2**20

SPACE = ord(" ")
# Byte translation tables that map whitespace to spaces; LOWER_CASE also lowercases A-Z.
KEEP_CASE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LOWER_CASE = KEEP_CASE.lower()

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_SHORT_WORD_BYTES = 32


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: Sequence[int]) -> "Ragged":
        """Split ``values`` into rows of the given sizes."""
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "Ragged":
        """Build from an Arrow list array, treating null lists as empty rows."""
        sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls.of_sizes(pc.list_flatten(lists).to_numpy(), sizes)

    @classmethod
    def of_bytes(cls, strings: pa.Array, dtype: type = np.uint8) -> "Ragged":
        """Build a zero-copy ``dtype`` view of an Arrow string or binary array without nulls."""
        large_binary = strings.cast(pa.large_binary())
        _, offsets, data = large_binary.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            large_binary.offset : large_binary.offset + len(large_binary) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    def spread(self, per_row: np.ndarray) -> np.ndarray:
        """Repeat each element of ``per_row`` once for every value in the corresponding row."""
        return np.repeat(per_row, self.sizes)

    def places(self) -> np.ndarray:
        """Return the index of each value within its row."""
        return np.arange(len(self.values)) - self.spread(self.offsets[:-1])

    def sums(self, per_value: np.ndarray) -> np.ndarray:
        """Compute the per-row sums of ``per_value``, an array aligned with ``values``."""
        totals = np.zeros(
            len(self), np.float64 if per_value.dtype.kind == "f" else np.int64
        )
        nonempty = self.sizes > 0
        totals[nonempty] = np.add.reduceat(
            per_value, self.offsets[:-1][nonempty], dtype=totals.dtype
        )
        return totals

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean ``mask``, preserving the number of rows."""
        return Ragged.of_sizes(self.values[mask], self.sums(mask))

    def between(self, start: int, stop: int) -> "Ragged":
        """Return a zero-copy slice of the rows in ``[start, stop)``."""
        offsets = self.offsets[start : stop + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def take(self, row_indices: np.ndarray) -> "Ragged":
        """Select rows by index. Indices may repeat."""
        starts = self.offsets[row_indices]
        value_indices = ranges(starts, self.offsets[1:][row_indices] - starts)
        return Ragged(self.values[value_indices.values], value_indices.offsets)

    def followed_by(self, other: "Ragged") -> "Ragged":
        """Concatenate the rows of this array and ``other``."""
        sizes = np.append(self.sizes, other.sizes)
        return Ragged.of_sizes(np.append(self.values, other.values), sizes)

    def expand(self, lookup: "Ragged") -> "Ragged":
        """Replace each value ``i`` with ``lookup[i]``, flattening the result within each row."""
        parts = lookup.take(self.values)
        return Ragged(parts.values, parts.offsets[self.offsets])

    def to_lists(self) -> pa.ListArray:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_bytes(self) -> pa.BinaryArray:
        """Convert to an Arrow binary array."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        buffers = [None, offsets, pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> Ragged:
    """Build a ragged array whose row ``i`` is ``range(starts[i], starts[i] + sizes[i])``."""
    offsets = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    return Ragged(
        np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes), offsets
    )


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive row ranges whose sizes sum to about ``limit``, never splitting a row."""
    if len(sizes):
        chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
        yield from pairwise(
            [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(sizes)]
        )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into slices containing about ``limit`` bytes of ``column`` each."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, stop in split_ranges_by_size(sizes, limit):
            yield batch.slice(start, stop - start)
        # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()


def dictionary_encode_words(
    parts: Iterable[tuple[pa.Array, np.ndarray]],
) -> tuple[Ragged, pa.Array]:
    """Encode chunks of (words, word count per text) as word IDs and a shared vocabulary."""
    encoded, sizes = zip(
        *((words.dictionary_encode(), n) for words, n in parts), strict=True
    )
    unified = pa.chunked_array(encoded).unify_dictionaries().chunks
    word_ids = np.concatenate([chunk.indices.to_numpy() for chunk in unified])
    return Ragged.of_sizes(word_ids, np.concatenate(sizes)), unified[0].dictionary


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Words:
    """Byte offsets and lengths of the words in ``data``. ``starts`` has one row per text."""

    data: bytes
    starts: Ragged
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation: bytes = KEEP_CASE) -> "Words":
        """Split non-null texts on every byte that ``translation`` maps to a space."""
        padded = Ragged.of_bytes(
            pc.binary_join_element_wise("", texts.cast(pa.string()), " ")
        )
        data = padded.values.tobytes().translate(translation) + b" " * 8
        in_word = np.frombuffer(data, np.uint8) != SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = boundaries[::2].copy()
        ends = boundaries[1::2]
        return cls(
            data, Ragged(starts, np.searchsorted(starts, padded.offsets)), ends - starts
        )

    def hashes(self, prefix_bytes: int | None = None) -> Ragged:
        """Compute a 64-bit hash of each word, optionally truncated to ``prefix_bytes`` bytes."""
        starts = self.starts.values
        lengths = (
            np.minimum(self.lengths, prefix_bytes) if prefix_bytes else self.lengths
        )
        u64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        first_block = u64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(first_block + lengths.view(np.uint64) * _HASH_MULTIPLIER)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            block = (
                u64_view[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ block)
            pending = pending[remaining > 8]
        spans = zip(starts[pending].tolist(), lengths[pending].tolist(), strict=True)
        hashes[pending] = [
            xxhash.xxh3_64_intdigest(self.data[pos : pos + n]) for pos, n in spans
        ]
        return Ragged(hashes, self.starts.offsets)


def window_hashes(
    words: np.ndarray, width: int, starts: np.ndarray | None = None
) -> np.ndarray:
    """Combine ``width`` word hashes into an int64 n-gram hash at each start (default: all)."""
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    positions = slice(len(words)) if starts is None else starts
    combined = padded[positions].copy()
    for offset in range(1, width):
        combined *= _HASH_MULTIPLIER
        combined += padded[offset:][positions]
    return mix64(combined).view(np.int64)


def distinct_per_row(rows: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return each row's distinct values in ascending order, along with their counts."""
    sorted_rows = Ragged(rows.values.copy(), rows.offsets)
    for row in range(len(sorted_rows)):
        sorted_rows[row].sort()
    is_run_start = np.ones(len(sorted_rows.values) + 1, bool)
    is_run_start[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
    is_run_start[sorted_rows.offsets] = True
    return sorted_rows.where(is_run_start[:-1]), np.diff(np.flatnonzero(is_run_start))


@dataclass(frozen=True)
class HashIndex:
    """Maps distinct 64-bit hashes to their indices in the sorted ``hashes`` array."""

    hashes: np.ndarray
    # Prefilter keyed by the low bits of a hash. Rejects most absent hashes without a binary search.
    has_ending: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray) -> "HashIndex":
        """Build an index from signed ``hashes``."""
        prefilter = np.zeros(8 << len(hashes).bit_length(), bool)
        prefilter[hashes & (len(prefilter) - 1)] = True
        return cls(np.sort(hashes), prefilter)

    def __len__(self) -> int:
        return len(self.hashes)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the index of each hash, or -1 if it is not found."""
        indices = np.full(len(hashes), -1, np.int32)
        candidates = np.flatnonzero(
            self.has_ending[hashes & (len(self.has_ending) - 1)]
        )
        positions = np.minimum(
            np.searchsorted(self.hashes, hashes[candidates]), len(self) - 1
        )
        indices[candidates] = np.where(
            self.hashes[positions] == hashes[candidates], positions, -1
        )
        return indices

    def numbers_in(self, rows: Ragged) -> Ragged:
        """Map each row of hashes to their indices, dropping hashes that are not found."""
        indices = self.find(rows.values)
        return Ragged(indices, rows.offsets).where(indices >= 0)
