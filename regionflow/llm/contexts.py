"""Find the source of a duplicated passage among all occurrences of a seed.

An occurrence's *context* holds the word hashes of its seed plus a margin on each side, zero-padded
past the text boundaries. Two filters prune candidate pairs without false negatives: an occurrence
must have enough shared phrases around it, and a pair must share one of the rarest words in the
later context. The remaining pairs go through bit-parallel alignment, using one bit per pair.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from regionflow.llm.arrays import Ragged, split_ranges_by_size, ranges, mix64
from regionflow.llm.chaining import Match, MatchConfig, passage_around

TILE_KEYS = ("seed", "row", "column")

_CONTEXT_BATCH_SIZE = 512
_CANDIDATE_BATCH_SIZE = 2**20
_ALIGNMENT_BATCH_SIZE = 4000
# Number of sources tried per context in the first round, and the growth factor for later rounds.
_TURN_FACTOR = 3


def contexts_at(
    words: Ragged, positions: np.ndarray, matching: MatchConfig
) -> pa.BinaryArray:
    """Extract the context of the seed at each of ``positions`` in the word hashes."""
    rows = np.searchsorted(words.offsets, positions, side="right")[:, None] - 1
    idx = positions[:, None] + np.arange(
        -matching.margin, matching.seed_words + matching.margin
    )
    in_bounds = (words.offsets[rows] <= idx) & (idx < words.offsets[rows + 1])
    hashes = (words.values.take(idx, mode="clip").astype(np.uint32) | 1) * in_bounds
    return Ragged.of_sizes(hashes.ravel(), np.full(len(idx), idx.shape[1])).to_bytes()


def may_lie_in_passage(
    seeds: np.ndarray,
    flank_sizes: tuple[np.ndarray, np.ndarray],
    phrases: np.ndarray,
    matching: MatchConfig,
    as_source: bool,
) -> np.ndarray:
    """Return a mask of seeds that could be in a passage if each unlisted phrase needs an edit.

    ``seeds`` and ``phrases`` are start positions. ``flank_sizes`` holds the number of words before
    and after each seed.
    """
    phrases = _distinct(phrases)
    mirrored = -seeds - matching.seed_words, -phrases[::-1] - matching.phrase_words
    left_extents = np.clip(_phrase_reaches(*mirrored, matching), 0, flank_sizes[0])
    right_extents = np.clip(
        _phrase_reaches(seeds, phrases, matching), 0, flank_sizes[1]
    )
    # Each edit may be an insertion, making the copy one word longer than its source.
    insertions = np.arange(matching.flank_edits + 1)[:, None] * as_source
    return is_long_enough(
        left_extents + insertions, right_extents + insertions, matching
    )


def _phrase_reaches(
    seeds: np.ndarray, phrases: np.ndarray, matching: MatchConfig
) -> np.ndarray:
    """Return the maximum extension past each seed in words, indexed by edit count and seed."""
    limits = np.iinfo(np.int64)
    is_run_start = np.diff(phrases, prepend=phrases[:1]) != 1
    run_starts = np.append(limits.min, phrases[is_run_start])
    run_ends = np.append(limits.min, phrases[np.roll(is_run_start, -1)] + 1)
    extents, pos = [], seeds
    for _ in range(matching.flank_edits + 1):
        unshared_pos = np.maximum(
            pos, run_ends[np.searchsorted(run_starts, pos, side="right") - 1]
        )
        pos = unshared_pos + matching.phrase_words
        extents.append(pos - 1 - seeds - matching.seed_words)
    return np.stack(extents)


def is_long_enough(
    lefts: np.ndarray, rights: np.ndarray, matching: MatchConfig
) -> np.ndarray:
    """Return a mask of seeds that extend far enough to meet the length and edit rate limits.

    ``lefts`` and ``rights`` hold the extension on each side in words, by edit count and seed.
    """
    lefts = lefts.astype(np.int32) + matching.seed_words
    rights = rights.astype(np.int32)
    sizes = np.arange(
        matching.min_words, lefts.max(initial=0) + rights.max(initial=0) + 1
    )
    edits = np.arange(len(lefts) + len(rights))[:, None]
    min_sizes = matching.min_words + np.searchsorted(
        matching.max_edit_rate * sizes, edits
    )
    is_valid = np.zeros(lefts.shape[1], bool)
    min_sizes = min_sizes.astype(np.int32)
    for left_edits, left in enumerate(lefts):
        is_valid |= left >= (
            min_sizes[left_edits : left_edits + len(rights)] - rights
        ).min(axis=0)
    return is_valid


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.diff(values, prepend=values[:1] - 1) != 0]


def find_sources(tiles: pa.Table, matching: MatchConfig) -> pa.Table:
    """Match each query occurrence (``seeks`` is true) to the first aligning source in its tile."""
    occ = _Seats.of(tiles)
    first_sources = np.full(len(tiles), len(tiles))
    for rows, source_rows in _candidate_pairs(occ, matching):
        _update_first_sources(occ, rows, source_rows, first_sources, matching)
    rows = np.flatnonzero(first_sources < len(tiles))
    source_rows = first_sources[rows]
    sizes = np.full(len(rows), matching.seed_words)
    runs = np.column_stack(
        [occ.ids[source_rows], occ.starts[rows], occ.starts[source_rows], sizes]
    )
    runs = Ragged.of_sizes(runs.ravel(), [4] * len(rows))
    return pa.table({"doc_id": occ.ids[rows], "runs": runs.to_lists()})


@dataclass(frozen=True)
class _Seats:
    """Seed occurrences grouped by tile number, with sources and queries each in corpus order.

    ``seeks`` flags queries. In a run of one repeated word, ``follows`` flags occurrences that start
    one word after the previous one. Two such continuations align if their predecessors do, so only
    the first pair on each diagonal is checked.
    """

    tiles: np.ndarray
    seeks: np.ndarray
    ids: np.ndarray
    starts: np.ndarray
    contexts: np.ndarray
    follows: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "_Seats":
        """Build sorted occurrence arrays from ``table``."""
        sort_cols = *TILE_KEYS, "seeks", "doc_id", "start"
        table = table.sort_by([(name, "ascending") for name in sort_cols])
        *keys, is_query, ids, starts = (table[name].to_numpy() for name in sort_cols)
        tiles = np.append(0, np.cumsum(np.diff(keys).any(axis=0)))
        contexts = Ragged.of_bytes(table["context"].combine_chunks(), np.uint32).values
        contexts = contexts.reshape(len(table), -1)
        continues_run = ~np.diff([tiles, is_query, ids]).any(axis=0) & (
            np.diff(starts) == 1
        )
        continues_run &= (contexts[1:, :-1] == contexts[:-1, 1:]).all(axis=1)
        return cls(
            tiles, is_query, ids, starts, contexts, np.append(False, continues_run)
        )

    def stretches(self) -> np.ndarray:
        """Return the remaining run length at each row, including the row itself."""
        run_ends = np.append(np.flatnonzero(~self.follows), len(self.follows))
        return run_ends[np.cumsum(~self.follows)] - np.arange(len(self.follows))


@dataclass(frozen=True)
class _WordIndex:
    """Inverted index from sorted (tile, word, column) keys to context ``rows``."""

    keys: np.ndarray
    rows: np.ndarray
    reach: int
    bits: tuple[int, int]

    @classmethod
    def of(
        cls, contexts: np.ndarray, tiles: np.ndarray, rows: np.ndarray, radius: int
    ) -> "_WordIndex":
        """Index ``rows`` under their ``tiles`` for word lookups within ``radius`` columns."""
        words = contexts[rows]
        # For a run of one repeated word, both ends and one entry per lookup window are enough.
        is_indexed = words > 0
        is_interior = (words[:, 1:-1] == words[:, :-2]) & (
            words[:, 1:-1] == words[:, 2:]
        )
        is_interior[:, :: 2 * radius + 1] = False
        is_indexed[:, 1:-1] &= ~is_interior
        bit_widths = (words.shape[1] + radius).bit_length(), (
            2 * len(contexts)
        ).bit_length()
        keys, row_idx = _word_keys(words, tiles, is_indexed, *bit_widths)
        return cls(keys, rows[row_idx], radius, bit_widths)

    def near(self, contexts: np.ndarray, tiles: np.ndarray) -> np.ndarray:
        """Return the start and end offsets of each word's entries within ``reach`` columns."""
        keys, row_idx = _word_keys(contexts, tiles, contexts > 0, *self.bits)
        flat_idx = row_idx * contexts.shape[1] + (keys & (2 ** self.bits[0] - 1))
        starts, ends = bounds = np.zeros((2, contexts.size), np.int32)
        starts[flat_idx] = np.searchsorted(self.keys, keys - self.reach)
        ends[flat_idx] = np.searchsorted(self.keys, keys + self.reach, side="right")
        return bounds.reshape(2, *contexts.shape)


def _word_keys(
    contexts: np.ndarray,
    tiles: np.ndarray,
    mask: np.ndarray,
    column_bits: int,
    row_bits: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, bit-packed (tile, hash, column) keys and rows for the words in ``mask``.

    The row is stored in the low bits during the sort. Truncating a hash only adds candidates.
    """
    # Tile numbers in one index are consecutive and fewer than the modulus, so they cannot collide.
    tiles = tiles % (4 * _CONTEXT_BATCH_SIZE)
    tile_shift = 63 - (4 * _CONTEXT_BATCH_SIZE - 1).bit_length()
    keys = contexts[mask].astype(np.int64) << (tile_shift - 32)
    keys &= -1 << (column_bits + row_bits)
    keys |= np.repeat(
        tiles << tile_shift | np.arange(len(tiles)), np.count_nonzero(mask, axis=1)
    )
    keys |= np.broadcast_to(np.arange(mask.shape[1]) << row_bits, mask.shape)[mask]
    keys.sort()
    return keys >> row_bits, keys & (2**row_bits - 1)


def _candidate_pairs(
    occ: _Seats, matching: MatchConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield sorted batches of (query, earlier source) row pairs that share a signature word."""
    ids, tiles, buffer = occ.ids, occ.tiles, []
    tile_offsets = np.append(0, np.cumsum(np.bincount(tiles)))
    for low, high in split_ranges_by_size(np.diff(tile_offsets), _CONTEXT_BATCH_SIZE):
        rows = np.arange(tile_offsets[low], tile_offsets[high])
        queries = rows[occ.seeks[rows]]
        sources = rows[~occ.seeks[rows]]
        # Queries that continue a run probe a separate tile with only the head of each source run.
        heads = sources[~occ.follows[sources] & occ.follows[queries].any()]
        to_index = np.append(2 * tiles[sources], 2 * tiles[heads] + 1), np.append(
            sources, heads
        )
        index = _WordIndex.of(occ.contexts, *to_index, matching.flank_edits)
        for batch in _chunk_rows(queries, _CONTEXT_BATCH_SIZE):
            words = occ.contexts[batch]
            starts, ends = index.near(words, 2 * tiles[batch] + occ.follows[batch])
            is_signature = _select_signature_words(words, ends - starts, matching)
            is_repeat = is_signature[:, :-1] & (words[:, 1:] == words[:, :-1])
            starts[:, 1:] = np.maximum(starts[:, 1:], ends[:, :-1] * is_repeat)
            counts = (ends - starts) * is_signature
            totals = counts.sum(axis=1)
            for start, stop in split_ranges_by_size(totals, _CANDIDATE_BATCH_SIZE):
                hits = ranges(
                    starts[start:stop].ravel(), counts[start:stop].ravel()
                ).values
                query = np.repeat(batch[start:stop], totals[start:stop])
                source = index.rows[hits]
                buffer.append(
                    _distinct((query * len(ids) + source)[ids[source] < ids[query]])
                )
                if sum(map(len, buffer)) >= _CANDIDATE_BATCH_SIZE:
                    yield np.divmod(np.concatenate(buffer), len(ids))
                    buffer = []
    if buffer:
        yield np.divmod(np.concatenate(buffer), len(ids))


def _select_signature_words(
    contexts: np.ndarray, counts: np.ndarray, matching: MatchConfig
) -> np.ndarray:
    """Flag low-frequency words so that every passage containing the seed leaves one unedited."""
    margin = matching.margin
    max_edits = matching.flank_edits
    flanks = np.s_[margin - 1 :: -1], np.s_[-margin:]
    # The seed's first word is always a valid fallback, but it matches every source.
    is_signature = np.zeros(contexts.shape, bool)
    is_signature[:, margin] = True
    pending, threshold = np.arange(len(contexts)), 1
    min_thresholds = _min_count_thresholds(counts, matching)
    while len(pending := pending[counts[pending, margin] > threshold]):
        if len(rows := pending[min_thresholds[pending] <= threshold]):
            is_word = contexts[rows] > 0
            is_rare = is_word & (counts[rows] <= threshold)
            extents = []
            for flank in flanks:
                rare_counts = np.cumsum(is_rare[:, flank], axis=1, dtype=np.int32)
                is_rare[:, flank] &= rare_counts <= max_edits + 1
                extent = np.tile(is_word[:, flank].sum(axis=1), (max_edits + 1, 1))
                row, column = np.nonzero(is_rare[:, flank])
                extent[rare_counts[row, column] - 1, row] = column
                extents.append(extent)
            is_sufficient = ~is_long_enough(*extents, matching)
            is_signature[rows[is_sufficient]] = is_rare[is_sufficient]
            pending = np.setdiff1d(pending, rows[is_sufficient], assume_unique=True)
        threshold *= 2
    return is_signature


def _min_count_thresholds(counts: np.ndarray, matching: MatchConfig) -> np.ndarray:
    """Return a lower bound on each context's count threshold for signature words.

    The threshold must admit the rarest word of any minimum-length passage containing the seed.
    """
    slack = matching.min_words - matching.seed_words
    starts = (matching.margin - offset for offset in (0, slack // 2, slack))
    return np.max(
        [counts[:, pos : pos + matching.min_words].min(axis=1) for pos in starts],
        axis=0,
    )


def _update_first_sources(
    occ: _Seats,
    rows: np.ndarray,
    source_rows: np.ndarray,
    best: np.ndarray,
    matching: MatchConfig,
) -> None:
    """Update ``best`` in place with each row's earliest aligning source. Pairs must be sorted."""

    def is_aligned(*pair: int) -> bool:
        contexts = [occ.contexts[row] for row in pair]
        seed = Match(
            *(int(np.count_nonzero(ctx[: matching.margin])) for ctx in contexts), 0
        )
        return bool(
            passage_around(seed, *(ctx[ctx > 0].tolist() for ctx in contexts), matching)
        )

    run_lengths = occ.stretches()
    matched_spans = np.zeros_like(best)
    limit = _TURN_FACTOR
    while len(rows):
        spans = np.minimum(run_lengths[rows], run_lengths[source_rows])
        in_round = np.arange(len(rows)) - np.searchsorted(rows, rows) < limit
        for batch in _chunk_rows(np.flatnonzero(in_round), _ALIGNMENT_BATCH_SIZE):
            texts = occ.contexts[rows[batch]]
            sources = occ.contexts[source_rows[batch]]
            for pair in batch[_may_align(texts, sources, matching)].tolist():
                row, source_row, offsets = (
                    rows[pair],
                    source_rows[pair],
                    np.arange(spans[pair]),
                )
                current = best[row + offsets]
                if (current <= source_row + offsets).all() or is_aligned(
                    row, source_row
                ):
                    best[row + offsets] = np.minimum(current, source_row + offsets)
                    matched_spans[row] = max(matched_spans[row], len(offsets))
        is_pending = ~in_round & (spans > matched_spans[rows])
        rows = rows[is_pending]
        source_rows = source_rows[is_pending]
        limit = limit * _TURN_FACTOR


def _chunk_rows(rows: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (rows[start : start + size] for start in range(0, len(rows), size))


def _may_align(
    texts: np.ndarray, sources: np.ndarray, matching: MatchConfig
) -> np.ndarray:
    """Return a mask of pairs in which enough words around the seed align within the edit budget."""
    margin = matching.margin
    seed_words = matching.seed_words
    max_edits = matching.flank_edits
    texts, sources = texts.T.copy(), sources.T.copy()
    lefts = list(
        _align_pairs(texts[margin - 1 :: -1], sources[margin - 1 :: -1], max_edits)
    )
    for left_len in reversed(range(len(lefts) - 1)):
        lefts[left_len] |= lefts[left_len + 1]
    sizes = range(len(texts), matching.min_words - 1, -1)
    min_sizes = {
        min(matching.allowed_edits(size), 2 * max_edits): size for size in sizes
    }
    match_bits = np.zeros_like(lefts[0][0])
    for right_len, right in enumerate(
        _align_pairs(texts[-margin:], sources[-margin:], max_edits)
    ):
        for edits, size in min_sizes.items():
            if (min_left := max(0, size - seed_words - right_len)) < len(lefts):
                splits = slice(max(0, edits - max_edits), edits + 1)
                match_bits |= np.bitwise_or.reduce(
                    lefts[min_left][splits] & right[splits][::-1]
                )
    return np.unpackbits(match_bits, count=texts.shape[1]).view(bool)


def _align_pairs(
    texts: np.ndarray, sources: np.ndarray, max_edits: int
) -> Iterator[np.ndarray]:
    """Yield bitsets of aligned column pairs, indexed by edit count, for prefix lengths 0, 1, ...

    A non-empty prefix only counts as aligned if it ends in an unedited word.
    """
    # states[edits, diagonal] is a bitset of the pairs reaching that diagonal with that many edits.
    states = np.zeros(
        (max_edits + 1, 2 * max_edits + 1, -(-texts.shape[1] // 8)), np.uint8
    )
    states[0, max_edits] = 255
    yield np.full_like(states[:, max_edits], 255)
    sources = np.pad(sources, ((max_edits, max_edits), (0, 0)))
    for pos, words in enumerate(texts):
        prev_states = states & np.packbits(words > 0)
        if not prev_states.any():
            return
        is_equal = np.packbits(sources[pos : pos + 2 * max_edits + 1] == words, axis=1)
        # Defer the first edit until the first mismatch.
        unedited = prev_states[0, max_edits] & is_equal[max_edits]
        prev_states[0, max_edits] ^= unedited
        for edits in range(max_edits):
            prev_states[edits + 1, 1:] |= prev_states[edits, :-1]
        states = prev_states & is_equal
        states[0, max_edits] = unedited
        aligned = np.bitwise_or.reduce(states, axis=1)
        for edits in range(max_edits):
            aligned[edits + 1] |= aligned[edits]
        yield aligned
        states[1:] |= prev_states[:-1]
        states[1:, :-1] |= prev_states[:-1, 1:]
