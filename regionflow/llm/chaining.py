"""Chain exact matches between two texts and align each chain into fuzzy-matched passages.

Positions are zero-based word offsets, and end positions are exclusive.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import product
from typing import NamedTuple

# Flank extension may skip up to FLANK_SKIP words if the next FLANK_WORDS words match exactly.
FLANK_SKIP = 3
FLANK_WORDS = 4
_FLANK_SKIPS = sorted(
    product(range(FLANK_SKIP + 1), repeat=2), key=lambda skip: (max(skip), -min(skip))
)[1:]


class Match(NamedTuple):
    """An exact match of length ``words`` at ``start`` (text) and ``source_start`` (source)."""

    start: int
    source_start: int
    words: int


class Passage(NamedTuple):
    """A text span aligned to a source span with ``edits`` word-level edits."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds and search parameters for detecting duplicate passages.

    A passage has at least ``min_words`` words, an edit rate of at most ``max_edit_rate``, and at
    most ``max_gap_edits`` edits in any one gap. Its first and last words must match exactly.
    A chain scores 1 per matched word, with a penalty of ``gap_cost`` per word skipped in either
    text. No single gap may exceed ``max_gap`` words.
    """

    min_words: int = 50
    max_edit_rate: float = 0.1
    max_gap_edits: int = 8
    gap_cost: float = 0.05
    max_gap: int = 80

    def __post_init__(self) -> None:
        if self.min_words < 1 or not 0 <= self.max_edit_rate < 1:
            raise ValueError(
                "min_words must be positive, and max_edit_rate from 0 to below 1"
            )

    def allowed_edits(self, length: int) -> int:
        """Return the maximum number of edits allowed in a passage of ``length`` words."""
        return int(self.max_edit_rate * length)

    @cached_property
    def intact_words(self) -> int:
        """The exact-match length guaranteed in every passage, however its edits are distributed."""
        # Any longer passage splits into parts of these lengths, one with no higher an edit rate.
        lengths = range(self.min_words, 2 * self.min_words)
        return min(length // (self.allowed_edits(length) + 1) for length in lengths)

    @cached_property
    def seed_window(self) -> int:
        """The number of consecutive k-mers from which one seed is selected."""
        return math.ceil(self.intact_words / 3)

    @cached_property
    def seed_words(self) -> int:
        """The seed length, chosen so that a full window of k-mers fits in ``intact_words``."""
        return self.intact_words - self.seed_window + 1

    @cached_property
    def phrase_words(self) -> int:
        """The length of the short n-grams used to evaluate the context around a seed."""
        return math.ceil(self.intact_words / 2)

    @cached_property
    def flank_edits(self) -> int:
        """The edit budget on one side of a seed for a passage of ``2 * min_words`` words."""
        return self.allowed_edits(2 * self.min_words)

    @cached_property
    def margin(self) -> int:
        """How far a passage of ``2 * min_words`` words may extend past the seed in the source."""
        return 2 * self.min_words + self.flank_edits


def collinear_chains(
    matches: Sequence[Match], config: MatchConfig
) -> list[list[Match]]:
    """Partition ``matches`` into collinear chains, highest score first, in O(n log n) time."""
    if len(matches) == 1:
        return [list(matches)]
    matches = sorted(matches)
    scores, predecessors = _chain_scores(matches, config)
    chains, used = [], set()
    for index in sorted(range(len(matches)), key=lambda index: -scores[index]):
        chain = []
        while index is not None and index not in used:
            used.add(index)
            chain.append(matches[index])
            index = predecessors[index]
        if chain:
            chains.append(chain[::-1])
    return chains


def _chain_scores(
    matches: list[Match], config: MatchConfig
) -> tuple[list[float], list]:
    """Return the score of the best chain ending at each match, and the match's predecessor in it.

    The gap cost is linear, so a predecessor's priority is independent of its successor. A sweep
    over the text inserts each match into a Fenwick tree once it has ended, keyed by its source end.
    """
    cost = config.gap_cost
    # Adjacent matches may overlap by less than the seed length, e.g. around a repeated word.
    spans = [match.words - config.seed_words + 1 for match in matches]
    ends = [match.start + span for match, span in zip(matches, spans, strict=True)]
    source_ends = [
        match.source_start + span for match, span in zip(matches, spans, strict=True)
    ]
    positions = sorted(source_ends)
    pending = sorted(range(len(matches)), key=ends.__getitem__, reverse=True)
    tree = _FenwickMax(len(positions))
    scores = []
    predecessors = []
    for match in matches:
        while ends[pending[-1]] <= match.start:
            index = pending.pop()
            start, source_start, length = matches[index]
            priority = scores[index] + cost * (start + source_start + 2 * length)
            tree.offer(bisect_left(positions, source_ends[index]), (priority, index))
        priority, predecessor = tree.best_of_first(
            bisect_right(positions, match.source_start)
        )
        gain = priority - cost * (match.start + match.source_start)
        if gain < 0 or _gap(matches[predecessor], match) > config.max_gap:
            gain, predecessor = 0, None
        scores.append(match.words + gain)
        predecessors.append(predecessor)
    return scores, predecessors


def _gap(first: Match, second: Match) -> int:
    return (
        max(second.start - first.start, second.source_start - first.source_start)
        - first.words
    )


class _FenwickMax:
    """A Fenwick tree for prefix-maximum queries over (priority, index) entries."""

    def __init__(self, places: int) -> None:
        self.nodes = [(-math.inf, -1)] * (places + 1)

    def offer(self, position: int, entry: tuple[float, int]) -> None:
        nodes = self.nodes
        node = position + 1
        size = len(self.nodes)
        while node < size and entry > nodes[node]:
            nodes[node] = entry
            node += node & -node

    def best_of_first(self, count: int) -> tuple[float, int]:
        nodes, best = self.nodes, self.nodes[0]
        while count:
            if nodes[count] > best:
                best = nodes[count]
            count &= count - 1
        return best


def align_chain(
    chain: Sequence[Match], text: list[bytes], source: list[bytes], config: MatchConfig
) -> list[Passage]:
    """Align a chain into passages, verifying it against the words of both texts.

    Each match is extended to a maximal exact match, and the gaps between matches are aligned by
    edit distance. A passage ends where the next gap would exceed its edit budget. Matches left
    uncovered fall back to an exhaustive search of the surrounding alignments.
    """
    extended = list(_extend_matches(chain, text, source))
    if not extended:
        return []
    blocks = extended.copy()
    while next_match := _find_match_across_edit(blocks[-1], text, source, forward=True):
        blocks.append(next_match)
    while prev_match := _find_match_across_edit(blocks[0], text, source, forward=False):
        blocks.insert(0, prev_match)

    passages: list[Passage] = []
    for start, source_start, length in blocks:
        block = Passage(start, start + length, source_start, source_start + length, 0)
        while passages and (
            merged := _merge_passages(passages[-1], block, text, source, config)
        ):
            passages.pop()
            block = merged
        passages.append(block)
    long_enough = [p for p in passages if p.end - p.start >= config.min_words]
    passages = [_extend_passage(p, text, source, config) for p in long_enough]
    for match in extended:
        is_covered = any(
            p.start <= match.start <= p.end - match.words for p in passages
        )
        if not is_covered and (passage := passage_around(match, text, source, config)):
            passages.append(passage)
    return passages


def passage_around(
    match: Match, text: list, source: list, config: MatchConfig
) -> Passage | None:
    """Return the best passage containing ``match`` within the margin on each side, if any."""
    start, source_start, length = _extend_match(match, text, source)
    core = Passage(start, start + length, source_start, source_start + length, 0)
    return _extend_passage(core, text, source, config)


def _extend_passage(
    core: Passage, text: list, source: list, config: MatchConfig
) -> Passage | None:
    """Return the valid extension of ``core`` that maximizes unedited words minus edits, if any."""
    start, end, src_start, src_end, edits = core
    length, margin = end - start, config.margin
    low = max(0, start - margin)
    src_low = max(0, src_start - margin)
    before = text[low:start][::-1], source[src_low:src_start][::-1]
    after = text[end : end + margin], source[src_end : src_end + margin]
    left_bounds = _reach_bounds(*before, config.flank_edits)
    right_bounds = _reach_bounds(*after, config.flank_edits)
    min_extension = config.min_words - length
    rate = config.max_edit_rate
    if left_bounds[-1] + right_bounds[-1] < min_extension:
        return None
    min_gain = 0 if min_extension <= 0 and edits <= rate * length else -math.inf
    budget = config.allowed_edits(left_bounds[-1] + length + right_bounds[-1]) - edits
    candidates = [
        (left_edits, right_edits)
        for left_edits, left in enumerate(left_bounds[: budget + 1])
        if edits + left_edits <= rate * (left + length + right_bounds[-1])
        for right_edits, right in enumerate(right_bounds[: budget + 1 - left_edits])
        if left + right >= min_extension
        and left + right - 2 * (left_edits + right_edits) >= min_gain
        and edits + left_edits + right_edits <= rate * (left + length + right)
    ]
    if not candidates:
        return None
    left_edits, right_edits = map(max, zip(*candidates, strict=True))
    reaches = product(
        _reaches(*before, left_edits, config), _reaches(*after, right_edits, config)
    )
    passages = [
        Passage(
            start - left,
            end + right,
            src_start - src_left,
            src_end + src_right,
            edits + a + b,
        )
        for (a, left, src_left), (b, right, src_right) in reaches
        if left + right >= min_extension
        and edits + a + b <= rate * (left + length + right)
    ]
    return max(passages, key=_passage_score, default=None)


def _passage_score(passage: Passage) -> tuple[int, int]:
    length = passage.end - passage.start
    return length - 2 * passage.edits, length


def _reach_bounds(text: list, source: list, max_edits: int) -> list[int]:
    """Return an upper bound on the aligned prefix length for each edit count up to ``max_edits``.

    The bound assumes that every edit moves to the best diagonal within the band.
    """
    pos, size = 0, len(text)
    bounds = [size] * (max_edits + 1)
    for edits in range(max_edits + 1):
        if pos == size:
            return bounds
        end, word = pos, text[pos]
        if word in (band := source[pos - edits : pos + edits + 1]):
            for shift, other in enumerate(band, -edits):
                # A diagonal can only beat the current best if it matches where that one ends.
                if (
                    other == word
                    and end + shift < len(source)
                    and text[end] == source[end + shift]
                ):
                    cursor = pos
                    limit = min(size, len(source) - shift)
                    while cursor < limit and text[cursor] == source[cursor + shift]:
                        cursor += 1
                    if cursor == size:
                        return bounds
                    end = max(end, cursor)
        bounds[edits], pos = end, end + 1
    return bounds


def _reaches(
    text: list, source: list, max_edits: int, config: MatchConfig
) -> list[tuple[int, int, int]]:
    """Return the longest prefix alignments that end in a matching word, by edit count.

    Each entry is (edits, text length, source length). Edit counts that add no length are omitted.
    """
    # Map each diagonal to its furthest text position and the edit budget left in the current gap.
    alignments = [(0, 0, 0)]
    furthest = {0: (0, config.max_gap_edits)}
    size, source_size = len(text), len(source)
    for edits in range(1, max_edits + 1):
        previous = furthest
        furthest = {}
        best = alignments[-1]
        for diag, (pos, budget) in previous.items():
            if not budget:
                continue
            has_source = pos + diag < source_size
            next_state = (pos + 1, budget - 1)
            if pos < size and has_source and next_state > furthest.get(diag, ()):
                furthest[diag] = next_state
            if pos < size and next_state > furthest.get(diag - 1, ()):
                furthest[diag - 1] = next_state
            if has_source and (pos, budget - 1) > furthest.get(diag + 1, ()):
                furthest[diag + 1] = pos, budget - 1
        for diag, (start, _) in furthest.items():
            pos = start
            while (
                pos < size
                and pos + diag < source_size
                and text[pos] == source[pos + diag]
            ):
                pos += 1
            if pos > start:
                furthest[diag] = pos, config.max_gap_edits
            while pos > best[1] and pos > -diag:
                if text[pos - 1] == source[pos - 1 + diag]:
                    best = edits, pos, pos + diag
                pos -= 1
        if best != alignments[-1]:
            alignments.append(best)
    return alignments


def _extend_matches(
    chain: Sequence[Match], text: list, source: list
) -> Iterator[Match]:
    prev_diag, prev_end = None, 0
    for match in chain:
        start, source_start, length = match
        is_covered = start - source_start == prev_diag and start + length <= prev_end
        if not is_covered and _is_exact_match(match, text, source):
            extended = _extend_match(match, text, source)
            prev_diag = start - source_start
            prev_end = extended.start + extended.words
            yield extended


def _is_exact_match(match: Match, text: list, source: list) -> bool:
    start, src_start, length = match
    in_bounds = min(start, src_start) >= 0 and start + length <= len(text)
    return (
        in_bounds
        and text[start : start + length] == source[src_start : src_start + length]
    )


def _extend_match(match: Match, text: list, source: list) -> Match:
    start = match.start
    end = match.start + match.words
    shift = match.source_start - match.start
    min_start = max(0, -shift)
    max_end = min(len(text), len(source) - shift)
    while start > min_start and text[start - 1] == source[start - 1 + shift]:
        start -= 1
    while end < max_end and text[end] == source[end + shift]:
        end += 1
    return Match(start, start + shift, end - start)


def _find_match_across_edit(
    block: Match, text: list, source: list, forward: bool
) -> Match | None:
    """Find the match after or before ``block`` across one small edit, which no seed spans."""
    sign, step = (1, block.words) if forward else (-1, -FLANK_WORDS)
    first = block.start + step
    source_first = block.source_start + step
    last = len(text) - FLANK_WORDS
    source_last = len(source) - FLANK_WORDS
    if not (0 <= first <= last and 0 <= source_first <= source_last):
        return None
    back, ahead = (0, FLANK_SKIP) if forward else (min(FLANK_SKIP, source_first), 0)
    # Early exit: a match is longer than any skip, so it must contain this word wherever it starts.
    if (
        text[first + ahead]
        not in source[source_first - back : source_first + ahead + FLANK_WORDS]
    ):
        return None
    for skip, source_skip in _FLANK_SKIPS:
        start = first + sign * skip
        source_start = source_first + sign * source_skip
        if 0 <= start <= last and 0 <= source_start <= source_last:
            if text[start] == source[source_start]:
                words = text[start : start + FLANK_WORDS]
                if words == source[source_start : source_start + FLANK_WORDS]:
                    return _extend_match(
                        Match(start, source_start, FLANK_WORDS), text, source
                    )
    return None


def _merge_passages(
    first: Passage, second: Passage, text: list, source: list, config: MatchConfig
) -> Passage | None:
    """Merge two passages if the gap between them fits within the edit budget."""
    overlap = max(0, first.end - second.start, first.source_end - second.source_start)
    if second.start < first.start or second.start + overlap >= second.end:
        return None
    budget = config.allowed_edits(second.end - first.start) - first.edits - second.edits
    gap_edits = edit_distance(
        text[first.end : second.start + overlap],
        source[first.source_end : second.source_start + overlap],
        min(config.max_gap_edits, budget),
    )
    edits = first.edits + gap_edits + second.edits
    if edits > config.max_edit_rate * (second.end - first.start):
        return None
    return Passage(
        first.start, second.end, first.source_start, second.source_end, edits
    )


def edit_distance(left: Sequence, right: Sequence, max_edits: int) -> float:
    """Return the Levenshtein distance, or infinity above ``max_edits`` (Ukkonen's algorithm)."""
    if abs(len(left) - len(right)) > max_edits:
        return math.inf
    furthest = {0: -1}
    for edits in range(max_edits + 1):
        previous, furthest = furthest, {}
        for diag in range(max(-edits, -len(left)), min(edits, len(right)) + 1):
            substituted = previous.get(diag, -2)
            deleted = previous.get(diag + 1, -2)
            limit = min(len(left), len(right) - diag)
            pos = min(
                max(substituted + 1, deleted + 1, previous.get(diag - 1, -2)), limit
            )
            while pos < limit and left[pos] == right[pos + diag]:
                pos += 1
            furthest[diag] = pos
        if furthest.get(len(right) - len(left)) == len(left):
            return edits
    return math.inf
