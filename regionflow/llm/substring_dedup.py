"""Substring deduplication: remove passages that exactly or nearly duplicate an earlier document.

1. *Seed.* Select minimisers (the word k-mer with the smallest hash in each sliding window) and join
   each to its first occurrence in the corpus. A passage shared by a million documents therefore
   produces a million matches rather than one per pair.
2. *Match windows.* Where all seeds in a ``min_words`` window occurred earlier, but in different
   locations, also join on the hash of the whole window. This finds exact duplicates whose seeds
   first occurred elsewhere.
3. *Chain.* Build collinear chains of a document's matches with each source, using a gap penalty.
4. *Align.* Align each chain with an excerpt of its source. Skip single-match chains for which the
   sketches of the two texts rule out a passage.
5. *Search.* Compare each repeated seed not yet covered by a passage with all its other earlier
   occurrences, except those whose context rules out a passage. This finds near-duplicates whose
   seeds first occurred elsewhere.
6. *Remove.* Align the additional sources, then remove all duplicate passages.

Every exact duplicate of ``min_words`` words is found. Seeds are short and dense enough that a
near-duplicate shares at least one with its source, and single-seed chains are aligned too.

To limit disk usage, intermediate tables never store the texts, steps shuffle only the texts they
need, chains are aligned in batches, and a step's shuffle files are deleted once it is materialized.
"""

import math
import struct
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from regionflow.functions.basics import total
from regionflow.llm.arrays import (
    Ragged,
    Words,
    split_ranges_by_size,
    ranges,
    slice_batches,
    window_hashes,
)
from regionflow.llm.chaining import Match, MatchConfig, align_chain, collinear_chains
from regionflow.llm.columns import id_and_text
from regionflow.llm.contexts import (
    TILE_KEYS,
    contexts_at,
    find_sources,
    may_lie_in_passage,
)
from regionflow.llm.occurrences import (
    RUNS_SCHEMA,
    choose_bucket_count,
    match_first_occurrences,
)
from regionflow.llm.sketches import build_sketches, filter_alignment_candidates
from regionflow.operators.frames import (
    prefilter_by_membership,
    shuffle_partitions,
    repartition_by,
    union_by_name,
)
from regionflow.operators.skew import lookup
from regionflow.session import temporary_settings
from regionflow.workspace import (
    attach_backing_tables,
    materialize,
    materialize_and_measure,
    materialize_step,
    release,
)

_SEEDS_SCHEMA = "seed long, doc_id long, start int"
_CHAINS_SCHEMA = "doc_id long, source_id long, low int, high int, matches binary"
_FIRST_MATCH_SCHEMA = "start int, source_start int, words int"
_PACKED_MATCH_FORMAT = "4i"
_EXCERPTS_SCHEMA = "source_id long, low int, high int, excerpt binary"
_PASSAGES_FIELD = """passages array<struct<
    start: int, end: int, source_id: long, source_start: int, source_end: int, edits: int>>"""
_ALIGNED_SCHEMA = f"doc_id long, text_hash long, {_PASSAGES_FIELD}"
_REPEATS_FIELD = "repeats array<struct<seed: long, start: int, open: boolean, room: int, lead: long>>"
_RESULT_SCHEMA = (
    f"doc_id long, n_words long, removed_words long, {_PASSAGES_FIELD}, text string"
)

# Round excerpt bounds to multiples of this so documents repeating a passage can share an excerpt.
_EXCERPT_GRID = 16
# Target contexts per block. A seed's occurrences are compared in tiles of two blocks.
_BLOCK_CONTEXTS = 8192
# Occurrences in the same span of this many words of a document are assigned to the same block.
_BLOCK_GRID = 512
_MATCH_BATCH_SIZE = 2**16
_PHRASE_BATCH_SIZE = 2**19
# Hash bits that distinguish phrases within a bucket. Collisions only add seeds to the search.
_PHRASE_BITS = 32
# Target size of a batch's excerpts as a fraction of the corpus, estimated at _WORD_BYTES per word.
_BATCH_FRACTION = 0.5
_WORD_BYTES = 6
_LEAST_WAVE_BYTES = 2**28
# Without this setting, unused shuffle files stay on disk until garbage collection triggers cleanup.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def remove_repeated_passages(
    docs: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Remove passages that duplicate an earlier document.

    Returns ``doc_id``, ``n_words``, ``removed_words``, ``passages`` and the deduplicated ``text``
    for every input row.

    A passage is kept in the document with the smallest id and removed from the others. It is
    reported as a zero-based, half-open word range, the corresponding range in its source, and the
    number of edits between them. Words are compared exactly, and whitespace outside the removed
    passages is preserved.

    Null texts are treated as empty. Rows with a null id keep their full text and are never used as
    sources. Duplicates within a document are kept, and rows that share an id count as one document,
    so duplicate rows get the same result. Texts may have any length, other columns are ignored, and
    empty input produces an empty result.
    """
    texts = id_and_text(docs).withColumn("text", F.make_valid_utf8("text"))
    with temporary_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        passages_df = materialize_step(_find_all_passages, texts, matching)
    schema = to_arrow_schema(StructType.fromDDL(_RESULT_SCHEMA))

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            raw_texts, passage_lists = (
                batch["text"].cast(pa.binary()).to_pylist(),
                batch["passages"].to_pylist(),
            )
            rows = [
                _remove_passages(text, spans or [])
                for text, spans in zip(raw_texts, passage_lists, strict=True)
            ]
            word_counts = Words.of(batch["text"]).starts.sizes
            yield pa.record_batch(
                [batch["doc_id"], word_counts, *zip(*rows, strict=True)], schema=schema
            )

    return (
        _with_text_hash(texts)
        .join(passages_df, ["doc_id", "text_hash"], "left")
        .mapInArrow(deduplicate, _RESULT_SCHEMA)
    )


def _with_text_hash(texts: DataFrame) -> DataFrame:
    """Add a ``text_hash`` column to distinguish rows that share an id."""
    return texts.withColumn("text_hash", F.xxhash64("text"))


def _find_all_passages(texts: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return the duplicate ``passages`` for each ``doc_id`` and ``text_hash`` that has any."""
    sketches, size = materialize_and_measure(build_sketches(texts), total("size"))
    size = max(size, 1)
    buckets = choose_bucket_count(texts, size)
    seed_runs = materialize(_seed_runs(texts, buckets, matching))
    window_runs = materialize(_find_window_runs(texts, seed_runs, buckets, matching))

    def align_initial(batch_texts: DataFrame, chains: DataFrame) -> DataFrame:
        texts_with_chains = batch_texts.join(seed_runs, "doc_id").join(
            chains, "doc_id", "left"
        )
        return _align_chains(texts_with_chains, matching, with_repeats=True)

    def align_extra(batch_texts: DataFrame, chains: DataFrame) -> DataFrame:
        texts_with_chains = prefilter_by_membership(
            batch_texts, extra_runs, "doc_id"
        ).join(chains, "doc_id")
        return _align_chains(texts_with_chains, matching).where("size(passages) > 0")

    candidate_chains = materialize_step(
        _candidate_chains, seed_runs.union(window_runs), sketches, matching
    )
    release(sketches, window_runs)
    aligned = _align_in_batches(align_initial, texts, size, candidate_chains)
    passages = materialize(aligned.drop("repeats").where("size(passages) > 0"))
    places = materialize_step(
        _candidate_seed_positions, aligned.select("doc_id", F.inline("repeats"))
    )
    release(seed_runs, aligned)
    extra_runs = materialize_step(
        _find_additional_runs, texts, places, buckets, matching
    )
    return (
        passages.union(
            _align_in_batches(
                align_extra,
                texts,
                size,
                materialize(_build_chains(extra_runs, matching)),
            )
        )
        .groupBy("doc_id", "text_hash")
        .agg(F.flatten(F.collect_set("passages")).alias("passages"))
    )


def _candidate_chains(
    runs: DataFrame, sketches: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Build chains from ``runs``, dropping single-match chains that cannot produce a passage."""
    chains = materialize(_build_chains(runs, matching))
    is_short_match = F.length("matches") == struct.calcsize(_PACKED_MATCH_FORMAT)
    is_short_match &= F.col("words") < matching.min_words
    return chains.where(~is_short_match).union(
        filter_alignment_candidates(chains.where(is_short_match), sketches, matching)
    )


def _align_in_batches(
    align: Callable[[DataFrame, DataFrame], DataFrame],
    texts: DataFrame,
    size: int,
    chains: DataFrame,
) -> DataFrame:
    """Run ``align`` in batches, materialize the results and release the materialized ``chains``.

    Even a short chain needs an excerpt with a margin on each side, so the excerpts can total many
    times the corpus ``size``. The number of batches scales with the total excerpt size.
    """
    excerpt_words = chains.agg(total(F.col("high") - F.col("low"))).first()[0]
    num_batches = math.ceil(
        max(excerpt_words, 1)
        * _WORD_BYTES
        / max(_BATCH_FRACTION * size, _LEAST_WAVE_BYTES)
    )

    def align_batch(batch_id: int) -> DataFrame:
        in_batch = F.pmod(F.xxhash64("doc_id"), F.lit(num_batches)) == batch_id
        return align(
            texts.where(in_batch), _with_excerpts(texts, chains.where(in_batch))
        )

    results = [
        materialize_step(align_batch, batch_id) for batch_id in range(num_batches)
    ]
    release(chains)
    return attach_backing_tables(union_by_name(*results), *results)


def _with_excerpts(texts: DataFrame, chains: DataFrame) -> DataFrame:
    """Join ``chains`` to their source excerpts from ``texts`` and group them by document."""
    return (
        lookup(
            chains,
            materialize(_excerpts(texts, chains)),
            ["source_id", "low", "high"],
            "inner",
        )
        .groupBy("doc_id")
        .agg(
            F.collect_list(F.struct("source_id", "low", "matches", "excerpt")).alias(
                "chains"
            )
        )
    )


def _align_chains(
    texts_with_chains: DataFrame, matching: MatchConfig, with_repeats: bool = False
) -> DataFrame:
    """Align each row's ``chains`` into ``passages``, optionally adding its repeated seeds."""
    ddl = f"{_ALIGNED_SCHEMA}, {_REPEATS_FIELD}" if with_repeats else _ALIGNED_SCHEMA
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            raw_texts, chains = (
                batch["text"].cast(pa.binary()).to_pylist(),
                batch["chains"].to_pylist(),
            )
            passage_lists = [
                (
                    sorted(_align_passages(text.split(), doc_chains, matching))
                    if doc_chains
                    else []
                )
                for text, doc_chains in zip(raw_texts, chains, strict=True)
            ]
            passages = pa.array(passage_lists, schema.field("passages").type)
            columns = [batch["doc_id"], batch["text_hash"], passages]
            if with_repeats:
                columns.append(_find_repeated_seeds(batch, passages, matching))
            yield pa.record_batch(columns, schema=schema)

    return _with_text_hash(texts_with_chains).mapInArrow(align, ddl)


def _seed_runs(texts: DataFrame, buckets: int, matching: MatchConfig) -> DataFrame:
    """Return each text's minimiser runs. Adjacent minimisers touch or overlap, covering the text."""

    def extract_seeds(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = Words.of(batch["text"]).hashes()
        return _build_seed_batch(batch, words, *_minimisers(words, matching))

    return match_first_occurrences(
        texts.where("doc_id IS NOT NULL"), extract_seeds, matching.seed_words, buckets
    )


def _minimisers(words: Ragged, matching: MatchConfig) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and hash of the minimum-hash k-mer in each ``intact_words`` window."""
    kmers = np.pad(
        window_hashes(words.values, matching.seed_words), (0, matching.seed_window)
    )
    count = len(words.values)
    min_hashes = kmers[:count]
    min_offsets = np.zeros(count, np.int16)
    for shift in range(1, matching.seed_window):
        min_offsets = np.maximum(
            min_offsets, (kmers[shift:][:count] < min_hashes) * np.int16(shift)
        )
        min_hashes = np.minimum(min_hashes, kmers[shift:][:count])
    window_starts = np.flatnonzero(
        words.places() + matching.intact_words <= words.spread(words.sizes)
    )
    is_seed = np.zeros(count, bool)
    is_seed[window_starts + min_offsets[window_starts]] = True
    return np.flatnonzero(is_seed), kmers[:count][is_seed]


def _build_seed_batch(
    batch: pa.RecordBatch, words: Ragged, positions: np.ndarray, hashes: np.ndarray
) -> pa.RecordBatch:
    rows = np.searchsorted(words.offsets, positions, side="right") - 1
    starts = (positions - words.offsets[rows]).astype(np.int32)
    return pa.record_batch(
        {"seed": hashes, "doc_id": batch["doc_id"].take(rows), "start": starts}
    )


def _find_window_runs(
    texts: DataFrame, seed_runs: DataFrame, buckets: int, matching: MatchConfig
) -> DataFrame:
    """Find runs for ``min_words`` windows covered by several matches but not by any single one."""
    width = matching.min_words
    edge_words = matching.seed_window - 1

    def extract_windows(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = Words.of(batch["text"]).hashes()
        runs = Ragged.of_lists(batch["runs"])
        rows = runs.spread(np.arange(len(runs)))[::4]
        source_id, start, _, length = runs.values.reshape(-1, 4).T
        length = np.clip(words.sizes[rows] - start, 0, length)
        start = start + words.offsets[rows]

        is_covered = np.zeros(len(words.values) + 1, bool)
        is_covered[ranges(start + 1, length).values] = True
        covered_cumsum = np.cumsum(is_covered)
        is_candidate = words.places() + width <= words.spread(words.sizes)
        is_cross_doc = source_id != batch["doc_id"].to_numpy()[rows]
        is_candidate[
            ranges(start, np.maximum(length - width + 1, 0) * is_cross_doc).values
        ] = False
        positions = np.flatnonzero(is_candidate)
        inner_coverage = (
            covered_cumsum[positions + width - edge_words]
            - covered_cumsum[positions + edge_words]
        )
        positions = positions[inner_coverage == width - 2 * edge_words]
        return _build_seed_batch(
            batch, words, positions, window_hashes(words.values, width, positions)
        )

    matched_words = F.expr(
        "aggregate(filter(runs, (n, at) -> at % 4 = 3), 0L, (sum, n) -> sum + n)"
    )
    candidate_runs = seed_runs.where(matched_words >= width - 2 * edge_words)
    candidate_texts = prefilter_by_membership(texts, candidate_runs, "doc_id").join(
        candidate_runs, "doc_id"
    )
    return match_first_occurrences(candidate_texts, extract_windows, width, buckets)


def _find_additional_runs(
    texts: DataFrame, places: DataFrame, buckets: int, matching: MatchConfig
) -> DataFrame:
    """Match each uncovered seed that aligns with an earlier occurrence other than the first."""
    hashed = materialize(_hash_words(texts.join(places, "doc_id")))
    candidate_seeds = materialize_step(
        _filter_candidate_seeds, hashed, places, buckets, matching
    )
    seed_stats = (
        candidate_seeds.groupBy("seed")
        .agg(
            F.count_if("seeks").alias("seekers"),
            F.count_if("offers").alias("sources"),
            F.expr("min(doc_id) FILTER (WHERE offers)").alias("first_source"),
            F.expr("max(doc_id) FILTER (WHERE seeks)").alias("last_seeker"),
        )
        .where("first_source < last_seeker")
        .withColumn("rows", F.ceil(F.col("seekers") / _BLOCK_CONTEXTS))
        .withColumn("columns", F.ceil(F.col("sources") / _BLOCK_CONTEXTS))
    )
    seed_stats, num_assignments = materialize_and_measure(
        seed_stats,
        total(F.col("seekers") * F.col("columns") + F.col("sources") * F.col("rows")),
    )
    seeds_with_stats = lookup(candidate_seeds, seed_stats, ["seed"], "inner")
    seeds_by_doc = _group_seeds_by_document(
        seeds_with_stats, "seeks", "offers", "rows", "columns"
    )
    contexts = materialize(
        _contexts(hashed.drop("places").join(seeds_by_doc, "doc_id"), matching)
    )
    release(hashed, candidate_seeds)
    # Use a hash as the first grouping key so the sort rarely has to compare full contexts.
    sources = (
        contexts.where("offers")
        .groupBy(
            F.xxhash64("context").alias("hash"), "seed", "rows", "columns", "context"
        )
        .agg(F.min(F.struct("doc_id", "start")).alias("first"))
    )

    def assign_block(count_col: str) -> Column:
        return F.pmod(
            F.xxhash64("doc_id", F.floor(F.col("start") / _BLOCK_GRID)), count_col
        )

    def explode_blocks(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    def assign_tiles(df: DataFrame, is_query: bool) -> DataFrame:
        row, column = (
            (assign_block("rows"), explode_blocks("columns"))
            if is_query
            else (explode_blocks("rows"), assign_block("columns"))
        )
        tile_cols = (
            row.alias("row"),
            column.alias("column"),
            F.lit(is_query).alias("seeks"),
        )
        return df.select("seed", "doc_id", "start", "context", *tile_cols)

    def search_tiles(tiles: pa.Table) -> pa.Table:
        return find_sources(tiles, matching)

    tiled = assign_tiles(contexts.where("seeks"), True).union(
        assign_tiles(sources.select("*", "first.*"), False)
    )
    # Most tiles are tiny, so group them into bundles of roughly the size of a full tile.
    num_partitions = shuffle_partitions(tiled)
    num_bundles = num_partitions * math.ceil(
        max(num_assignments, 1) / (2 * _BLOCK_CONTEXTS) / num_partitions
    )
    tiled = tiled.withColumn("bundle", F.pmod(F.hash(*TILE_KEYS), F.lit(num_bundles)))
    return (
        tiled.repartitionById(num_partitions, "bundle")
        .groupBy("bundle")
        .applyInArrow(search_tiles, RUNS_SCHEMA)
    )


def _group_seeds_by_document(seeds: DataFrame, *columns: str) -> DataFrame:
    """Collect each document's seeds, start positions and extra ``columns`` into ``places``."""
    occurrence = F.struct("seed", "start", *columns)
    return seeds.groupBy("doc_id").agg(F.collect_set(occurrence).alias("places"))


def _flatten_seed_positions(batch: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the flattened ``places`` with their ``doc_id``, and each entry's parent row index."""
    rows = np.repeat(np.arange(len(batch)), batch["places"].value_lengths().to_numpy())
    places = pa.RecordBatch.from_struct_array(batch["places"].flatten())
    return places.append_column("doc_id", batch["doc_id"].take(rows)), rows


def _hash_words(placed: DataFrame) -> DataFrame:
    """Return each row's ``places`` and its ``words`` as the 32-bit hashes used to build contexts."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = Words.of(batch["text"]).hashes()
            hashes32 = Ragged(words.values.astype(np.uint32), words.offsets)
            yield batch.select(["doc_id", "places"]).append_column(
                "words", hashes32.to_bytes()
            )

    schema = StructType([placed.schema["doc_id"], placed.schema["places"]]).add(
        "words", "binary"
    )
    return placed.mapInArrow(hash_batches, schema)


def _candidate_seed_positions(repeats: DataFrame) -> DataFrame:
    """Return each document's ``places`` for the seeds that could still match a new source."""
    # Skip seeds always preceded by the same words: the seed within those words finds the same match.
    candidate_seeds = materialize(
        repeats.groupBy("seed")
        .agg(
            F.expr("min(doc_id) < max(doc_id) FILTER (WHERE open)").alias(
                "has_earlier"
            ),
            F.expr("bool_or(lead = 0) OR min(lead) <> max(lead)").alias("begins_match"),
        )
        .where("has_earlier AND begins_match")
        .select("seed")
    )
    return _group_seeds_by_document(
        lookup(repeats, candidate_seeds, ["seed"], "inner"), "open", "room"
    )


def _filter_candidate_seeds(
    hashed: DataFrame, places: DataFrame, buckets: int, matching: MatchConfig
) -> DataFrame:
    """Keep the repeated seeds whose context has enough repeated phrases to form a passage.

    Each seed is flagged as a query (``seeks``), a candidate source (``offers``), or both.
    """
    phrase_runs = materialize(_find_repeated_phrase_runs(hashed, buckets, matching))

    def prune_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = Ragged.of_lists(batch["runs"])
            word_counts = runs.sums(runs.values * (runs.places() % 4 == 3))
            for start, stop in split_ranges_by_size(word_counts, _PHRASE_BATCH_SIZE):
                yield _prune_seed_positions(batch[start:stop], matching)

    schema = f"{_SEEDS_SCHEMA}, seeks boolean, offers boolean"
    return places.join(phrase_runs, "doc_id").mapInArrow(prune_batches, schema)


def _find_repeated_phrase_runs(
    placed: DataFrame, buckets: int, matching: MatchConfig
) -> DataFrame:
    """Find runs of phrases that occur more than once across the contexts of all ``places``."""
    width = matching.phrase_words
    margin = matching.margin
    hash_mask = 2 ** (_PHRASE_BITS + buckets.bit_length()) - 1

    def extract_phrases(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, (places, rows) = Ragged.of_bytes(
            batch["words"], np.uint32
        ), _flatten_seed_positions(batch)
        doc_offsets = words.offsets[rows]
        starts = places["start"].to_numpy()
        phrase_counts = np.maximum(words.sizes[rows] - width + 1, 0)
        start_counts, end_counts = (
            np.bincount(
                doc_offsets + np.clip(starts + shift, 0, phrase_counts),
                minlength=len(words.values) + 1,
            )
            for shift in (-margin, matching.seed_words + margin - width + 1)
        )
        positions = np.flatnonzero(np.cumsum(start_counts - end_counts))
        hashes = window_hashes(words.values.astype(np.uint64), width, positions)
        return _build_seed_batch(batch, words, positions, hashes & hash_mask)

    return match_first_occurrences(
        placed, extract_phrases, width, buckets, with_firsts=True, column="words"
    )


def _prune_seed_positions(
    batch: pa.RecordBatch, matching: MatchConfig
) -> pa.RecordBatch:
    """Keep the ``places`` that could be part of a passage, given the repeated phrase ``runs``."""
    (places, rows), runs = _flatten_seed_positions(batch), Ragged.of_lists(
        batch["runs"]
    )
    run_rows = runs.spread(np.arange(len(runs)))[::4]
    source_id, start, _, length = runs.values.reshape(-1, 4).T
    # Put the row index in the high bits so positions from different texts cannot overlap.
    phrases = ranges((run_rows << 32) + start, length - matching.phrase_words + 1)
    cross_doc_phrases = phrases.values[
        phrases.spread(source_id != batch["doc_id"].to_numpy()[run_rows])
    ]
    context_limits = places["start"].to_numpy(), places["room"].to_numpy()
    positions = (rows << 32) + context_limits[0]
    is_query = may_lie_in_passage(
        positions, context_limits, cross_doc_phrases, matching, as_source=False
    )
    is_query &= places["open"].to_numpy(zero_copy_only=False)
    is_source = may_lie_in_passage(
        positions, context_limits, phrases.values, matching, as_source=True
    )
    columns = {name: places[name] for name in ("seed", "doc_id", "start")}
    return pa.record_batch(columns | {"seeks": is_query, "offers": is_source}).filter(
        is_query | is_source
    )


def _find_repeated_seeds(
    batch: pa.RecordBatch, passages: pa.Array, matching: MatchConfig
) -> pa.ListArray:
    """Return each row's repeated seeds, excluding those whose entire context is also repeated.

    A seed is ``open`` unless passages fully cover it. ``lead`` is a hash of the preceding words,
    or 0 if the seed within those words cannot substitute for this one. ``room`` is the number of
    words after the seed in its context.
    """
    width = matching.seed_words
    window = matching.seed_window
    margin = matching.margin
    words = Words.of(batch["text"]).hashes()
    runs = Ragged.of_lists(batch["runs"])
    rows = runs.spread(np.arange(len(runs)))[::4]
    source_id, start, _, length = runs.values.reshape(-1, 4).T
    kmer_counts = np.maximum(
        np.minimum(words.sizes[rows] - start, length) - width + 1, 0
    )
    start = start + words.offsets[rows]
    is_candidate = np.zeros(len(words.values), bool)
    is_candidate[ranges(start, kmer_counts).values] = True
    inner_counts = np.maximum(kmer_counts - 2 * margin, 0) * (
        source_id != batch["doc_id"].to_numpy()[rows]
    )
    is_candidate[ranges(start + margin, inner_counts).values] = False

    passage_starts, passage_ends = map(np.asarray, passages.flatten().flatten()[:2])
    doc_offsets = np.repeat(words.offsets[:-1], passages.value_lengths().to_numpy())
    is_retained = np.ones(len(words.values), bool)
    is_retained[
        ranges(doc_offsets + passage_starts, passage_ends - passage_starts).values
    ] = False
    retained_cumsum = np.append(0, np.cumsum(is_retained))

    positions, hashes = _minimisers(words, matching)
    positions, hashes = (
        positions[is_candidate[positions]],
        hashes[is_candidate[positions]],
    )
    seeds = Ragged(positions, np.searchsorted(positions, words.offsets))
    starts = (positions - seeds.spread(words.offsets[:-1])).astype(np.int32)
    words_after = np.minimum(
        seeds.spread(words.offsets[1:]) - positions - width, margin
    ).astype(np.int32)
    is_uncovered = retained_cumsum[positions + width] > retained_cumsum[positions]
    has_usable_prefix = (starts >= window) & (
        is_retained[positions - 1] | ~is_uncovered
    )
    prefix_hashes = (
        window_hashes(words.values, window, np.maximum(positions - window, 0))
        * has_usable_prefix
    )
    fields = {
        "seed": hashes,
        "start": starts,
        "open": is_uncovered,
        "room": words_after,
        "lead": prefix_hashes,
    }
    entries = pa.record_batch(fields).to_struct_array()
    return pa.ListArray.from_arrays(pa.array(seeds.offsets, pa.int32()), entries)


def _contexts(placed: DataFrame, matching: MatchConfig) -> DataFrame:
    """Explode ``places`` into one row per seed occurrence, with its surrounding ``context``."""

    def extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "words"):
            words, (places, rows) = Ragged.of_bytes(
                batch["words"], np.uint32
            ), _flatten_seed_positions(batch)
            positions = words.offsets[rows] + places["start"].to_numpy()
            # Rows that share an id also share seed positions, so some may be out of bounds.
            in_bounds = positions + matching.seed_words <= words.offsets[rows + 1]
            places = places.filter(in_bounds)
            for start, stop in split_ranges_by_size(
                np.ones(len(places), int), _BLOCK_CONTEXTS
            ):
                contexts = contexts_at(
                    words, positions[in_bounds][start:stop], matching
                )
                yield places[start:stop].append_column("context", contexts)

    schema = """seed long, start int, seeks boolean, offers boolean, rows long, columns long,
        doc_id long, context binary"""
    return placed.mapInArrow(extract_contexts, schema)


def _build_chains(runs: DataFrame, matching: MatchConfig) -> DataFrame:
    """Chain the matches and return one row per document and source range (``low`` to ``high``).

    ``matches`` packs each match's chain index, start, offset in the source range and word count.
    ``start``, ``source_start`` and ``words`` describe the first match.
    """
    ddl = f"{_CHAINS_SCHEMA}, {_FIRST_MATCH_SCHEMA}"
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def chain_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            batch_runs = Ragged.of_lists(batch["runs"])
            for start, stop in split_ranges_by_size(
                batch_runs.sizes // 4, _MATCH_BATCH_SIZE
            ):
                chunk = batch_runs.between(start, stop)
                match_doc_ids = np.repeat(doc_ids[start:stop], chunk.sizes // 4)
                matches = np.column_stack([match_doc_ids, chunk.values.reshape(-1, 4)])
                chains = _chain_matches(
                    matches[match_doc_ids != matches[:, 1]], matching
                )
                yield pa.record_batch(
                    _group_by_source_range(chains, matching), schema.names
                ).cast(schema)

    by_document = repartition_by(runs, "doc_id").groupBy("doc_id")
    return by_document.agg(F.flatten(F.collect_list("runs")).alias("runs")).mapInArrow(
        chain_runs, ddl
    )


def _chain_matches(matches: np.ndarray, matching: MatchConfig) -> Ragged:
    """Group ``matches`` into chains, sorted by document, source and source start.

    Each match holds its document id, its source id and the three fields of a :class:`Match`.
    """
    matches = matches[np.lexsort((matches[:, 1], matches[:, 0]))]
    is_chain_start = _is_pair_start(matches)
    pair_offsets = np.append(np.flatnonzero(is_chain_start), len(matches))
    for pair in np.flatnonzero(np.diff(pair_offsets) > 1):
        pair_slice = slice(pair_offsets[pair], pair_offsets[pair + 1])
        chains = collinear_chains(
            list(map(Match._make, matches[pair_slice, 2:].tolist())), matching
        )
        chains.sort(key=lambda chain: chain[0].source_start)
        matches[pair_slice, 2:].flat = [
            value for chain in chains for match in chain for value in match
        ]
        is_chain_start[pair_slice] = [
            match is chain[0] for chain in chains for match in chain
        ]
    return Ragged(matches, np.append(np.flatnonzero(is_chain_start), len(matches)))


def _is_pair_start(matches: np.ndarray) -> np.ndarray:
    """Return a mask of the matches whose document or source differs from the previous match."""
    is_start = np.ones(len(matches), bool)
    is_start[1:] = (matches[1:, :2] != matches[:-1, :2]).any(axis=1)
    return is_start


def _group_by_source_range(chains: Ragged, matching: MatchConfig) -> list:
    """Pad each chain's source range with a margin for extension, then merge overlapping ranges."""
    doc_id, source_id, start, source_start, words = chains.values.T
    padded_start = np.maximum(source_start[chains.offsets[:-1]] - matching.margin, 0)
    padded_end = (source_start + words)[chains.offsets[1:] - 1] + matching.margin
    # Put the (document, source) pair index in the high bits so different pairs cannot overlap.
    pair_base = np.cumsum(_is_pair_start(chains.values)) << 32
    low = chains.spread(padded_start - padded_start % _EXCERPT_GRID)
    max_end = np.maximum.accumulate(
        pair_base + chains.spread(padded_end + -padded_end % _EXCERPT_GRID)
    )
    group_starts = np.flatnonzero(pair_base + low > np.append(0, max_end)[:-1])
    groups = Ragged(chains.values, np.append(group_starts, len(low)))
    low = low[group_starts]
    high = (max_end - pair_base)[groups.offsets[1:] - 1]

    chain_ids = chains.spread(np.arange(len(chains)))
    fields = (
        chain_ids - groups.spread(chain_ids[group_starts]),
        start,
        source_start - groups.spread(low),
        words,
    )
    packed = Ragged(
        np.column_stack(fields).astype(np.int32).ravel(), 4 * groups.offsets
    )
    first_match = start[group_starts], source_start[group_starts], words[group_starts]
    return [
        doc_id[group_starts],
        source_id[group_starts],
        low,
        high,
        packed.to_bytes(),
        *first_match,
    ]


def _excerpts(texts: DataFrame, chains: DataFrame) -> DataFrame:
    """Extract one ``excerpt`` for each distinct source range referenced by ``chains``."""
    source_ranges = chains.groupBy(F.col("source_id").alias("doc_id")).agg(
        F.collect_set(F.struct("low", "high")).alias("ranges")
    )
    schema = to_arrow_schema(StructType.fromDDL(_EXCERPTS_SCHEMA))

    def extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            rows = []
            for source in batch.to_pylist():
                words = source["text"].split()
                for source_range in source["ranges"]:
                    excerpt = b" ".join(
                        words[source_range["low"] : source_range["high"]]
                    )
                    rows.append(
                        {
                            "source_id": source["doc_id"],
                            **source_range,
                            "excerpt": excerpt,
                        }
                    )
            yield pa.RecordBatch.from_pylist(rows, schema)

    source_texts = prefilter_by_membership(
        texts, chains.select(F.col("source_id").alias("doc_id")), "doc_id"
    )
    sources = source_texts.join(source_ranges, "doc_id").select(
        "doc_id", F.col("text").cast("binary"), "ranges"
    )
    return sources.mapInArrow(extract_excerpts, _EXCERPTS_SCHEMA).distinct()


def _align_passages(
    words: list[bytes], ranges_with_chains: list[dict], matching: MatchConfig
) -> set[tuple]:
    """Align a document's chains, most matched words first, skipping any deep inside a passage."""
    chains = []
    for source_range in ranges_with_chains:
        source_words = source_range["excerpt"].split()
        for _, group in groupby(
            struct.iter_unpack(_PACKED_MATCH_FORMAT, source_range["matches"]),
            itemgetter(0),
        ):
            chain = [values[1:] for values in group]
            matched_words = sum([size for _, _, size in chain])
            chains.append(
                (
                    -matched_words,
                    source_range["source_id"],
                    source_range["low"],
                    chain,
                    source_words,
                )
            )

    passages = set()
    is_covered = bytearray(len(words))
    pending = sorted(chains)
    # Defer chains whose words are already covered by a passage to the second pass.
    for margin in (0, matching.min_words):
        chains, pending = pending, []
        for entry in chains:
            _, source_id, low, chain, source_words = entry
            (first_start, _, _), (last_start, _, size) = chain[0], chain[-1]
            if (
                is_covered.find(
                    0, max(0, first_start - margin), last_start + size + margin
                )
                < 0
            ):
                pending.append(entry)
                continue
            chain = list(map(Match._make, chain))
            for start, end, *source_span, edits in align_chain(
                chain, words, source_words, matching
            ):
                passages.add(
                    (
                        start,
                        end,
                        source_id,
                        *[low + offset for offset in source_span],
                        edits,
                    )
                )
                is_covered[start:end] = b"\1" * (end - start)
    return passages


def _remove_passages(text: bytes, candidates: list[dict]) -> tuple:
    """Return the removed word count, the passages that removed any words, and the remaining text."""
    unique_passages = {tuple(passage.values()) for passage in candidates}
    passages = []
    retained_parts = []
    remainder = text
    prev_end = 0
    removed_words = 0
    for passage in sorted(
        unique_passages, key=lambda passage: (passage[0], -passage[1], passage[2:])
    ):
        start, end = max(passage[0], prev_end), passage[1]
        if end > prev_end:
            suffix = _skip_words(remainder, start - prev_end)
            retained_parts.append(remainder[: len(remainder) - len(suffix)])
            remainder = _skip_words(suffix, end - start)
            prev_end = end
            removed_words += end - start
            passages.append(passage)
    return removed_words, passages, b"".join([*retained_parts, remainder])


def _skip_words(text: bytes, count: int) -> bytes:
    """Return ``text`` without its first ``count`` words and their trailing whitespace."""
    parts = text.split(None, count)
    return parts[count] if len(parts) > count else b""
