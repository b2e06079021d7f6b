"""Tiled similarity comparison of the shingle sets within each canopy.

A canopy's sets are grouped into size bands and split into blocks of bounded size. A *tile* pairs
two blocks from the same or adjacent bands and is the unit of work. Within a tile, popcounts of
hashed bitmaps give an upper bound on each pair's overlap (Sandes et al. 2020, "Bitmap filter"), and
sorted arrays are intersected only for pairs that can still reach the similarity threshold. A tile
returns one row per linked set, never one per pair.

For a large canopy, a *centroid* is computed first: the shingles present in the majority of a small
sample of its sets. Sets close enough to the centroid that any two must be similar form its *core*.
Links within a core are counted without pairwise comparison, so a very large group of
near-duplicates takes linear time.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionflow.llm.arrays import HashIndex, Ragged
from regionflow.llm.shingles import SimilarityConfig
from regionflow.operators.skew import lookup
from regionflow.workspace import materialize

_BITS_PER_SHINGLE = 4
_CENTRE_SAMPLE_SIZE = 16


def compare_in_tiles(
    sets: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``links`` count and local ``root`` of each linked ``node``, per tile or core.

    ``sets`` holds each distinct set's ``node``, ``n_shingles``, ``hubs`` and ``copies``. ``texts``
    holds its ``hubs`` and ``text``; shuffling the text takes half the bytes of shuffling its hashes.
    Each link is found exactly once, so a node's ``links`` sum to the total copies of its neighbours.
    The node-to-root edges preserve the connected components.
    """
    band = similarity.band(F.col("n_shingles")).alias("band")
    members = sets.select("node", "copies", "n_shingles", band, F.inline("hubs"))
    cores = materialize(_find_cores(members, texts, similarity))
    members = members.join(
        cores.select("node", F.col("root").alias("core")), "node", "left"
    )

    def find_links(tile: pa.Table) -> pa.Table:
        return _link_tile(tile, similarity)

    assignments = _tile_seats(
        materialize(_mark_dominant_core_members(members)), similarity
    ).join(texts, "node")
    return cores.union(
        assignments.groupBy("hub", "tile").applyInArrow(find_links, cores.schema)
    )


def _block_count(similarity: SimilarityConfig) -> Column:
    """Return an aggregate expression for the number of blocks needed to hold a group of sets."""
    num_sets = F.count("*")
    num_shingles = F.sum("n_shingles")
    load = F.greatest(
        num_sets / similarity.block_sets, num_shingles / similarity.block_shingles
    )
    return F.least(F.ceil(load), num_sets).alias("blocks")


def _find_cores(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each core ``node`` with the core's ``root`` and its ``links`` count within the core."""
    canopies = members.groupBy("hub").agg(
        _block_count(similarity), F.count("*").alias("members")
    )
    large_canopies = materialize(
        canopies.where(F.col("members") > similarity.block_sets)
    )
    # Replicate the sampled sets to every block so all blocks compute the same centroid.
    is_sampled = (
        F.pmod(
            F.xxhash64("node", "hub"), F.ceil(F.col("members") / _CENTRE_SAMPLE_SIZE)
        )
        == 0
    )
    block_id = F.pmod(F.xxhash64("node"), "blocks")
    block_ids = F.when(is_sampled, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(
        F.array(block_id)
    )
    assignments = lookup(members, large_canopies, ["hub"], "inner").select(
        "node",
        "copies",
        "hub",
        F.explode(block_ids).alias("block"),
        is_sampled.alias("votes"),
    )
    texts_by_hub = texts.select("node", "text", F.explode("hubs.hub").alias("hub"))

    def filter_core_members(block: pa.Table) -> pa.Table:
        return block.filter(_is_in_core(block, similarity)).select(
            ["node", "copies", "hub"]
        )

    # Assign a set that is close to several canopy centroids to the core with the smallest hub.
    cores = materialize(
        assignments.join(
            lookup(texts_by_hub, large_canopies, ["hub"], "left_semi"), ["hub", "node"]
        )
        .groupBy("hub", "block")
        .applyInArrow(filter_core_members, "node long, copies long, hub long")
        .groupBy("node", "copies")
        .agg(F.min("hub").alias("hub"))
    )
    core_stats = cores.groupBy("hub").agg(
        F.min("node").alias("root"), F.sum("copies").alias("all")
    )
    return lookup(cores, core_stats, ["hub"]).selectExpr(
        "node", "root", "all - copies AS links"
    )


def _is_in_core(block: pa.Table, similarity: SimilarityConfig) -> np.ndarray:
    """Return a mask of the sets close enough to the centroid that any two must be similar.

    For sets A and B and centroid C, ``|A & B| >= (|A & C| - |C| / 2) + (|B & C| - |C| / 2)``.
    """
    sets = similarity.sets_of(block["text"].combine_chunks())
    min_percent = similarity.min_percent
    sampled_sets = sets.take(np.flatnonzero(block["votes"]))
    shingles, counts = np.unique(sampled_sets.values, return_counts=True)
    centroid = HashIndex.of(shingles[2 * counts > len(sampled_sets)])
    twice_excess_overlap = 2 * centroid.numbers_in(sets).sizes - len(centroid)
    return twice_excess_overlap * (100 + min_percent) >= 2 * min_percent * sets.sizes


def _mark_dominant_core_members(members: DataFrame) -> DataFrame:
    """Flag the members of each canopy's most common ``core`` as ``settled``."""
    core_sizes = members.where("core IS NOT NULL").groupBy("hub", "core").count()
    dominant_cores = core_sizes.groupBy("hub").agg(
        F.max(F.struct("count", "core"))["core"].alias("main")
    )
    joined = lookup(members, dominant_cores, ["hub"]).withColumn(
        "core", F.coalesce("core", "node")
    )
    return joined.withColumn("settled", F.col("core").eqNullSafe(F.col("main")))


def _tile_seats(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign each set to every tile pairing its block with one in the same or an adjacent band.

    ``settled`` sets get separate blocks. Block pairs that are both ``settled`` or both ``weak``
    are skipped.
    """
    members = members.withColumn("cell", F.struct("band", "settled", "weak"))
    cells = members.groupBy("hub", "cell").agg(
        _block_count(similarity), F.count("*").alias("members")
    )
    adjacent_bands = F.explode(
        F.sequence(F.col("cell.band") - 1, F.col("cell.band") + 1)
    )
    adjacent_cells = (
        cells.withColumn("band", adjacent_bands)
        .groupBy("hub", "band")
        .agg(
            F.collect_list(F.struct("cell", "blocks")).alias("cells"),
            F.sum("members").alias("n"),
        )
        .where("n > 1")
    )
    own_block = F.col("own")
    other_block = F.struct("cell", "block")
    return (
        lookup(members, adjacent_cells, ["hub", "band"], "inner")
        .withColumn(
            "block",
            F.pmod(F.xxhash64("node"), F.map_from_entries("cells")[F.col("cell")]),
        )
        .select(
            "node", "copies", "core", "hub", other_block.alias("own"), F.inline("cells")
        )
        .where("NOT (own.cell.settled AND cell.settled OR own.cell.weak AND cell.weak)")
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "node",
            "copies",
            "core",
            "hub",
            F.struct(
                F.least(own_block, other_block), F.greatest(own_block, other_block)
            ).alias("tile"),
            (own_block <= other_block).alias("in_lower"),
            (own_block >= other_block).alias("in_upper"),
        )
    )


def _link_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    sets = similarity.sets_of(tile["text"].combine_chunks())
    sizes = sets.sizes
    bitmaps = _build_bitmaps(sets)
    is_candidate = _candidate_pairs(tile)
    adjacency = np.zeros_like(is_candidate)

    def meets_threshold(
        overlap: np.ndarray, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        return 100 * overlap >= similarity.min_percent * (
            sizes[row] + sizes[candidates] - overlap
        )

    for row in np.flatnonzero(is_candidate.any(axis=1)):
        candidates = np.flatnonzero(is_candidate[row])
        # Each differing bit implies at least one shingle in the symmetric difference.
        hamming_distance = np.bitwise_count(bitmaps[candidates] ^ bitmaps[row]).sum(
            axis=1, dtype=np.int64
        )
        max_overlap = np.minimum(
            (sizes[row] + sizes[candidates] - hamming_distance) // 2, sizes[candidates]
        )
        candidates = candidates[
            meets_threshold(np.minimum(max_overlap, sizes[row]), row, candidates)
        ]
        row_set = sets[row]
        candidate_sets = sets.take(candidates)
        is_shared = (
            row_set.take(np.searchsorted(row_set, candidate_sets.values), mode="clip")
            == candidate_sets.values
        )
        adjacency[row, candidates] = meets_threshold(
            candidate_sets.sums(is_shared), row, candidates
        )

    adjacency |= adjacency.T
    nodes = tile["node"].to_numpy()
    links = adjacency @ tile["copies"].to_numpy()
    roots = nodes
    while (
        (next_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1)) < roots
    ).any():
        roots = next_roots
    return pa.table({"node": nodes, "root": roots, "links": links}).filter(links > 0)


def _candidate_pairs(tile: pa.Table) -> np.ndarray:
    """Return a mask of the pairs to compare, with one set from each of the tile's blocks.

    Excludes pairs that share a core, or share a smaller hub that is strong for at least one of them.
    """
    is_cross_block = np.outer(tile["in_lower"].to_numpy(), tile["in_upper"].to_numpy())
    cores = tile["core"].to_numpy()
    hub_lists = tile["hubs"].combine_chunks()
    hubs, is_weak = map(np.asarray, hub_lists.flatten().flatten())
    is_smaller_hub = hubs < tile["hub"][0].as_py()
    distinct_hubs, columns = np.unique(hubs[is_smaller_hub], return_inverse=True)
    indices = hub_lists.value_parent_indices().to_numpy()[is_smaller_hub], columns
    has_hub, has_strong_hub = np.zeros((2, len(tile), len(distinct_hubs)), np.float32)
    has_hub[indices], has_strong_hub[indices] = 1, ~is_weak[is_smaller_hub]
    shared_hubs = has_strong_hub @ has_hub.T
    return (
        np.triu(is_cross_block | is_cross_block.T)
        & (cores[:, None] != cores)
        & (shared_hubs + shared_hubs.T == 0)
    )


def _build_bitmaps(sets: Ragged) -> np.ndarray:
    """Build one bitmap per set as a row of 64-bit words, setting the bit each shingle hashes to."""
    num_bits = max(64, 1 << int(_BITS_PER_SHINGLE * sets.sizes.mean()).bit_length())
    bits = np.zeros((len(sets), num_bits), bool)
    bits[sets.spread(np.arange(len(sets))), sets.values & (num_bits - 1)] = True
    return np.packbits(bits, axis=1).view(np.uint64)
