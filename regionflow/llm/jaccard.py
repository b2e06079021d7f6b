"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Sets are compared in size-banded tiles (see :mod:`regionflow.llm.tiles`). Tiling a whole corpus
would take quadratic time, so candidates are first blocked into *canopies* by prefix filtering,
which has no false negatives: under a global shingle order, two matching documents share several
prefix shingles. Each shingle has a representative document, its *hub*, and a document is assigned
to the canopies of the hubs of its rarest shared prefix shingles. Two documents cannot match through
a hub that is *weak* for both, as happens with pages generated from the same template. Each pair is
assigned to the smallest of its remaining common hubs. Identical sets are deduplicated beforehand.

Shingles are compared by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regionflow.llm.arrays import HashIndex, Ragged, slice_batches
from regionflow.llm.columns import top_by_count, id_and_text, text_or_empty
from regionflow.llm.shingles import SimilarityConfig
from regionflow.llm.tiles import compare_in_tiles
from regionflow.network.graphs import connected_components
from regionflow.operators.skew import lookup
from regionflow.workspace import materialize, materialize_step, release

# A shingle is frequent if it occurs in at least this many documents in a batch of this size.
_MIN_DOCUMENT_FREQUENCY = 3
_FREQUENT_BYTES = 4 * 2**20


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns ``doc_id``, ``n_shingles``, ``component_id``, ``component_size`` and ``n_links`` for
    every input row. ``n_links`` is the number of other rows it matches, and ``component_id`` is the
    smallest id in its component, including its own.

    ASCII letters are lowercased. A text shorter than a shingle counts as one shingle, and a null
    text or one without words matches nothing. The threshold is inclusive. Duplicate rows match each
    other, and a null id is matched normally but ignored when choosing the component id. Texts may
    have any length, other columns are ignored, and empty input gives an empty result.
    """
    return _assign_components(docs, similarity).drop("key", "component_key")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each :func:`find_near_duplicates` component.

    Rows with the same id and text are deduplicated. All columns are returned unchanged.
    """
    canonical_keys = (
        _assign_components(docs, similarity)
        .where("key = component_key")
        .select("key", "doc_id")
    )
    rows = docs.select(_row_key().alias("row_key"), F.struct("*").alias("row"))
    join_condition = F.expr("row_key = key AND array(row.doc_id) = array(doc_id)")
    canonical_rows = rows.join(canonical_keys.distinct(), join_condition, "left_semi")
    # Group by the join keys to avoid shuffling the texts a second time.
    deduplicated = canonical_rows.groupBy("row_key", F.array("row.doc_id")).agg(
        F.any_value("row").alias("row")
    )
    return deduplicated.select("row.*")


def _row_key() -> Column:
    """Hash id and text into a key for candidate generation. Collisions only add candidates."""
    return F.xxhash64(F.col("doc_id").cast("long"), text_or_empty())


def _assign_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    sets = materialize_step(_build_nodes, id_and_text(docs, key=_row_key()), similarity)
    candidate_sets = sets.where("digest IS NOT NULL")
    classes = materialize_step(_group_equivalence_classes, candidate_sets, similarity)
    components = classes.groupBy("group").agg(
        F.min("name").alias("name"), F.sum("copies").alias("size")
    )
    labeled_classes = lookup(classes.drop("name"), components, ["group"])
    doc_columns = ["doc_id", "key", "n_shingles"]
    candidates = lookup(candidate_sets, labeled_classes, ["digest"])
    singletons = sets.where("digest IS NULL").select(
        *doc_columns, "doc_id", "key", F.lit(1), F.lit(0)
    )
    assignments = candidates.select(
        *doc_columns, "name.doc_id", "name.key", "size", "n_links"
    ).union(singletons)
    return assignments.toDF(
        *doc_columns, "component_id", "component_key", "component_size", "n_links"
    )


def _group_equivalence_classes(
    sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Collapse identical shingle sets into equivalence classes and assign each to a component.

    Returns each class's ``digest``, canonical row (``name``), row count (``copies``), component
    (``group``) and ``n_links``.
    """
    classes = materialize(
        sets.groupBy("digest", "n_shingles")
        .agg(
            F.min(F.struct("node", "hubs")).alias("first"),
            F.min(F.struct(F.isnull("doc_id"), "doc_id", "key")).alias("name"),
            F.count("*").alias("copies"),
        )
        .select("digest", "n_shingles", "first.*", "name", "copies")
    )
    matches = materialize(
        compare_in_tiles(classes, sets.select("node", "hubs", "text"), similarity)
    )
    return classes.join(_components(matches), "node", "left").select(
        "digest",
        "name",
        "copies",
        F.coalesce("group", "node").alias("group"),
        (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
    )


def _components(matches: DataFrame) -> DataFrame:
    """Return each node's ``group`` and ``links``. Only roots that share a node need merging."""
    nodes = materialize(
        matches.groupBy("node").agg(
            F.min("root").alias("anchor"), F.sum("links").alias("links")
        )
    )
    root_pairs = lookup(matches, nodes.drop("links"), ["node"], "inner").where(
        "root != anchor"
    )
    symmetric_edges = F.stack(F.lit(2), "root", "anchor", "anchor", "root").alias(
        "node", "neighbour"
    )
    edges = (
        root_pairs.select(symmetric_edges)
        .groupBy("node", "neighbour")
        .agg(F.count("*").alias("weight"))
    )
    components = connected_components(materialize(edges)).toDF("anchor", "group")
    return lookup(nodes, components, ["anchor"]).withColumn(
        "group", F.coalesce("group", "anchor")
    )


@dataclass(frozen=True)
class _FrequentShingles:
    """Index of the frequent shingles, which sort last in the global order, with hubs by rank."""

    index: HashIndex
    ranks: np.ndarray
    hubs: np.ndarray


def _frequent_shingles(
    texts: DataFrame, similarity: SimilarityConfig
) -> _FrequentShingles:
    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, limit=_FREQUENT_BYTES):
            sets = similarity.sets_of(batch["text"])
            shingles, counts = np.unique(sets.values, return_counts=True)
            is_frequent = counts >= _MIN_DOCUMENT_FREQUENCY
            frequent_ids = HashIndex.of(shingles[is_frequent]).numbers_in(sets)
            hubs = np.full(is_frequent.sum(), np.iinfo(np.int64).max)
            np.minimum.at(
                hubs, frequent_ids.values, frequent_ids.spread(batch["key"].to_numpy())
            )
            yield pa.record_batch(
                {
                    "shingle": shingles[is_frequent],
                    "n": counts[is_frequent],
                    "hub": hubs,
                }
            )

    counts = materialize(
        texts.mapInArrow(count_shingles, "shingle long, n long, hub long")
        .groupBy("shingle")
        .agg(F.sum("n").alias("count"), F.min("hub").alias("hub"))
    )
    top = (
        top_by_count(counts, similarity.frequent_shingles)
        .sort_by("shingle")
        .sort_by("count")
    )
    shingles = top["shingle"].to_numpy()
    return _FrequentShingles(
        HashIndex.of(shingles), np.argsort(shingles), top["hub"].to_numpy()
    )


def _rare_hubs(
    texts: DataFrame, frequent: _FrequentShingles, similarity: SimilarityConfig
) -> DataFrame:
    """Return the hubs of the shared rare prefix shingles for each ``key``, rarest first."""

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = similarity.sets_of(batch["text"])
            rare = sets.where(frequent.index.find(sets.values) < 0)
            prefixes = rare.where(
                rare.places() < rare.spread(similarity.prefix(sets.sizes))
            )
            keys = prefixes.spread(batch["key"].to_numpy())
            yield pa.record_batch({"shingle": prefixes.values, "key": keys})

    # The postings exclude frequent shingles, so this window has no hot keys.
    by_shingle = Window.partitionBy("shingle")
    entry = F.struct(
        F.count("*").over(by_shingle).alias("n"),
        F.min("key").over(by_shingle).alias("hub"),
    )
    return (
        texts.mapInArrow(emit_postings, "shingle long, key long")
        .select("key", entry.alias("entry"))
        .where("entry.n > 1")
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("entry"))["hub"].alias("rare_hubs"))
    )


def _build_nodes(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build one graph ``node`` per row.

    Rows without ``hubs`` cannot match, so their text and digest are set to null.
    """
    frequent = _frequent_shingles(texts, similarity)

    def compute_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = similarity.sets_of(batch["text"])
            hubs = _assign_hubs(
                sets, Ragged.of_lists(batch["rare_hubs"]), frequent, similarity
            )
            has_hubs = hubs.value_lengths().to_numpy() > 0
            digests = [xxhash.xxh3_128_digest(sets[row]) for row in range(len(sets))]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "key": batch["key"],
                    "n_shingles": sets.sizes,
                    "hubs": hubs,
                    "digest": pa.array(digests, pa.binary(), mask=~has_hubs),
                    "text": batch["text"].take(
                        pa.array(np.arange(len(sets)), mask=~has_hubs)
                    ),
                }
            )

    schema = """doc_id long, key long, n_shingles long, hubs array<struct<hub long, weak boolean>>,
        digest binary, text string"""
    with_hubs = texts.join(
        materialize(_rare_hubs(texts, frequent, similarity)), "key", "left"
    )
    features = with_hubs.mapInArrow(compute_features, schema)
    return features.withColumn("node", F.monotonically_increasing_id())


def _assign_hubs(
    sets: Ragged,
    rare_hubs: Ragged,
    frequent: _FrequentShingles,
    similarity: SimilarityConfig,
) -> pa.Array:
    """Assign each set to canopies: the hubs of its shared prefix, minus redundant trailing ones.

    A hub is ``weak`` if its frequent shingle lies beyond the short prefix, where it can only
    produce matches with smaller sets.
    """
    frequent_ids = frequent.index.numbers_in(sets)
    n_rare = sets.sizes - frequent_ids.sizes
    n_prefix = rare_hubs.sizes + np.maximum(similarity.prefix(sets.sizes) - n_rare, 0)
    n_strong = rare_hubs.sizes + np.maximum(
        similarity.short_prefix(sets.sizes) - n_rare, 0
    )
    n_required = n_prefix - similarity.spare(sets.sizes)
    assignments: list[list] = [[] for _ in range(len(sets))]
    for row in np.flatnonzero(n_required > 0):
        ordered_hubs = np.append(
            rare_hubs[row], frequent.hubs[np.sort(frequent.ranks[frequent_ids[row]])]
        )
        hubs, positions = np.unique(ordered_hubs[: n_required[row]], return_index=True)
        assignments[row] += zip(
            hubs.tolist(), (positions >= n_strong[row]).tolist(), strict=True
        )
    return pa.array(
        assignments, pa.list_(pa.struct({"hub": pa.int64(), "weak": pa.bool_()}))
    )
