"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size word blocks.

Each source is hash-partitioned into shards, and each shard's documents are concatenated in a seeded
order into a circular sequence (``ring``). Blocks are apportioned by highest quotient, first to
sources and then to their shards. A shard fills its quota with consecutive blocks from a seeded
offset, making several passes if its source is upsampled. As a result, each source is within about
one block of its target, and at most two documents per shard are partially sampled. Planning
shuffles only sizes, never texts.
"""

import heapq
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regionflow.llm.columns import text_or_empty, words_of
from regionflow.operators.skew import lookup
from regionflow.workspace import materialize

Weights = Mapping[str | None, float]


@dataclass(frozen=True)
class Recipe:
    """Configuration for a data mix.

    ``weights`` maps sources to weights, or is a function that builds that mapping from the sources
    sorted by code point, nulls last. Sources without a weight are excluded. The mix has ``budget``
    times the corpus word count and samples no word more than ``max_repeats`` times; any shortfall
    in a source is redistributed among the others by weight. A source gets one shard per
    ``shard_documents`` documents, up to ``max_shards``, after which the shards grow instead.
    """

    weights: Weights | Callable[[list[str | None]], Weights]
    budget: float = 1.0
    max_repeats: int = 1
    block_words: int = 16
    shard_documents: int = 128
    max_shards: int = 2**16
    seed: int = 0


def repeating_weights(*pattern: float) -> Callable[[list[str | None]], Weights]:
    """Return a function that assigns weights to sources by cycling through ``pattern``."""
    return lambda sources: dict(zip(sources, cycle(pattern)))


def plan_mix(docs: DataFrame, recipe: Recipe) -> DataFrame:
    """Compute how many words to sample from each row.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source``, with all
    quantities in words. ``taken`` includes repeats, and ``target`` applies to the row's source.

    A null or empty text has size 0, and null sources and ids are treated as ordinary values. Rows
    with the same id, source and text split their sampled words evenly. The result depends only on
    the rows and the recipe, not on partitioning. Texts may have any length, other columns are
    ignored, and empty input gives an empty result.
    """
    plan = _plan(docs, recipe).withColumn(
        "twin", F.explode(F.sequence(F.lit(1), "twins"))
    )
    taken_per_row = F.expr("(taken + twin - 1) DIV twins").alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", taken_per_row, "source"
    )


def mix_documents(docs: DataFrame, recipe: Recipe) -> DataFrame:
    """Return each row of ``docs`` as many times as :func:`plan_mix` samples it.

    Texts are never truncated: a document split by a block boundary is included if at least half of
    it is sampled. Documents without words are dropped. All columns are returned unchanged,
    regardless of their names.
    """
    join_key = F.struct("doc_id", "source", "text_hash").alias("key")
    copies = F.expr("(2 * taken + size * twins) DIV (2 * size * twins)").alias("copies")
    sampled = _plan(docs, recipe).where("taken > 0").select(join_key, copies)
    rows = docs.select(*_document_key(), F.struct("*").alias("row")).select(
        join_key, "row"
    )
    repeated = F.array_repeat("row", F.col("copies").cast("int"))
    return rows.join(sampled, "key").select(F.inline(repeated))


def capped_shares(
    weights: Sequence[float], limits: Sequence[float], total: float
) -> np.ndarray:
    """Allocate ``total`` by weight, redistributing any excess over a limit to the other entries."""
    weights = np.asarray(weights, float)
    limits = np.asarray(limits, float)
    shares = np.zeros(len(weights))
    eligible = np.flatnonzero(weights > 0)
    order = eligible[np.argsort(limits[eligible] / weights[eligible], kind="stable")]
    for index, remaining_weight in zip(
        order, np.cumsum(weights[order][::-1])[::-1], strict=True
    ):
        shares[index] = min(limits[index], total * weights[index] / remaining_weight)
        total -= shares[index]
    return shares


def sainte_lague(
    votes: Sequence[float], limits: Sequence[int], seats: int
) -> np.ndarray:
    """Apportion ``seats`` by the Sainte-Laguë method, subject to per-entry ``limits``.

    Each seat goes to the entry with the highest ``votes / (2 * allocated + 1)`` among those below
    their limit, with ties going to the earlier entry. All quotients above a common divisor are
    allocated in bulk, leaving about one seat per entry to allocate individually, regardless of the
    total number of seats.
    """
    votes, limits = np.asarray(votes, float), np.asarray(limits, np.int64)
    initial_shares = capped_shares(votes, limits, max(0, seats - len(votes)))
    allocated = np.floor(initial_shares + 0.5).astype(np.int64)

    def make_heap_entry(index: int) -> tuple[float, int]:
        return -votes[index] / (2 * allocated[index] + 1), index

    heap = [
        make_heap_entry(index)
        for index in np.flatnonzero((votes > 0) & (allocated < limits))
    ]
    heapq.heapify(heap)
    for _ in range(min(seats, limits[votes > 0].sum()) - allocated.sum()):
        _, index = heapq.heappop(heap)
        allocated[index] += 1
        if allocated[index] < limits[index]:
            heapq.heappush(heap, make_heap_entry(index))
    return allocated


def _document_key() -> list[Column]:
    return [
        F.col("doc_id"),
        F.col("source").cast("string"),
        F.xxhash64("text").alias("text_hash"),
    ]


def _plan(docs: DataFrame, recipe: Recipe) -> DataFrame:
    """Return each distinct document's sampled word count (``taken``) and row count (``twins``)."""
    size = F.size(words_of(text_or_empty())).cast("long").alias("size")
    doc_sizes = materialize(
        docs.groupBy(*_document_key(), size).agg(F.count("*").alias("twins"))
    )
    doc_sizes = doc_sizes.withColumn("words", F.col("size") * F.col("twins"))

    target_shards = F.ceil(F.count("*") / recipe.shard_documents)
    shard_counts = doc_sizes.groupBy("source").agg(
        F.least(target_shards, F.lit(recipe.max_shards))
    )
    doc_hash = F.xxhash64(F.lit(recipe.seed), "doc_id", "text_hash")
    sharded = lookup(
        doc_sizes, materialize(shard_counts.toDF("source", "shards")), ["source"]
    ).withColumns({"draw": doc_hash, "shard": F.pmod(doc_hash, "shards")})
    shards = materialize(
        sharded.groupBy("source", "shard").agg(F.sum("words").alias("ring"))
    )

    by_shard = Window.partitionBy("source", "shard").orderBy(
        "draw", "doc_id", "text_hash", "size"
    )
    plan = lookup(sharded, _shard_quotas(shards, recipe), ["source", "shard"])
    plan = plan.withColumn("end", F.sum("words").over(by_shard))
    return plan.withColumn(
        "taken", F.when(F.col("words") > 0, _words_taken(recipe)).otherwise(0)
    )


def _words_taken(recipe: Recipe) -> Column:
    """Count the shard's sampled words that fall within the document ending at offset ``end``."""
    shard_size = F.col("ring")
    shard_hash = F.xxhash64(F.lit(recipe.seed), "source", "shard")
    start = (
        F.pmod(shard_hash, F.ceil(shard_size / recipe.block_words)) * recipe.block_words
    )

    def count_words_before(position: Column) -> Column:
        doc_offset = F.greatest(
            position % shard_size - (F.col("end") - F.col("words")), F.lit(0)
        )
        return F.call_function("div", position, shard_size) * F.col("words") + F.least(
            doc_offset, "words"
        )

    return count_words_before(
        start + F.col("quota") * recipe.block_words
    ) - count_words_before(start)


def _shard_quotas(shards: DataFrame, recipe: Recipe) -> DataFrame:
    """Add each shard's block ``quota``, along with the size and target of its source."""

    def apportion(source_shards: pa.Table) -> pa.Table:
        source_shards = source_shards.sort_by("shard")
        sizes = source_shards["ring"].to_numpy()
        limits = source_shards["capacity"].to_numpy()
        quotas = sainte_lague(sizes, limits, source_shards["quota"][0].as_py())
        return source_shards.drop_columns("quota").append_column(
            "quota", pa.array(quotas)
        )

    capacity = F.floor(F.col("ring") * recipe.max_repeats / recipe.block_words)
    shards = shards.withColumn("capacity", capacity)
    with_source = lookup(shards, _source_quotas(shards, recipe), ["source"])
    return with_source.groupBy("source").applyInArrow(apportion, with_source.schema)


def _source_quotas(shards: DataFrame, recipe: Recipe) -> DataFrame:
    """Compute each source's size, target and ``quota``, collecting only one row per source."""
    totals = shards.groupBy("source").agg(
        F.sum("ring").alias("source_size"), F.sum("capacity").alias("capacity")
    )
    sources = totals.toArrow().sort_by("source")
    names = sources["source"].to_pylist()
    sizes = sources["source_size"].to_numpy()
    weights_by_source = (
        recipe.weights(names) if callable(recipe.weights) else recipe.weights
    )
    weights = [weights_by_source.get(name, 0) for name in names]
    targets = capped_shares(
        weights, recipe.max_repeats * sizes, recipe.budget * sizes.sum()
    )
    n_blocks = round(targets.sum() / recipe.block_words)
    quotas = sainte_lague(weights, sources["capacity"].to_numpy(), n_blocks)
    rows = zip(names, sizes.tolist(), targets.tolist(), quotas.tolist(), strict=True)
    schema = "source string, source_size long, target double, quota long"
    return shards.sparkSession.createDataFrame(list(rows), schema)
