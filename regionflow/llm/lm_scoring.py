"""Score documents with a self-attention language model trained on the corpus itself.

The corpus is tokenized once and materialized. Training runs for one epoch over all subwords of the
training documents, in a few phases of increasing size: each task runs gradient descent on its
partition, starting from the current weights, and the updates are averaged. A word unigram model
with add-one smoothing provides a baseline score. Its counts stay in a DataFrame: the most frequent
words are shipped to every task, and the rest are looked up with a join.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from regionflow.llm.arrays import (
    Ragged,
    split_ranges_by_size,
    dictionary_encode_words,
    slice_batches,
)
from regionflow.llm.attention import Architecture, AttentionModel, Network
from regionflow.llm.columns import top_by_count, id_and_text
from regionflow.llm.pieces import WORD_BOUNDARY_MARKER
from regionflow.operators.skew import lookup
from regionflow.session import get_unset_defaults, temporary_settings
from regionflow.workspace import materialize

# One (relative share of the documents, learning rate) pair per training phase.
SCHEDULE = ((1, 0.03), (2, 0.02), (5, 0.005))
COMMON_WORDS = 2**18

# End-of-text token. Whitespace cannot collide with a real word.
_END_TOKEN = " "
_COMMON_WORD_BYTES = 64
_WORD_SLICE_BYTES = 8 * 2**20
# Each Arrow batch is held both off-heap and in the Python worker, so cap it at the slice size.
_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(_WORD_SLICE_BYTES)
}
_WORD_CACHE_SIZE = 2**18
# Weight updates are summed as integer multiples of this unit to make the sum order-independent.
_WEIGHT_DELTA_UNIT = 2**-10


def score_language(
    docs: DataFrame,
    tokenizer: SentencePieceProcessor,
    held_out: Column,
    architecture: Architecture = Architecture(),
    common_words: int = COMMON_WORDS,
) -> DataFrame:
    """Train on the rows that are not ``held_out`` and score all rows.

    A text's tokens are its ASCII-lowercased words plus an end-of-text token. Returns ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, the log10
    probabilities ``base_score`` (unigram model) and ``score`` (attention model), the subword count
    ``n_pieces`` and the per-subword ``perplexity``.

    A null text is treated as empty and has only the end-of-text token. A null ``held_out`` is
    treated as false. Null ids and duplicate rows are trained on and scored normally, and identical
    texts get identical scores. With no training rows, the subword distribution is uniform. Texts
    may have any length, other columns are ignored, and empty input gives an empty result. The
    trained weights, and therefore ``score``, depend slightly on the input partitioning.
    """
    texts = id_and_text(docs, held_out=held_out.eqNullSafe(True))
    texts = texts.withColumn("text", F.make_valid_utf8("text"))
    with temporary_settings(
        docs.sparkSession, get_unset_defaults(docs.sparkSession, _SMALL_BATCH_CONF)
    ):
        counts = materialize(count_words(texts.where(~F.col("held_out"))))
        short_words = counts.where(F.octet_length("word") <= _COMMON_WORD_BYTES)
        encoded = materialize(
            _encode(texts, tokenizer, top_by_count(short_words, common_words))
        )
    train_tokens, vocab_size = counts.agg(
        F.zeroifnull(F.sum("count")), F.count("*")
    ).first()
    model = train(encoded.where(~F.col("held_out")), tokenizer, architecture)

    rare_word_stats = (
        lookup(
            encoded.select("row", F.explode("rare").alias("word")),
            counts,
            ["word"],
            "inner",
        )
        .groupBy("row")
        .agg(
            F.count("*").alias("rare_known"), F.sum(F.log1p("count")).alias("rare_logs")
        )
    )
    log_count_sum = F.col("common_logs") + F.zeroifnull("rare_logs")
    base_score = log_count_sum / math.log(10) - F.col("n_tokens") * math.log10(
        train_tokens + vocab_size + 1
    )
    return (
        score_pieces(encoded.drop("rare"), model)
        .join(rare_word_stats, "row", "left")
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            (F.col("common_known") + F.zeroifnull("rare_known")).alias("n_known"),
            F.lit(train_tokens).cast("long").alias("train_tokens"),
            base_score.alias("base_score"),
            "score",
            "n_pieces",
            F.pow(10, -F.col("score") / F.col("n_pieces")).alias("perplexity"),
        )
    )


def count_words(texts: DataFrame) -> DataFrame:
    """Return the total ``count`` of each lowercased ``word``, including the end-of-text token."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, limit=_WORD_SLICE_BYTES):
            token_ids, words = _tokenize(batch["text"])
            yield pa.record_batch({"word": words, "n": np.bincount(token_ids.values)})

    partial_counts = texts.select("text").mapInArrow(
        count_tokens, "word string, n long"
    )
    return partial_counts.groupBy("word").agg(F.sum("n").alias("count"))


def train(
    encoded: DataFrame,
    tokenizer: SentencePieceProcessor,
    architecture: Architecture = Architecture(),
    schedule: Sequence[tuple[int, float]] = SCHEDULE,
) -> AttentionModel:
    """Train a model for one epoch on the materialized ``pieces`` of all rows."""
    pieces = tokenizer.id_to_piece(list(range(len(tokenizer))))
    starts_word = np.array([piece.startswith(WORD_BOUNDARY_MARKER) for piece in pieces])
    counts = _piece_counts(encoded, len(pieces))
    model = AttentionModel.initial(
        counts, starts_word, tokenizer.eos_id(), architecture
    )
    bucket = F.pmod(
        F.xxhash64("doc_id"), F.lit(sum(n_buckets for n_buckets, _ in schedule))
    )
    first_bucket = 0
    for n_buckets, learning_rate in schedule:
        model = _train_phase(
            encoded.where(bucket.between(first_bucket, first_bucket + n_buckets - 1)),
            model,
            learning_rate,
        )
        first_bucket += n_buckets
    return model


def score_pieces(encoded: DataFrame, model: AttentionModel) -> DataFrame:
    """Replace ``pieces`` with their count ``n_pieces`` and log10 probability ``score``."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, ids in _piece_slices(batches, len(model.piece_class)):
            scores = pa.array(model.log_probabilities(ids) / math.log(10))
            with_counts = batch.drop_columns("pieces").append_column(
                "n_pieces", pa.array(ids.sizes)
            )
            yield with_counts.append_column("score", scores)

    passthrough_ddl = encoded.drop("pieces").schema.toDDL()
    return encoded.mapInArrow(
        score_batches, f"{passthrough_ddl}, n_pieces long, score double"
    )


def _tokenize(texts: pa.Array) -> tuple[Ragged, pa.Array]:
    """Return each text's dictionary-encoded tokens and the dictionary of distinct tokens."""

    def split_words(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
        word_lists = pc.ascii_split_whitespace(pc.ascii_lower(batch["text"]))
        words = pa.concat_arrays([word_lists.flatten(), pa.array([_END_TOKEN])])
        indices = Ragged(np.arange(len(words) - 1), word_lists.offsets.to_numpy())
        indices = indices.where(pc.binary_length(words[:-1]).to_numpy() > 0)
        indices_with_eos = np.insert(
            indices.values, indices.offsets[1:], len(words) - 1
        )
        return words.take(indices_with_eos), indices.sizes + 1

    return dictionary_encode_words(
        map(
            split_words,
            slice_batches([pa.record_batch({"text": texts.cast(pa.string())})]),
        )
    )


def _encode(
    texts: DataFrame, tokenizer: SentencePieceProcessor, common_counts: pa.Table
) -> DataFrame:
    """Encode each text as ``pieces``, with its common-word unigram totals and its rare words."""
    common_pieces = _encode_subwords(common_counts["word"].combine_chunks(), tokenizer)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, limit=_WORD_SLICE_BYTES):
            batch_token_ids, words = _tokenize(batch["text"])
            common_indices = pc.index_in(words, common_counts["word"])
            word_log_counts = np.log1p(
                common_counts["count"].take(common_indices).fill_null(0).to_numpy()
            )
            rare_pieces = _encode_subwords(
                words.filter(common_indices.is_null()), tokenizer
            )
            lookup_indices = common_indices.fill_null(0).to_numpy().copy()
            lookup_indices[word_log_counts == 0] = len(common_counts) + np.arange(
                len(rare_pieces)
            )
            word_pieces = common_pieces.followed_by(rare_pieces).take(lookup_indices)
            for start, stop in split_ranges_by_size(
                batch_token_ids.sizes, _WORD_CACHE_SIZE
            ):
                token_ids = batch_token_ids.between(start, stop)
                log_counts = word_log_counts[token_ids.values]
                rare_ids = token_ids.where(log_counts == 0)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][start:stop],
                        "held_out": batch["held_out"][start:stop],
                        "n_tokens": token_ids.sizes,
                        "common_known": token_ids.sizes - rare_ids.sizes,
                        "common_logs": token_ids.sums(log_counts),
                        "rare": pa.ListArray.from_arrays(
                            rare_ids.offsets, words.take(rare_ids.values)
                        ),
                        "pieces": token_ids.expand(word_pieces).to_bytes(),
                    }
                )

    schema = """doc_id long, held_out boolean, n_tokens long, common_known long,
        common_logs double, rare array<string>, pieces binary"""
    return texts.mapInArrow(encode_batches, schema).withColumn(
        "row", F.monotonically_increasing_id()
    )


def _encode_subwords(words: pa.Array, tokenizer: SentencePieceProcessor) -> Ragged:
    """Return the subword ids of each token."""
    chunks = [pa.array([], pa.list_(pa.int32()))]
    for batch in slice_batches([pa.record_batch({"word": words})], "word", 2**17):
        ids = tokenizer.encode(batch["word"].to_pylist(), num_threads=1)
        if (eos_index := pc.index(batch["word"], _END_TOKEN).as_py()) >= 0:
            ids[eos_index] = [tokenizer.eos_id()]
        chunks.append(pa.array(ids, chunks[0].type))
    pieces = Ragged.of_lists(pa.concat_arrays(chunks))
    return Ragged(
        pieces.values.astype(np.min_scalar_type(len(tokenizer))), pieces.offsets
    )


def _piece_slices(
    batches: Iterator[pa.RecordBatch], vocab_size: int
) -> Iterator[tuple[pa.RecordBatch, Ragged]]:
    for batch in slice_batches(batches, "pieces"):
        yield batch, Ragged.of_bytes(batch["pieces"], np.min_scalar_type(vocab_size))


def _piece_counts(encoded: DataFrame, vocab_size: int) -> np.ndarray:
    def count_pieces(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(vocab_size, np.int64)
        for _, ids in _piece_slices(batches, vocab_size):
            counts += np.bincount(ids.values, minlength=vocab_size)
        return counts

    return _sum_over_tasks(encoded, count_pieces, vocab_size)


def _train_phase(
    encoded: DataFrame, model: AttentionModel, learning_rate: float
) -> AttentionModel:
    """Train on each partition and apply the mean update, weighted by subword count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        network, n_pieces = Network(model), 0
        for _, ids in _piece_slices(batches, len(model.piece_class)):
            network.learn(ids, learning_rate)
            n_pieces += len(ids.values)
        scaled_delta = (network.weights - model.weights) * (
            n_pieces / _WEIGHT_DELTA_UNIT
        )
        return np.append(np.rint(scaled_delta).astype(np.int64), n_pieces)

    sums = _sum_over_tasks(encoded, train_partition, len(model.weights) + 1)
    mean_delta = sums[:-1] * (_WEIGHT_DELTA_UNIT / max(sums[-1], 1))
    return replace(model, weights=(model.weights + mean_delta).astype(np.float32))


def _sum_over_tasks(
    encoded: DataFrame,
    compute_vector: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    length: int,
) -> np.ndarray:
    """Sum one vector per task on the executors, collecting only the total to the driver."""

    def emit_nonzero_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vector = compute_vector(batches)
        indices = np.flatnonzero(vector)
        yield pa.record_batch({"place": indices, "value": vector[indices]})

    partial_sums = encoded.select("pieces").mapInArrow(
        emit_nonzero_entries, "place long, value long"
    )
    sums = partial_sums.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(length, np.int64)
    total[sums["place"].to_numpy()] = sums["value"].to_numpy()
    return total
