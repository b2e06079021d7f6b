"""Queries that run the corpus operators on the standard tables with default settings.

Each query takes a Spark session and the directory containing ``documents``, ``labels``, ``pages``
and ``conversations``. Tokenizer files are loaded from ``tokenizer_dir``, which defaults to the
``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regionflow.llm.chat import format_chats
from regionflow.llm.columns import fold_of
from regionflow.llm.exact_dedup import find_exact_duplicates
from regionflow.llm.html_text import extract_text
from regionflow.llm.jaccard import find_near_duplicates
from regionflow.llm.lm_scoring import score_language
from regionflow.llm.mixing import Recipe, plan_mix, repeating_weights
from regionflow.llm.pieces import PieceModel, encode_pieces
from regionflow.llm.quality import BASE_RULES, evaluate_quality
from regionflow.llm.substring_dedup import remove_repeated_passages
from regionflow.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from regionflow.sources.tables import Tables

STANDARD_MIX = Recipe(repeating_weights(3, 1, 2), budget=1.5, max_repeats=2)
PIECE_MODEL_FILE = "piece_bpe_32k.model"

LANGUAGE_FOLDS = 7
TOXICITY_FOLDS = 4
HELD_OUT_FOLD = 2


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, failed quality rules, and whether it passes the filter."""
    results = evaluate_quality(Tables(spark, data_dir).documents("documents"))
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit([rule.name for rule in BASE_RULES])
    )
    base_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    other_cols = [name for name in results.columns if name not in (*base_cols, "kept")]
    return results.select(
        *base_cols, base_failed.alias("base_failed"), "kept", *other_cols
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical document and size of each document's exact-duplicate group."""
    duplicates = find_exact_duplicates(Tables(spark, data_dir)["documents"])
    return duplicates.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's visible text, preserving block, list and table layout."""
    return extract_text(Tables(spark, data_dir).documents("pages"))


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the standard data mix."""
    return plan_mix(Tables(spark, data_dir)["documents"], STANDARD_MIX)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that occur in an earlier document."""
    return remove_repeated_passages(Tables(spark, data_dir)["documents"])


def sentencepiece_encoding(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether the text round-trips."""
    documents = Tables(spark, data_dir).documents("documents")
    return encode_pieces(documents, standard_pieces(tokenizer_dir))


def lm_scoring(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score each document using a language model trained with one of seven folds held out."""
    documents = Tables(spark, data_dir).documents("documents")
    tokenizer = standard_pieces(tokenizer_dir).processor
    return score_language(documents, tokenizer, _is_held_out(LANGUAGE_FOLDS))


def chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML with training spans, dropping prefixes of longer ones."""
    return format_chats(Tables(spark, data_dir)["conversations"])


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained with one of four folds held out."""
    tables = Tables(spark, data_dir)
    model = standard_toxicity_model(tables["documents"], tables["labels"])
    held_out = _is_held_out(TOXICITY_FOLDS).alias("held_out")
    scores = score_toxicity(tables.documents("documents"), model)
    return scores.select("doc_id", held_out, "score", "predicted")


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components at 75% Jaccard similarity of 5-word shingles."""
    return find_near_duplicates(Tables(spark, data_dir)["documents"])


def standard_pieces(tokenizer_dir: str | None = None) -> PieceModel:
    """Load the standard SentencePiece model."""
    return PieceModel.load(_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir))


def standard_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on the training folds. Labels provide the positive examples and the class prior."""
    is_training = ~_is_held_out(TOXICITY_FOLDS)
    train_labels = labels.where(is_training).select(
        "doc_id", F.col("toxic").cast("int")
    )
    prior = train_labels.agg(F.avg("toxic")).first()[0] or 0.0
    return fit_toxicity(docs.where(is_training), train_labels.where("toxic = 1"), prior)


def _is_held_out(num_folds: int) -> Column:
    return fold_of(num_folds).eqNullSafe(HELD_OUT_FOLD)


def _tokenizer_path(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
