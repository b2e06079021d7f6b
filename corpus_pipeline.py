"""Five-stage pipeline that converts raw documents into token ids for training.

Each stage takes the Spark session, the previous stage's output and the table directory.
:func:`run` checkpoints each result as Parquet in the shared checkpoint directory and reads it back
for the next stage, so an executor failure recomputes at most part of one stage. The stage's input
and intermediate tables are then released, limiting disk usage to what one stage needs.

Every stage except the last preserves its input columns, regardless of their names. Null text is
treated as empty and dropped during source mixing because it has no words. A null source is treated
as a separate source, and deduplication prefers non-null ids. Exact deduplication keeps one of any
identical rows. Text length is unrestricted, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from regionflow.llm.exact_dedup import drop_exact_duplicates
from regionflow.llm.jaccard import drop_near_duplicates
from regionflow.llm.mixing import mix_documents
from regionflow.llm.pieces import encode_pieces
from regionflow.llm.queries import (
    STANDARD_MIX,
    standard_pieces,
    standard_toxicity_model,
)
from regionflow.llm.toxicity import drop_toxic
from regionflow.sources.tables import Tables
from regionflow.workspace import materialize_step, release


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the ``labels`` table."""
    return drop_toxic(
        docs, standard_toxicity_model(docs, Tables(spark, sf_dir)["labels"])
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, keeping the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (75% Jaccard on five-word shingles)."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the target source weights."""
    return mix_documents(docs, STANDARD_MIX)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece ids and verify that they decode to the original text."""
    return encode_pieces(docs, standard_pieces())


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the token ids."""
    docs = Tables(spark, sf_dir)["documents"]
    for _, stage in STAGES:
        stage_input = docs
        docs = materialize_step(stage, spark, docs, sf_dir)
        release(stage_input)
    return docs
