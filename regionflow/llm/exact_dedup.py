"""Skew-resistant exact deduplication that stays parallel for heavily duplicated texts.

Duplicates are aggregated in three stages: map-side within each task, by digest and salt, and
finally across the salts of each digest. Every stage includes the full text in the grouping key, so
the digest only controls partitioning and a hash collision never merges different texts.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regionflow.llm.columns import id_and_text, text_or_empty
from regionflow.operators.skew import lookup
from regionflow.workspace import materialize_and_measure

SALTS = 32

TextFunction = Callable[[Column], Column]


def sha256(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the UTF-8 encoded text."""
    return F.unhex(F.sha2(text, 256))


def drop_exact_duplicates(
    docs: DataFrame, salts: int = SALTS, digest: TextFunction = sha256
) -> DataFrame:
    """Deduplicate ``docs`` by text, keeping the row with the largest ``doc_id``.

    Null text is treated as empty, and null ids rank lowest. Identical rows collapse to one, and
    ties on id and text are broken by the other columns, which are returned unchanged regardless of
    their names. Text length is unrestricted, and empty input produces an empty result.
    """
    # Shuffle the text only once, in the key. The struct's text field becomes a not-null flag.
    row = F.struct("*").withField("text", F.col("text").isNotNull())
    df = docs.select(text_or_empty().alias("text"), row.alias("row"))
    rank = F.struct(F.col("row.doc_id"), F.to_json("row"))
    deduped_df = _aggregate_duplicates(
        df.withColumn("digest", digest(F.col("text"))), rank, salts
    )
    restored_row = F.col("row").withField(
        "text", F.when(F.col("row.text"), F.col("text"))
    )
    return deduped_df.select(restored_row.alias("row")).select("row.*")


def find_exact_duplicates(
    docs: DataFrame,
    normalise: TextFunction | None = None,
    salts: int = SALTS,
    digest: TextFunction = sha256,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each input row.

    Rows are grouped by text, after applying ``normalise`` if given, and ``keep_id`` is the largest
    id in the group. Null text is treated as empty. A null id is kept only if its group has no other
    id. Identical rows are each counted and get the same result. Other columns are ignored, text
    length is unrestricted, and empty input produces an empty result.
    """
    df = id_and_text(docs)
    if normalise:
        df = df.withColumn("text", normalise(F.col("text")))
    df = df.withColumn("digest", digest(F.col("text")))
    agg_df = _aggregate_duplicates(
        df.withColumn("row", F.struct("doc_id")), F.col("row"), salts
    )

    # Use the digest as the join key. Texts are only shuffled again if there is a hash collision.
    has_collision = F.count("*").over(Window.partitionBy("digest")) > 1
    collision_text = F.when(has_collision, F.col("text")).alias("witness")
    groups_df, collision_count = materialize_and_measure(
        agg_df.select(
            "digest", F.col("row.doc_id").alias("keep_id"), "group_size", collision_text
        ),
        F.count("witness"),
    )
    joined_df = lookup(df, groups_df, ["digest"], "inner")
    if collision_count:
        joined_df = joined_df.where("witness IS NULL OR witness = text")
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return joined_df.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
    )


def _aggregate_duplicates(df: DataFrame, rank: Column, salts: int) -> DataFrame:
    """Return the top ``row`` by ``rank`` and the ``group_size`` per ``digest`` and ``text``."""
    top_row = F.max_by("row", rank).alias("row")
    # Use a deterministic salt so a retried task sends each row to the same partition.
    salt = F.pmod(F.xxhash64("row.doc_id"), F.lit(salts)).alias("salt")
    # Map-side partial aggregation means each task shuffles a text only once per salt.
    salted_df = df.groupBy("digest", salt, "text").agg(
        top_row, F.count("*").alias("copies")
    )
    return (
        salted_df.repartition("digest")
        .groupBy("digest", "text")
        .agg(top_row, F.sum("copies").alias("group_size"))
    )
