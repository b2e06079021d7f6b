"""Deduplicate chat logs by conversation prefix and format them as training text.

A service that logs the full history on every request stores each conversation many times, with
each snapshot a prefix of the next. A rolling hash identifies each prefix of turns, and an anti-join
keeps the conversations that are not a proper prefix of another. Only built-in functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionflow.llm.columns import text_or_empty
from regionflow.operators.skew import OrderedGroups
from regionflow.workspace import materialize

TURNS_PER_PART = 1024
UNKNOWN_ROLE = "unknown"

_PREFIX_KEYS = ["n_turns", "hash_a", "hash_b"]


@dataclass(frozen=True)
class ChatTemplate:
    """The turn format (ChatML by default) and the role whose turns the model is trained on."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_role: str = "assistant"

    def defused(self, text: Column) -> Column:
        """Escape markers in ``text`` by inserting a space, so they cannot open or close a turn."""
        for marker in (self.opening, self.closing):
            if len(marker) > 1:
                text = F.replace(
                    text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}")
                )
        return text


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render each distinct conversation in ``turns`` that is not a proper prefix of another.

    Expects ``conv_id``, ``turn``, ``role`` and ``text``. Returns ``conv_id``, ``part``,
    ``n_turns``, ``n_copies``, ``text`` and ``trained_spans``: the zero-based, end-exclusive
    character ranges of the trained role's messages, including their closing markers. Conversations
    with more than ``turns_per_part`` turns are split into parts to bound row and task size. Among
    ``n_copies`` identical conversations, the one with the smallest id is kept.

    Turn numbers are used only for ordering. Nulls sort last, ties are broken by a digest of role
    and text, and duplicate rows are dropped. Null text is treated as empty, a null role becomes
    ``unknown``, and rows with a null id form one conversation. Text length is unrestricted, other
    columns are ignored, and empty input produces an empty result.
    """
    role = F.coalesce("role", F.lit(UNKNOWN_ROLE))
    text = text_or_empty()
    digest = F.unhex(F.sha2(F.concat_ws(":", F.length(role), role, text), 256))
    # Wrap the id in an array for a null-safe key, so every step reuses one shuffle of the texts.
    keyed_turns = turns.select(
        F.array("conv_id").alias("chat"),
        F.struct(F.isnull("turn"), "turn").alias("order"),
        digest.alias("digest"),
        F.struct(role.alias("role"), text.alias("text")).alias("said"),
    )
    numbered = OrderedGroups.of(
        keyed_turns, ["chat"], ["order", "digest"], drop_copies=True
    )
    numbered = numbered.with_running_total("n_turns", F.lit(1))
    part = F.floor((F.col("n_turns") - 1) / turns_per_part).alias("part")
    sorted_turns = F.sort_array(F.collect_list(F.struct("n_turns", "said")))[
        "said"
    ].alias("turns")
    parts = numbered.rows.groupBy("chat", part).agg(sorted_turns)
    return _render(
        parts.join(_find_maximal_chats(_prefix_hashes(numbered)), "chat"), template
    )


def _prefix_hashes(numbered: OrderedGroups) -> DataFrame:
    """Return the length and 128-bit hash of the prefix ending at each turn, without the text.

    Each turn contributes two terms derived from its content and position. Their running sums can
    be carried across the slices of a very long conversation.
    """
    for name in _PREFIX_KEYS[1:]:
        numbered = numbered.with_running_total(name, _hash_term(name))
    return materialize(numbered.rows.select("chat", "digest", *_PREFIX_KEYS))


def _hash_term(name: str) -> Column:
    return F.xxhash64(F.lit(name), "n_turns", "digest").cast("decimal(20, 0)")


def _find_maximal_chats(prefixes: DataFrame) -> DataFrame:
    """Return ``chat`` and ``n_copies`` for each distinct chat that is not a prefix of another."""
    full_hashes = prefixes.groupBy("chat").agg(
        F.max(F.struct(*_PREFIX_KEYS)).alias("last")
    )
    deduped = (
        full_hashes.select("chat", "last.*")
        .groupBy(*_PREFIX_KEYS)
        .agg(
            F.array(F.min(F.col("chat")[0])).alias("chat"),
            F.count("*").alias("n_copies"),
        )
    )
    prev_keys = [
        F.col("n_turns") - 1,
        *[F.col(name) - _hash_term(name) for name in _PREFIX_KEYS[1:]],
    ]
    proper_prefixes = prefixes.select(*prev_keys).toDF(*_PREFIX_KEYS).distinct()
    return deduped.join(proper_prefixes, _PREFIX_KEYS, "left_anti").select(
        "chat", "n_copies"
    )


def _render(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    def render_turn(turn: Column) -> Column:
        head = [
            F.lit(template.opening),
            template.defused(turn["role"]),
            F.lit(template.after_role),
        ]
        body = F.concat(template.defused(turn["text"]), F.lit(template.closing))
        span_len = F.when(turn["role"] == template.trained_role, F.length(body)).alias(
            "trained"
        )
        return F.struct(
            F.concat(*head, body, F.lit(template.after_turn)).alias("text"), span_len
        )

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        length = acc["length"] + F.length(turn["text"])
        end = length - len(template.after_turn)
        span = F.struct((end - turn["trained"]).alias("start"), end.alias("end"))
        appended = F.when(
            turn["trained"].isNotNull(), F.array_append(acc["spans"], span)
        )
        return F.struct(
            length.alias("length"), appended.otherwise(acc["spans"]).alias("spans")
        )

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    initial_acc = F.struct(F.lit(0).alias("length"), empty_spans.alias("spans"))
    return parts.withColumn("written", F.transform("turns", render_turn)).select(
        F.col("chat")[0].alias("conv_id"),
        "part",
        F.size("written").alias("n_turns"),
        "n_copies",
        F.array_join("written.text", "").alias("text"),
        F.aggregate("written", initial_acc, accumulate_spans)["spans"].alias(
            "trained_spans"
        ),
    )
