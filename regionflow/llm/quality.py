"""Threshold-based quality rules, compiled into a single projection of built-in functions.

Each document is evaluated independently, so there is no shuffle, state or Python UDF.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionflow.llm.columns import WORD, let, text_or_empty, words_of

# The most common function words in English, German, French and Spanish.
STOP_WORDS = tuple("""
    the of and to a in is that it for was on with as be by at this are from or have not
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les un du une est pour qui dans en que par pas au sur avec
    el y los del se las por con no una su para es al
    """.split())

_SYMBOLS = "[#*$%&|<>]"
_REPEAT_WINDOW = 3


@dataclass(frozen=True)
class Rule:
    """A document passes if the count ``measure``, divided by ``per`` if given, is within bounds.

    The bounds are inclusive. A ratio with a zero denominator passes.
    """

    name: str
    measure: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None

    def is_broken(self, counts: Column) -> Column:
        """Return whether a document with the given ``counts`` struct fails the rule."""
        value = counts[self.measure]
        if self.per:
            value = F.try_divide(value, counts[self.per])
        out_of_bounds = (value < F.lit(self.at_least)) | (value > F.lit(self.at_most))
        return F.coalesce(out_of_bounds, F.lit(False))


BASE_RULES = (
    Rule("too_short", "n_words", at_least=50),
    Rule("repetitive", "n_repeat_words", per="n_words", at_most=0.5),
)
RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", per="n_words", at_least=3, at_most=12),
    Rule("symbols", "n_symbols", per="n_words", at_most=0.1),
    Rule("few_stop_words", "n_stop_words", per="n_words", at_least=0.04),
    Rule("capitals", "n_capitals", per="word_chars", at_most=0.4),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    Rule("short_lines", "n_words", per="n_lines", at_least=3),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    Rule("cut_off_lines", "n_ellipsis_lines", per="n_lines", at_most=0.3),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Evaluate each document against the quality rules.

    Returns ``doc_id``, the :func:`text_counts` fields, ``failed_rules`` and ``kept``.

    Null text is treated as empty, so all its counts are 0. Null ids and duplicate rows are
    evaluated normally, bounds are inclusive, and other columns are ignored. A text of n words
    takes O(n log n) time. Empty input gives an empty result.
    """

    def apply_rules(counts: Column) -> Column:
        rule_names = F.array(
            *[F.when(rule.is_broken(counts), rule.name) for rule in rules]
        )
        failed = F.array_compact(rule_names.cast("array<string>"))
        return counts.withField("failed_rules", failed).withField(
            "kept", F.size(failed) == 0
        )

    counts = text_counts(text_or_empty(), stop_words)
    return docs.select("doc_id", F.inline(F.transform(F.array(counts), apply_rules)))


def text_counts(text: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Build the struct of counts that rules can reference.

    Only lines containing a word are counted. ``n_dup_lines`` counts duplicates of an earlier line,
    and ``n_repeat_words`` counts words covered by a trigram that occurs more than once in the text.
    """

    def counts_struct(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": _count_ascii_characters(text, _SYMBOLS),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(stop_word_forms))
            ),
            "n_capitals": _count_ascii_characters(text, "[A-Z]"),
            "n_lines": F.size(lines),
            "n_bullet_lines": F.size(F.filter(lines, _is_bullet)),
            "n_ellipsis_lines": F.size(F.filter(lines, _ends_with_ellipsis)),
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    stop_word_forms = sorted(
        {form for w in stop_words for form in (w, w.title(), w.upper())}
    )
    text_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        words_of(text),
        lambda words: let(text_lines, lambda lines: counts_struct(words, lines)),
    )


def _count_ascii_characters(text: Column, character_class: str) -> Column:
    return F.octet_length(text) - F.octet_length(
        F.regexp_replace(text, character_class, "")
    )


def _is_bullet(line: Column) -> Column:
    return F.substring(F.ltrim(line), 1, 2).isin("- ", "* ", "• ")


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = F.rtrim(line, F.lit(" \r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_words(words: Column) -> Column:
    """Count word positions covered by repeated n-grams, sorting to make duplicates adjacent."""
    ngram_count = F.size(words) - (_REPEAT_WINDOW - 1)
    offsets = range(_REPEAT_WINDOW)

    def ngram_at(start: Column) -> Column:
        phrase = F.concat_ws(" ", *[words[start + offset] for offset in offsets])
        return F.struct(phrase.alias("phrase"), start.alias("start"))

    def count_covered_words(ngrams: Column) -> Column:
        def word_positions(i: Column) -> Column:
            starts = (ngrams[i - 1]["start"], ngrams[i]["start"])
            return F.array(*[start + offset for start in starts for offset in offsets])

        indices = F.sequence(F.lit(1), ngram_count - 1)
        duplicates = F.filter(
            indices, lambda i: ngrams[i]["phrase"] == ngrams[i - 1]["phrase"]
        )
        return F.size(
            F.array_distinct(F.flatten(F.transform(duplicates, word_positions)))
        )

    sorted_ngrams = F.sort_array(
        F.transform(F.sequence(F.lit(0), ngram_count - 1), ngram_at)
    )
    return F.when(ngram_count > 1, let(sorted_ngrams, count_covered_words)).otherwise(0)
