"""Quality rules: a threshold table compiled into one Spark projection.

``RULES`` names a statistic, the range it must lie in and why.  ``apply_rules``
derives the statistics of every text with Spark expressions and adds one boolean
per document; no Python runs on executors and nothing is shuffled.

NULL and empty texts, and texts of white space alone, have no words: all counts
are 0, ``base_failed`` is true and ``kept`` false.  Every input row gives one row,
so repeated rows stay repeated; columns other than the id and the text are ignored.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: What separates words: space, and the control characters from tab to carriage return.
BLANKS = " \t\n\x0b\f\r"

#: The most frequent function words of English, French, German and Spanish.
STOP_WORDS = "the of and to in is that with le la les de des et du der die und das zu el los las que y en".split()

COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stop_words", "n_shouted")

_STOP_PATTERN = r"[\x20\x09-\x0D](?:" + "|".join(STOP_WORDS) + r")(?=[\x20\x09-\x0D])"


class Rule(NamedTuple):
    statistic: str
    least: float | None
    most: float | None
    reason: str


RULES = (
    Rule("symbols_per_word", None, 0.10, "markup, tables or random symbols between words"),
    Rule("shouted_per_word", None, 0.20, "words in capitals"),
    Rule("duplicate_line_share", None, 0.40, "the same lines again and again"),
    Rule("repeated_word_share", None, 0.50, "the same three-word windows again and again"),
    Rule("stop_word_share", 0.02, None, "lists of terms rather than sentences"),
    Rule("mean_word_length", 2.0, 12.0, "letter salad or words run together"),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def text_counts(text: Column) -> Column:
    """A struct of ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines``, ``n_dup_lines``,
    ``n_repeat_words``, ``n_stop_words`` and ``n_shouted`` (all long).

    ``n_repeat_words`` counts the words inside three-word windows that the text
    holds twice or more, the first one included.
    """

    def split(whole: Column) -> Column:
        trimmed = F.btrim(whole, F.lit(BLANKS))
        words = F.when(trimmed != "", F.split(trimmed, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>"))
        lines = F.filter(F.split(whole, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
        return F.struct(whole.alias("text"), words.alias("words"), lines.alias("lines"))

    def count(parts: Column) -> Column:
        whole, words, lines = parts["text"], parts["words"], parts["lines"]
        windows = F.transform(
            F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))), lambda x, i: F.xxhash64(x, F.get(words, i + 1), F.get(words, i + 2))
        )
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(whole, F.lit(r"[#*$%&|<>]")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _let(windows, _covered_words),
            "n_stop_words": F.regexp_count(F.concat(F.lit(" "), whole, F.lit(" ")), F.lit(_STOP_PATTERN)),
            "n_shouted": F.regexp_count(whole, F.lit(r"\p{Lu}{2,}")),
        }
        return F.struct(*[c.cast("long").alias(name) for name, c in counts.items()])

    return _let(_let(F.coalesce(text, F.lit("")), split), count)


def _covered_words(windows: Column) -> Column:
    """Words covered by the three-word windows that occur more than once."""

    def repeated(placed: Column) -> Column:
        same = lambda x, other: (x["w"] == other["w"]).eqNullSafe(True)
        often = F.filter(placed, lambda x, k: same(x, F.get(placed, k + 1)) | same(x, F.get(placed, k - 1)))
        return F.sort_array(F.transform(often, lambda x: x["i"]))

    def covered(starts: Column) -> Column:
        gaps = F.transform(starts, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(starts, k + 1) - x, F.lit(3))))
        return F.aggregate(gaps, F.lit(0), lambda total, x: total + x)

    placed = F.sort_array(F.transform(windows, lambda x, i: F.struct(x.alias("w"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(_let(_let(placed, repeated), covered))


def statistics(counts: Column) -> dict[str, Column]:
    """The ratios that rules refer to, from the struct of ``text_counts``."""
    per = lambda part, whole: F.when(counts[whole] > 0, counts[part] / counts[whole]).otherwise(0.0)
    return {
        "n_words": counts["n_words"].cast("double"),
        "symbols_per_word": per("n_symbols", "n_words"),
        "shouted_per_word": per("n_shouted", "n_words"),
        "duplicate_line_share": per("n_dup_lines", "n_lines"),
        "repeated_word_share": per("n_repeat_words", "n_words"),
        "stop_word_share": per("n_stop_words", "n_words"),
        "mean_word_length": per("word_chars", "n_words"),
    }


def passes(counts: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """One boolean: every rule's statistic lies in its range."""
    known, verdict = statistics(counts), F.lit(True)
    for rule in rules:
        if rule.least is not None:
            verdict &= known[rule.statistic] >= rule.least
        if rule.most is not None:
            verdict &= known[rule.statistic] <= rule.most
    return verdict


def apply_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, least_words: int = 50, text: str = "text") -> DataFrame:
    """Add the text counts, ``base_failed`` and ``kept`` to every row of ``docs``.

    A text fails the base rule with fewer than ``least_words`` words or when more
    than half of its words lie in repeated three-word windows.  Counts and verdict are
    one expression, so a filter on ``kept`` works them out once for each text.
    """

    def judge(counts: Column) -> Column:
        failed = (counts["n_words"] < least_words) | (100 * counts["n_repeat_words"] > 50 * counts["n_words"])
        return F.struct(counts.alias("counts"), failed.alias("base_failed"), (~failed & passes(counts, rules)).alias("kept"))

    judged = docs.withColumn("_judged", _let(text_counts(F.col(text)), judge))
    counts = {name: F.col(f"_judged.counts.{name}") for name in COUNTS}
    return judged.withColumns({**counts, "base_failed": F.col("_judged.base_failed"), "kept": F.col("_judged.kept")}).drop("_judged")


def score_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return apply_rules(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_lines", "n_stop_words", "n_shouted",
    )
