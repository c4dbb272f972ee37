"""Rule-based quality filter: a table of thresholds compiled into one projection.

Every rule bounds a number computed from the whole text. All of them are DataFrame
expressions, so the filter is a single pass over the texts without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statline.llm.expressions import SPACES, let, word_array
from statline.llm.tables import read_corpus

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: The most frequent words of English, French, German and Spanish.
STOP_WORDS = ["the", "of", "and", "to", "in", "is", "that", "for", "it", "with",
              "de", "la", "le", "et", "les", "des", "en", "un", "une", "que", "est",
              "der", "die", "und", "das", "von", "zu", "den", "mit", "ein", "nicht",
              "el", "y", "los", "las", "se", "del", "por", "una", "para", "con"]


@dataclass(frozen=True)
class Rule:
    """``value`` must lie between ``least`` and ``most``; None leaves that side open."""

    name: str
    value: str
    least: float | None = None
    most: float | None = None


#: Bounds that ordinary prose of the four languages keeps by a wide margin.
RULES = (
    Rule("word_length", "word_chars / n_words", 2, 12),
    Rule("symbols_per_word", "n_symbols / n_words", most=0.25),
    Rule("stop_words_per_word", "n_stop_words / n_words", least=0.02),
    Rule("repeated_line_ratio", "n_dup_lines / n_lines", most=0.5),
)


def _repeated_words(words: Column) -> Column:
    """How many words lie in three-word windows that occur at least twice.

    Windows are sorted by 32 bits of a hash with the place in the low bits of the same
    number. Those that meet an equal hash are few, and only they are compared as words.
    """
    def coded(w: Column) -> Column:
        code = lambda _, i: F.shiftleft(F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)), 32).bitwiseOR(i.cast("long"))
        return F.sort_array(F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))), code))

    def twins(items: Column, same) -> Column:
        return F.filter(items, lambda x, i: F.coalesce(same(x, F.get(items, i + 1)), F.lit(False))
                        | F.coalesce(same(x, F.get(items, i - 1)), F.lit(False)))

    def count(w: Column, codes: Column) -> Column:
        near = twins(codes, lambda x, y: F.shiftrightunsigned(x, 32) == F.shiftrightunsigned(y, 32))
        windows = F.sort_array(F.transform(near, lambda c: let(
            c.bitwiseAND(0xFFFFFFFF).cast("int"),
            lambda i: F.struct(F.slice(w, i + 1, 3).alias("words"), i.alias("at")))))
        places = let(windows, lambda x: F.transform(twins(x, lambda a, b: a["words"] == b["words"]), lambda v: v["at"]))
        return F.size(F.array_distinct(F.flatten(F.transform(places, lambda i: F.array(i, i + 1, i + 2)))))

    return let(words, lambda w: let(coded(w), lambda c: count(w, c)))


def text_statistics(text: Column) -> Column:
    """Counts of a whole text as a struct; all are 0 for a null or empty text."""
    has_word = f"[^{SPACES}]"

    def counts(t: Column, w: Column, lines: Column) -> Column:
        return F.struct(
            F.size(w).cast("bigint").alias("n_words"),
            F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
            F.regexp_count(t, F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint").alias("n_dup_lines"),
            _repeated_words(w).cast("bigint").alias("n_repeat_words"),
            F.size(lines).cast("bigint").alias("n_lines"),
            F.size(F.filter(w, lambda x: F.lower(x).isin(STOP_WORDS))).cast("bigint").alias("n_stop_words"))

    return let(F.coalesce(text, F.lit("")), lambda t: let(word_array(t), lambda w: let(
        F.filter(F.split(t, "\n"), lambda line: line.rlike(has_word)), lambda lines: counts(t, w, lines))))


def apply_quality_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Judge the whole text of every document.

    Returns ``doc_id``, the counts of :func:`text_statistics`, ``base_failed`` (fewer than
    ``MIN_WORDS`` words, or over ``MAX_REPEATED_PERCENT`` % of them in repeated three-word
    windows), ``broken_rules`` (names from the table) and ``kept``: true if nothing failed.
    A null or empty text has no words and fails. Other columns are ignored; repeated rows
    are judged again.
    """
    def broken(rule: Rule) -> Column:
        value = F.expr(rule.value)
        outside = [value < rule.least] if rule.least is not None else []
        outside += [value > rule.most] if rule.most is not None else []
        return F.when(F.col("base_failed") | ~F.greatest(*outside, F.lit(False)), F.lit(None)).otherwise(F.lit(rule.name))

    counted = docs.select("doc_id", text_statistics(F.col("text")).alias("counts"))
    judged = counted.select("doc_id", "counts.*").withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    return (judged.withColumn("broken_rules", F.array_compact(F.array(*map(broken, rules))))
            .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0)))


def quality_rule_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict for all documents."""
    return apply_quality_rules(read_corpus(spark, tables_dir, "documents"))
