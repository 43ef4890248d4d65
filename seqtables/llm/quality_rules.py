"""Threshold rules over text statistics, compiled into one projection.

Every statistic is a column expression over the text, every rule a row of a
table (statistic, smallest and largest allowed value), and the verdict their
conjunction.  A pass over the documents is a plain scan: no shuffle and no
user functions.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqtables.llm.columns import bound
from seqtables.plans.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
# Frequent function words of English, French, German and Spanish, in lower case.
STOP_WORDS = (
    "the of and to in is that it for with as was on by this "
    "le la les de des et un une que est dans pour qui en du "
    "der die das und ist nicht mit von zu den ein eine auf dem im "
    "el los las del y se por con una su para al lo como"
).split()


class Rule(NamedTuple):
    statistic: str
    least: float
    most: float


# A text is kept if every statistic lies within its bounds.  None asks for stop words: clean texts in other
# languages have none.  A corpus in the listed languages alone can add a rule on ``stop_word_ratio``.
RULES = (
    Rule("n_words", 50, float("inf")),
    Rule("repeat_word_ratio", 0, 0.5),
    Rule("mean_word_chars", 2, 15),
    Rule("symbol_ratio", 0, 0.25),
    Rule("dup_line_ratio", 0, 0.5),
)
# The rules on length and repetition, which alone make a text fail outright.
BASE_RULES = RULES[:2]


def repeated_words(words: Column) -> Column:
    """Words that stand in a three-word window found twice or more in ``words``."""
    last = F.size(words) - 3
    windows = F.when(last >= 0, F.transform(
        F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(3)])
    ))

    def starts(ordered: Column) -> Column:
        same = lambda x, k: F.coalesce(F.get(ordered, k)["hash"] == x["hash"], F.lit(False))
        return F.transform(F.filter(ordered, lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["at"])

    def covered(hashes: Column) -> Column:
        located = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.aggregate(
            F.sort_array(bound(located, starts)),
            F.struct(F.lit(-3).alias("at"), F.lit(0).alias("n")),
            lambda seen, at: F.struct(at.alias("at"), (seen["n"] + F.least(F.lit(3), at - seen["at"])).alias("n")),
            lambda seen: seen["n"],
        )

    # Most texts repeat no window, which their distinct hashes show without sorting.
    return F.coalesce(
        bound(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h))), F.lit(0)
    )


def text_statistics(text: Column) -> Column:
    """Counts over one text, as a struct; a null text counts as empty.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_stop_words``, ``n_lines``
    (lines with a word), ``n_dup_lines`` (those equal to an earlier one) and
    ``n_repeat_words``.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))

    def counts(own: Column, words: Column) -> Column:
        return F.struct(
            F.size(words).alias("n_words"),
            F.length(F.array_join(words, "")).alias("word_chars"),
            F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).alias("n_symbols"),
            F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))).alias("n_stop_words"),
            F.size(own).alias("n_lines"),
            (F.size(own) - F.size(F.array_distinct(own))).alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"),
        )

    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    return bound(lines, lambda own: bound(words, lambda found: counts(own, found)))


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` plus the counts of ``text_statistics`` in a struct column ``text_stats``."""
    return docs.withColumn("text_stats", text_statistics(F.col(text_col)))


def _ratios(stats: Column) -> dict[str, Column]:
    per = lambda part, whole: F.coalesce(F.try_divide(stats[part], whole), F.lit(0.0))
    n = stats["n_words"]
    return {
        "n_words": n,
        "repeat_word_ratio": per("n_repeat_words", n),
        "mean_word_chars": per("word_chars", n),
        "symbol_ratio": per("n_symbols", n),
        "stop_word_ratio": per("n_stop_words", n),
        "dup_line_ratio": per("n_dup_lines", stats["n_lines"]),
    }


def passes(stats: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Whether the statistics lie within the bounds of every rule."""
    values = _ratios(stats)
    return reduce(Column.__and__, [values[r.statistic].between(r.least, r.most) for r in rules], F.lit(True))


def keep_passing(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes every rule, unchanged.

    Null and empty texts have no words and fail a rule on ``n_words``;
    repeated rows share their fate.
    """
    return docs.where(passes(text_statistics(F.col(text_col)), rules))


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its counts, whether it fails a base rule, and whether all rules keep it."""
    docs = with_statistics(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    stats = F.col("text_stats")
    shown = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return docs.select(
        "doc_id",
        *[stats[name].cast("long").alias(name) for name in shown],
        (~passes(stats, BASE_RULES)).alias("base_failed"),
        passes(stats).alias("kept"),
    )
