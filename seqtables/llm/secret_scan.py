"""Credentials in texts: by pattern, and by the entropy of strings without one.

Candidate strings hold letters and digits without a break.  A window slides
over each; as one character leaves and another enters, only their two counts
change the window's Shannon entropy.  A string is reported if some window
reaches the threshold of its character class, unless the allow-list names it.
Everything is a column expression: one scan, no shuffle, no user functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqtables.llm.columns import blank_spans, bound, count_kind, joined_spans, matches, replace_spans, spans
from seqtables.plans.tables import read_table

ASSIGNMENT = (
    r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
)
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEX_KEY = r"[0-9a-f]{32,}"

WINDOW = 20
# Windows of a string that are counted in one go.
STRETCH = 200
_CHARACTER = "[A-Za-z0-9+/_=-]"
# Whole runs of such characters, at least a window long, with a digit and a letter.
CANDIDATE = rf"(?<!{_CHARACTER})(?={_CHARACTER}{{{WINDOW}}})(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z]){_CHARACTER}++"
# Bits per character that a window must reach, by the class of the whole string; the first class that fits counts.
CLASSES = (
    ("^[0-9a-fA-F]+$", 3.0),
    ("^[a-z0-9]+$|^[A-Z0-9]+$", 3.6),
    ("[0-9]", 3.8),
)
# Strings that look random but give nothing away: identifiers, samples, alphabets and words joined by dashes.
ALLOWED = (
    "^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    "(?i)example|sample|placeholder|changeme|dummy",
    "(?i)abcdefgh|0123456789|1234567890",
    # Possessive, as a repeated group that may give back needs stack space for every repetition.
    "^[A-Za-z]*+(?:[-_/=+](?:[0-9]++|[A-Za-z]*+))++$",
)


def stretches(value: Column, window: int = WINDOW) -> Column:
    """Short pieces of a long string, of which every window of it lies in one."""
    piece = f"(?=(.{{{window},{STRETCH + window - 1}}})).{{1,{STRETCH}}}"
    return F.regexp_extract_all(value, F.lit(piece), F.lit(1))


def peak_entropy(value: Column, window: int = WINDOW) -> Column:
    """The largest Shannon entropy, in bits per character, of any ``window`` characters in a row of a short string."""
    # n * log2(n) for each count n; a window's entropy is log2(window) less their sum over window.
    terms = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(window + 1)])
    count = lambda part, char: F.length(part) - F.length(F.replace(part, char, F.lit("")))
    char = lambda at: F.substring(value, at, F.lit(1))

    first = F.substring(value, F.lit(1), F.lit(window))
    total = F.aggregate(
        F.array_distinct(F.regexp_extract_all(first, F.lit("."), F.lit(0))), F.lit(0.0),
        lambda seen, c: seen + F.get(terms, count(first, c)),
    )

    def slide(seen: Column, at: Column) -> Column:
        """Move from the window that starts at ``at`` to the next."""
        kept = F.substring(value, at + 1, F.lit(window - 1))
        out, into = count(kept, char(at)), count(kept, char(at + window))
        now = (seen["now"] + F.get(terms, out) - F.get(terms, out + 1) + F.get(terms, into + 1) - F.get(terms, into))
        return F.struct(now.alias("now"), F.least(seen["least"], now).alias("least"))

    moves = F.length(value) - window
    steps = F.when(moves > 0, F.sequence(F.lit(1), moves)).otherwise(F.array().cast("array<int>"))
    least = F.aggregate(steps, bound(total, lambda t: F.struct(t.alias("now"), t.alias("least"))), slide,
                        lambda seen: seen["least"])
    return math.log2(window) - least / window


def looks_random(value: Column) -> Column:
    """Whether a candidate string reaches its class's entropy and is not on the allow-list."""
    least = F.coalesce(*[F.when(value.rlike(chars), F.lit(bits)) for chars, bits in CLASSES], F.lit(math.inf))
    allowed = value.rlike("|".join(f"(?:{p})" for p in ALLOWED))
    return ~allowed & bound(least, lambda bits: F.exists(stretches(value), lambda s: peak_entropy(s) >= bits))


def pattern_spans(text: Column) -> Column:
    """Spans of assigned secrets (``assign``), access keys (``access``) and long hex strings (``hex``)."""
    long_enough = lambda m: F.length(F.regexp_extract(m, ASSIGNMENT, 1)) >= 8
    anything = lambda m: F.lit(True)
    return F.concat(
        spans(matches(text, ASSIGNMENT), "assign", 0, long_enough),
        spans(matches(text, ACCESS_KEY), "access", 1, anything),
        spans(matches(text, HEX_KEY), "hex", 2, anything),
    )


def secret_spans(text: Column) -> Column:
    """A struct of the spans found by ``pattern`` and by ``entropy``; a null text has none.

    Entropy judges what the patterns leave of each string.
    """
    text = F.coalesce(text, F.lit(""))
    random = lambda left: spans(matches(left, CANDIDATE), "entropy", 3, looks_random)
    return bound(pattern_spans(text), lambda known: F.struct(
        known.alias("pattern"), bound(blank_spans(text, known), random).alias("entropy")))


def mask_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with each secret in the text replaced by ``[secret]``.

    Null and empty texts, all other columns and repeated rows stay as they are.
    """
    text = F.col(text_col)
    return docs.withColumn(text_col, bound(secret_spans(text), lambda found: replace_spans(
        text, F.concat(found["pattern"], found["entropy"]), lambda s: F.lit("[secret]"))))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: secrets by pattern, a checksum of their spans, and all spans with those found by entropy."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", secret_spans(F.col("text")).alias("secrets"))
    known = F.col("secrets.pattern")
    return docs.select(
        "doc_id",
        *[count_kind(known, kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(joined_spans(known), 256).alias("base_sha256"),
        joined_spans(F.concat(known, "secrets.entropy")).alias("spans"),
    )
