"""How filters interact: what each removes in every order in which they could run.

A document's fate under all orders follows from the set of filters that it
fails, its mask.  One pass counts documents by part, mask and label.  Each mask
maps to a big integer with one field for every step of every order, set where
the step removes such a document.  Multiplied by the counts and summed, the
integers hold all steps' totals of a part at once; fields are wide enough for
any count, so none overflows into the next.

Copies need no join to find: a text's rows all fail the copy filter but its
first, so these first rows are counted once more and taken off.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqtables.llm.columns import bound
from seqtables.llm.quality_rules import WORD
from seqtables.plans.tables import read_table
from seqtables.session import materialize

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
ORDERS = ["".join(order) for order in permutations(FILTERS)]
STEPS = [(order, step) for order in ORDERS for step in range(len(FILTERS))]
FIELD_BYTES = 8


def _packed(flags: list[bool]) -> int:
    """A field for each flag, the first one lowest."""
    return int.from_bytes(b"".join(int(flag).to_bytes(FIELD_BYTES, "little") for flag in flags), "little")


def _fields(packed: int) -> np.ndarray:
    return np.frombuffer(packed.to_bytes(FIELD_BYTES * len(STEPS), "little"), np.int64)


def _fails(mask: int, filters: str) -> bool:
    return any(mask >> FILTERS.index(f) & 1 for f in filters)


# For each mask, all steps that remove its documents, that they fail whether there or not, and that alone would.
REMOVED = [_packed([_fails(m, o[s]) and not _fails(m, o[:s]) for o, s in STEPS]) for m in range(1 << len(FILTERS))]
FAILED = [_packed([_fails(m, o[s]) for o, s in STEPS]) for m in range(1 << len(FILTERS))]
ALONE = [_packed([m == 1 << FILTERS.index(o[s]) for o, s in STEPS]) for m in range(1 << len(FILTERS))]

SCHEMA = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
          "good_lost long, toxic_lost long, shapley long")


def text_mask(text: Column) -> Column:
    """The filters that a text fails by itself, as bits: short, repetitive, in capitals, with symbols."""
    text = F.coalesce(text, F.lit(""))

    def mask(words: Column) -> Column:
        fails = (
            F.size(words) < 100,
            100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
            100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.length(text),
            text.rlike("[#$%&*|]"),
        )
        return sum((F.when(fail, 1 << i).otherwise(0) for i, fail in enumerate(fails)), F.lit(0))

    return bound(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), mask)


def _audit_part(part: pd.DataFrame) -> pd.DataFrame:
    """All steps of all orders for the counts of one part."""
    rows = [(int(m), int(n), good, toxic) for m, n, good, toxic in zip(part["mask"], part["n"], part["good"], part["toxic"])]
    total = lambda steps, chosen=lambda good, toxic: True: _fields(sum(
        n * steps[m] for m, n, good, toxic in rows if chosen(good, toxic)))
    removed = total(REMOVED)
    # Steps of an order are neighbours.
    so_far = removed.reshape(-1, len(FILTERS)).cumsum(1).ravel()
    filters = np.array([order[step] for order, step in STEPS])
    over_orders = {f: int(removed[filters == f].sum()) for f in FILTERS}
    return pd.DataFrame({
        "part": part["part"].iat[0], "filter_order": [order for order, _ in STEPS], "step": [step + 1 for _, step in STEPS],
        "kept": sum(n for _, n, _, _ in rows) - so_far, "removed": removed, "redundant": total(FAILED) - removed,
        "unique_fails": total(ALONE), "good_lost": total(REMOVED, lambda good, toxic: good),
        "toxic_lost": total(REMOVED, lambda good, toxic: toxic), "shapley": [over_orders[f] for f in filters],
    })


def audit_filters(docs: DataFrame, labels: DataFrame, part: Column) -> DataFrame:
    """Per ``part``, order of the filters and step: what the step keeps, removes and costs.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` has ``doc_id, quality,
    toxic``; a document is good or toxic if any of its labels says so.  Null
    parts and texts count as empty.  A text is a copy if a row of smaller
    ``doc_id`` has the same one; null ids come last, and rows that repeat an
    id are no copies of each other.  An empty table gives an empty result.
    """
    known = labels.groupBy("doc_id").agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    read = materialize(docs.select(
        "doc_id", F.coalesce(part, F.lit("")).alias("part"), text_mask(F.col("text")).alias("mask"),
        F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest")))
    cell = ("part", "mask", "good", "toxic")
    rows = materialize(read.join(known, "doc_id", "left").select(
        "doc_id", "digest", "part", "mask", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")]))

    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id")
    named = rows.groupBy("digest", "doc_id", *cell).agg(F.count(F.lit(1)).alias("n")).groupBy("digest", "doc_id").agg(
        F.collect_list(F.struct(*cell, "n")).alias("cells"))
    firsts = named.groupBy("digest").agg(F.min_by("cells", order).alias("cells")).select(F.inline("cells"))
    counts = rows.groupBy(*cell).agg(F.count(F.lit(1)).alias("n"))
    copies = F.col("mask").bitwiseOR(F.lit(COPY))
    signed = firsts.unionByName(counts.withColumn("mask", copies)).unionByName(
        firsts.withColumns({"mask": copies, "n": -F.col("n")}))
    return signed.groupBy(*cell).agg(F.sum("n").alias("n")).groupBy("part").applyInPandas(_audit_part, SCHEMA)


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order of five text filters over all documents, step by step for each language."""
    return audit_filters(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"), F.col("lang"))
