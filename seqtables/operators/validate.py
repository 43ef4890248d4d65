"""Validity filters and counts for any kind.

All three are single-pass plans over the input: a filter fused into the
scan, or one hash aggregate whose partial step runs before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqtables.kinds import Kind, conform


def filter_valid(df: DataFrame, kind: Kind) -> DataFrame:
    """Rows that pass the kind's rule, unchanged."""
    return conform(df, kind).where(kind.rule())


def filter_invalid(df: DataFrame, kind: Kind) -> DataFrame:
    """The exact complement of :func:`filter_valid` (NULLs count as invalid)."""
    return conform(df, kind).where(~kind.rule())


def count_validity(df: DataFrame, kind: Kind) -> DataFrame:
    """One row: ``valid``, ``invalid``; ``(0, 0)`` for an empty input."""
    ok = kind.rule()
    return conform(df, kind).agg(
        F.count_if(ok).cast("long").alias("valid"),
        F.count_if(~ok).cast("long").alias("invalid"),
    )


def with_validity(df: DataFrame, kind: Kind, name: str = "valid") -> DataFrame:
    """The rows with a boolean column holding the rule's outcome."""
    return df.withColumn(name, kind.rule())
