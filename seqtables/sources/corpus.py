"""File corpora: one row per file with its path and whole text.

A corpus comes either from files on storage (:func:`read_whole_files`) or from
a table that already holds file texts in a column (:func:`corpus_from_table`).
Either way the result is ``DataFrame[file_path, text]`` and feeds the record
decoders in :mod:`seqtables.operators.records`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqtables.session import materialize


def decoded_file_path() -> Column:
    """The scanned file's URI with percent-escapes decoded (``+`` kept as is)."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def read_whole_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read each matching file whole: ``file_path, text``.

    Spark's text source packs small files into tasks, so listing cost, not
    task count, bounds many-small-file scans.  Empty files give no row.
    """
    df = spark.read.text(paths, wholetext=True)
    return df.select(decoded_file_path().alias("file_path"), F.col("value").alias("text"))


def corpus_from_table(df: DataFrame, path_col: str = "file_path", text_col: str = "content") -> DataFrame:
    """Use a table's path and text columns as a corpus."""
    return df.select(F.col(path_col).alias("file_path"), F.col(text_col).alias("text"))


def distinct_file_rows(table: DataFrame, path_col: str = "file_path") -> DataFrame:
    """The rows of a stored Parquet table, one per path, without moving their texts.

    A pass over the paths alone finds the surplus rows by their place in the
    table's files.  These places are written, so Spark knows their size: it
    broadcasts them while they are few and joins by shuffle beyond that.
    """
    placed = table.withColumn("_place", F.struct("_metadata.file_path", "_metadata.row_index"))
    places = placed.select(path_col, "_place")
    repeated = places.groupBy(path_col).agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    surplus = materialize(places.join(repeated, path_col).where("_place != _first").select("_place"))
    return placed.join(surplus, "_place", "left_anti").select(*table.columns)


def dedupe_files(df: DataFrame, path_col: str = "file_path") -> DataFrame:
    """One row per path, however often a listing matched it.

    Rows sharing a path are copies of one file, so any one is kept; equal
    texts under different paths are all kept.  The aggregation is partial
    on the map side, so a path repeated within a partition moves once.
    """
    return df.dropDuplicates([path_col])
