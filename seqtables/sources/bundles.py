"""Bundles: many small files packed into a few splittable text files.

FASTQ bundles pack each file as ``\\n>>>>>file_path:`` + path + ``\\n`` +
text + ``\\n``; a reader splits at the marker, drops each entry's last
character and separates the path at the first newline.  Region bundles pack
each file as ``>>>split_gbk_file:#`` + path + ``\\n`` + text, with nothing
dropped.  Listing a handful of bundle parts instead of millions of files is
what makes them cheap to scan.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqtables.operators.records import DEFAULT_BUNDLE_MARKER

REGION_BUNDLE_MARKER = ">>>split_gbk_file:#"


def _literal_regex(marker: str) -> str:
    return re.escape(marker).replace("\\\n", "\\n")


def _entry_columns(entry: Column, drop_last: bool) -> list[Column]:
    body = F.substr(entry, F.lit(1), F.length(entry) - 1) if drop_last else entry
    return [
        F.substring_index(body, "\n", 1).alias("file_path"),
        F.when(F.instr(body, "\n") > 0, F.substr(body, F.instr(body, "\n") + 1)).otherwise(F.lit("")).alias("text"),
    ]


def unpack_entries(bundles: DataFrame, text_col: str = "content", marker: str = DEFAULT_BUNDLE_MARKER,
                   drop_last: bool = True) -> DataFrame:
    """Corpus rows of bundle texts held in a column, one per packed entry.

    With ``drop_last`` each entry loses its final character (the newline a
    FASTQ bundle appends); empty entries are skipped.  Repeated entries are
    kept; callers deduplicate where the format asks for it.
    """
    entries = bundles.select(F.explode(F.split(F.col(text_col), _literal_regex(marker), -1)).alias("entry"))
    if drop_last:
        entries = entries.where(F.length("entry") > 1)
    else:
        entries = entries.where(F.col("entry") != "")
    return entries.select(*_entry_columns(F.col("entry"), drop_last))


def read_bundle_files(spark: SparkSession, paths: str | list[str], marker: str = DEFAULT_BUNDLE_MARKER,
                      drop_last: bool = True) -> DataFrame:
    """Corpus rows of bundle files on storage, split by the marker while reading.

    The marker is the text source's record separator, so a large bundle is
    read in parallel splits and no entry ever spans two rows.
    """
    entries = spark.read.text(paths, lineSep=marker).select(F.col("value").alias("entry"))
    if drop_last:
        entries = entries.where(F.length("entry") > 1)
    else:
        entries = entries.where(F.col("entry") != "")
    return entries.select(*_entry_columns(F.col("entry"), drop_last))


def bundle_lines(corpus: DataFrame, marker: str = DEFAULT_BUNDLE_MARKER) -> DataFrame:
    """One text row per file in bundle layout, failing on texts holding the marker.

    The text writer ends every row with a newline, which supplies each
    entry's closing newline.
    """
    guarded = F.when(
        F.instr(F.col("text"), marker) > 0,
        F.raise_error(F.concat(F.lit("file text holds the bundle marker: "), F.col("file_path"))),
    ).otherwise(F.col("text"))
    return corpus.select(F.concat(F.lit(marker), F.col("file_path"), F.lit("\n"), guarded).alias("value"))


def write_bundle(corpus: DataFrame, out_path: str, num_parts: int = -1,
                 marker: str = DEFAULT_BUNDLE_MARKER) -> None:
    """Write a deduplicated corpus as a bundle text folder; an existing path fails."""
    lines = bundle_lines(corpus, marker)
    if num_parts > 0:
        lines = lines.repartition(num_parts)
    lines.write.mode("errorifexists").text(out_path)
