"""Big files cut at any delimiter, read in parallel splits.

Spark's text source cuts files at a separator of our choice, in splits, and
each record then is one row.  That is exact for delimiters that can't overlap
themselves.  Others, such as ``$$`` or an empty line, are ambiguous where they
repeat: ``$$$`` holds one ``$$`` and a ``$``, and which is which depends on what
stands before, perhaps in an earlier split.  Files with such a delimiter are cut
at its last character first.  A piece at least as long as the delimiter can't
lie inside one, so every run from one long piece to the next is cut on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqtables.operators.records import literal
from seqtables.operators.split_records import cut_lines
from seqtables.session import materialize
from seqtables.sources.corpus import decoded_file_path
from seqtables.sources.lines import check_inputs


def overlaps_itself(delimiter: str) -> bool:
    """Whether the delimiter can begin inside another occurrence of itself."""
    return any(delimiter.startswith(delimiter[k:]) for k in range(1, len(delimiter)))


def read_delimited(spark: SparkSession, paths: list[str], delimiter: str) -> DataFrame:
    """``file_path, record_id, fragment``: the texts between delimiters, from left to right, numbered from 0.

    Every delimiter is taken literally, within a line or across lines.  Empty
    fragments count but are left out.  The result is the same for any split
    size.  A record has to fit into a row, a file does not.
    """
    if not delimiter:
        raise ValueError("a delimiter has at least one character")
    doubtful = overlaps_itself(delimiter)
    read = spark.read.text(check_inputs(spark, paths), lineSep=delimiter[-1] if doubtful else delimiter)
    pieces = read.select(
        decoded_file_path().alias("file_path"), F.col("_metadata.file_block_start").alias("blk"),
        F.monotonically_increasing_id().alias("pos"), F.col("value").alias("line"), F.col("_metadata.file_size").alias("file_size"))
    fragments = _cut_runs(pieces, delimiter) if doubtful else _numbered(pieces)
    return fragments.where("fragment != ''")


def _numbered(pieces: DataFrame) -> DataFrame:
    """Number pieces that are whole fragments: a block's rows have consecutive places."""
    earlier = Window.partitionBy("file_path").orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = materialize(pieces.groupBy("file_path", "blk").agg(F.min("pos").alias("first"), F.count(F.lit(1)).alias("n")).select(
        "file_path", "blk", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift")))
    return pieces.join(blocks, ["file_path", "blk"]).select(
        "file_path", (F.col("pos") + F.col("shift")).alias("record_id"), F.col("line").alias("fragment"))


def _cut_runs(pieces: DataFrame, delimiter: str) -> DataFrame:
    """Cut pieces that end at the delimiter's last character."""
    end = delimiter[-1]
    # The scan drops a separator at the end of a file; its size tells whether there was one.
    # One row for each of the paths that the caller listed, so it can be broadcast.
    sizes = pieces.groupBy("file_path").agg(
        (F.sum(F.octet_length("line") + len(end.encode())) == F.max("file_size")).alias("is_ended"))
    runs = cut_lines(pieces, F.length("line") >= len(delimiter), end).join(F.broadcast(sizes), "file_path")
    text = F.when(~F.col("is_last") | F.col("is_ended"), F.concat("text", F.lit(end))).otherwise(F.col("text"))
    runs = materialize(runs.select("file_path", "owner", F.col("record_id").alias("run"), F.split(text, literal(delimiter), -1).alias("parts")))

    found = F.size("parts") - 1
    earlier = Window.partitionBy("file_path").orderBy("owner").rowsBetween(Window.unboundedPreceding, -1)
    before = runs.groupBy("file_path", "owner").agg(F.sum(found).alias("n")).select(
        "file_path", "owner", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    in_block = Window.partitionBy("file_path", "owner").orderBy("run")
    first = runs.withColumn("own", F.sum(found).over(in_block) - found).join(before, ["file_path", "owner"])
    parts = first.select("file_path", "run", (F.col("before") + F.col("own")).alias("first"), F.posexplode("parts").alias("k", "part"))
    joined = F.array_sort(F.collect_list(F.struct("run", "part")))
    return parts.groupBy("file_path", (F.col("first") + F.col("k")).alias("record_id")).agg(
        F.array_join(F.transform(joined, lambda p: p["part"]), "").alias("fragment"))
