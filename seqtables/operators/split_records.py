"""Cut records out of big files that are split into parallel blocks.

Input is a table of lines: ``file_path``, a block key ``blk`` (blocks are
ordered within a file), an order key ``pos`` within the block, and ``line``
(without its newline).  A file's text is its lines in block order, each
followed by ``\\n``.  Two sources produce it: a line table numbered by
``line_number`` (blocks are ranges of line numbers) and the raw text scan of
:mod:`seqtables.sources.lines` (blocks are the scan's file splits).

A whole-file window would put the largest file on one task, so the plan
works block by block:

1. A narrow pass over the lines (what they start with, not the lines) finds in
   every block where records start.  Its summary, a few numbers per block, is
   written; windows over it tell how many records come before each block and
   in which block the record began that is still open at its start.
2. Lines before a block's first record start move to that block, their owner.
   So one shuffle of the lines, by owner, brings every record together, also
   those cut by block edges.  The written summary joins without a shuffle of
   the lines while it is small enough to broadcast.
3. Records are numbered by windows within an owner and put together there.

The result matches cutting the whole text, for any block size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqtables.functions import fastq
from seqtables.session import materialize

# Bytes of lines in a block, at most: a block is sorted and windowed by one task.
BLOCK_BYTES = 1 << 28
# Lines of a block, at most (about 40 MB of short-read text).
MOST_BLOCK_LINES = 1 << 18


def fitting_block_lines(lines: DataFrame, block_bytes: int = BLOCK_BYTES) -> int:
    """How many lines a block may have so that even the longest ones don't exceed ``block_bytes``; one at least."""
    longest = lines.agg(F.max(F.octet_length("line"))).first()[0] or 0
    return max(1, min(MOST_BLOCK_LINES, block_bytes // (longest + 1)))


def blocks_from_line_numbers(lines: DataFrame, block_lines: int | None = None) -> DataFrame:
    """Block a ``file_path, line_number, line`` table by ranges of line numbers, by default as many as fit."""
    block_lines = block_lines or fitting_block_lines(lines)
    return lines.select(
        "file_path",
        F.floor(F.col("line_number") / F.lit(block_lines)).cast("long").alias("blk"),
        F.col("line_number").alias("pos"),
        "line_number",
        "line",
    )


def _first_char(line: Column) -> Column:
    return F.when(line != "", F.substr(line, F.lit(1), F.lit(1)))


def _block_windows(df: DataFrame, carry: list[str]) -> DataFrame:
    """In-block window columns: ``rn``, ``n_blk``, ``next_char``, ``cand``, ``pending``."""
    by_block_desc = Window.partitionBy("file_path", "blk").orderBy(F.col("pos").desc())
    whole_block = by_block_desc.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    after = by_block_desc.rowsBetween(Window.unboundedPreceding, -1)
    x = df.select(
        *carry,
        F.row_number().over(by_block_desc).alias("rn_desc"),
        F.count(F.lit(1)).over(whole_block).alias("n_blk"),
        # nearest following non-blank line's first character, within the block
        F.last(F.col("c"), ignorenulls=True).over(after).alias("next_char"),
    ).withColumn("rn", F.col("n_blk") - F.col("rn_desc") + 1)
    nc = F.col("next_char")
    # blank lines have no first character: they never start with '@'
    starts_at = F.coalesce(F.col("c") == "@", F.lit(False))
    return x.withColumn("cand", starts_at & nc.isNotNull() & (nc != "@")).withColumn(
        "pending", starts_at & nc.isNull()
    )


def block_summary(blocked: DataFrame) -> DataFrame:
    """Per (file, block): what crosses block edges, from first characters only."""
    slim = blocked.select("file_path", "blk", "pos", _first_char(F.col("line")).alias("c"))
    x = _block_windows(slim, ["file_path", "blk", "pos", "c"])
    summary = x.groupBy("file_path", "blk").agg(
        F.max("n_blk").alias("n_lines"),
        F.max(F.when(F.col("rn") == 1, F.coalesce(F.col("c"), F.col("next_char")))).alias("first_char"),
        F.count_if(F.col("cand") & (F.col("rn") > 1)).alias("cands_gt1"),
        F.max(F.col("cand") & (F.col("rn") == 1)).alias("first_cand"),
        F.max(F.when(F.col("pending"), F.col("rn"))).alias("pending_rn"),
        F.max(F.when(F.col("cand") & (F.col("rn") > 1), F.col("rn"))).alias("last_cand_rn"),
        F.min("pos").alias("first_pos"),
        F.max(F.when(F.col("pending"), F.col("pos"))).alias("pending_pos"),
        F.max(F.when(F.col("cand") & (F.col("rn") > 1), F.col("pos"))).alias("last_cand_pos"),
        F.min(F.when(F.col("cand") & (F.col("rn") > 1), F.col("pos"))).alias("first_cand_pos"),
    )
    return _block_offsets(summary)


def number_lines(blocked: DataFrame) -> DataFrame:
    """Every line with its record number ``frag`` and index ``idx`` inside the record.

    Also returns per line ``g`` (zero-based line index in the file),
    ``is_sep`` (the line starts a record other than the first) and
    ``file_lines``.
    """
    if "line_number" not in blocked.columns:
        blocked = blocked.withColumn("line_number", F.lit(None).cast("long"))
    wide = blocked.select("file_path", "blk", "pos", "line_number", "line", _first_char(F.col("line")).alias("c"))
    x = _block_windows(wide, ["file_path", "blk", "pos", "line_number", "line", "c"])
    x = x.join(block_summary(blocked), ["file_path", "blk"])

    rn, first_block = F.col("rn"), F.col("is_first_block")
    is_sep = (F.col("cand") & ~((rn == 1) & first_block)) | (F.col("pending") & F.col("pending_sep"))
    g = F.col("lines_before") + rn - 1
    x = x.withColumn("is_sep", is_sep).withColumn("g", g)

    by_block = Window.partitionBy("file_path", "blk").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    x = x.withColumn(
        "frag", F.col("seps_before") + F.sum(F.col("is_sep").cast("long")).over(by_block)
    ).withColumn(
        "start_g", F.coalesce(F.max(F.when(F.col("is_sep"), F.col("g"))).over(by_block), F.col("open_start_g"))
    ).withColumn("idx", F.col("g") - F.col("start_g"))
    return x


def _block_offsets(summary: DataFrame) -> DataFrame:
    """Per block: first-block flag, next character after it, and line and record offsets."""
    by_file = Window.partitionBy("file_path").orderBy("blk")
    before = by_file.rowsBetween(Window.unboundedPreceding, -1)
    after_desc = Window.partitionBy("file_path").orderBy(F.col("blk").desc()).rowsBetween(Window.unboundedPreceding, -1)
    whole_file = Window.partitionBy("file_path")

    s = summary.withColumn("is_first_block", F.row_number().over(by_file) == 1).withColumn(
        "next_char_after", F.last("first_char", ignorenulls=True).over(after_desc)
    )
    nca = F.col("next_char_after")
    pending_sep = (
        F.col("pending_rn").isNotNull()
        & nca.isNotNull()
        & (nca != "@")
        & ~((F.col("pending_rn") == 1) & F.col("is_first_block"))
    )
    first_cand_sep = F.col("first_cand") & ~F.col("is_first_block")
    s = s.withColumn("pending_sep", F.coalesce(pending_sep, F.lit(False))).withColumn(
        "seps",
        F.col("cands_gt1") + first_cand_sep.cast("long") + F.col("pending_sep").cast("long"),
    ).withColumn(
        "last_sep_rn",
        F.coalesce(
            F.when(F.col("pending_sep"), F.col("pending_rn")),
            F.col("last_cand_rn"),
            F.when(first_cand_sep, F.lit(1)),
        ),
    )
    s = s.withColumn("lines_before", F.coalesce(F.sum("n_lines").over(before), F.lit(0)).cast("long"))
    s = s.withColumn("seps_before", F.coalesce(F.sum("seps").over(before), F.lit(0)).cast("long"))
    s = s.withColumn("last_sep_g", F.col("lines_before") + F.col("last_sep_rn") - 1)
    s = s.withColumn("open_start_g", F.coalesce(F.max("last_sep_g").over(before), F.lit(0)).cast("long"))
    s = s.withColumn("file_lines", F.sum("n_lines").over(whole_file).cast("long"))
    # position (order key) of each block's last record start, and of the record open at block start
    s = s.withColumn(
        "last_sep_pos",
        F.coalesce(
            F.when(F.col("pending_sep"), F.col("pending_pos")),
            F.col("last_cand_pos"),
            F.when(first_cand_sep, F.col("first_pos")),
        ),
    )
    s = s.withColumn("first_start", F.coalesce(
        F.when(first_cand_sep, F.col("first_pos")), F.col("first_cand_pos"), F.when(F.col("pending_sep"), F.col("pending_pos"))))
    s = s.withColumn("file_start", F.when(F.col("is_first_block"), F.col("first_pos")))
    s = s.withColumn("open_blk", open_block(F.col("seps")))
    s = s.withColumn("file_first_pos", F.min("first_pos").over(whole_file))
    s = s.withColumn("open_start_pos", F.coalesce(F.max("last_sep_pos").over(before), F.col("file_first_pos")))
    first_line_sep = first_cand_sep | (F.col("pending_sep") & (F.col("pending_rn") == 1))
    s = s.withColumn("next_first_sep", F.lead(first_line_sep).over(by_file))
    return s.select(
        "file_path", "blk", "is_first_block", "pending_sep", "seps_before",
        "lines_before", "open_start_g", "file_lines", "open_start_pos", "next_first_sep",
        "first_start", "file_start", "open_blk",
    )


def open_block(starts: Column) -> Column:
    """The last earlier block of the file in which a record starts, or the file's first block."""
    by_file = Window.partitionBy("file_path").orderBy("blk")
    earlier = by_file.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.last(F.when(starts > 0, F.col("blk")), ignorenulls=True).over(earlier), F.first("blk").over(by_file))


def with_owners(blocked: DataFrame, summary: DataFrame) -> DataFrame:
    """``blocked`` plus its block's columns of ``summary`` and ``owner``, the block where the line's record starts.

    ``summary`` holds per block ``first_start``, the place of its first record
    start (null without one), and ``open_blk``.  It should be a written table,
    whose size Spark knows.
    """
    own = F.col("pos") >= F.col("first_start")
    return blocked.join(summary, ["file_path", "blk"]).withColumn("owner", F.when(own, F.col("blk")).otherwise(F.col("open_blk")))


def assemble_records(blocked: DataFrame) -> DataFrame:
    """One row per non-empty FASTQ record with the lines a decoder needs."""
    summary = materialize(block_summary(blocked).select(
        "file_path", "blk", "seps_before", "file_lines", "first_start", "file_start", "open_blk"))
    owned = with_owners(blocked.select("file_path", "blk", "pos", "line"), summary)
    backwards = Window.partitionBy("file_path", "owner").orderBy(F.desc("blk"), F.desc("pos"))
    # Lines of a later block that starts with a record are not here, so an '@' line without a successor starts none.
    next_char = F.last(_first_char(F.col("line")), ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.col("line").startswith("@") & F.coalesce(next_char != "@", F.lit(False))
    by_owner = Window.partitionBy("file_path", "owner").orderBy("blk", "pos")
    so_far = by_owner.rowsBetween(Window.unboundedPreceding, 0)
    numbered = owned.withColumn("is_sep", starts & ~F.col("pos").eqNullSafe(F.col("file_start"))).withColumn(
        "rn", F.row_number().over(by_owner)
    ).withColumns({
        "frag": F.first("seps_before").over(so_far) + F.sum(F.col("is_sep").cast("long")).over(so_far),
        "idx": F.col("rn") - F.coalesce(F.max(F.when(F.col("is_sep"), F.col("rn"))).over(so_far), F.lit(1)),
    })
    needed = numbered.where((F.col("idx") <= 1) | (F.col("idx") == 3) | ((F.col("idx") > 3) & (F.col("line") != "")))
    recs = needed.groupBy("file_path", "owner", "frag").agg(
        F.max(F.when(F.col("idx") == 0, F.col("line"))).alias("header"),
        F.max(F.when(F.col("idx") == 0, F.col("is_sep"))).alias("header_is_sep"),
        F.max(F.when(F.col("idx") == 1, F.col("line"))).alias("sequence_line"),
        F.max(F.when(F.col("idx") == 3, F.col("line"))).alias("quality_line"),
        F.max((F.col("idx") >= 3) & (F.col("line") != "")).alias("tail_nonblank"),
        F.max("file_lines").alias("file_lines"),
    )
    header = F.when(F.col("header_is_sep"), F.substr("header", F.lit(2))).otherwise(F.col("header"))
    # Only the first record can be empty: a blank first line followed by a record start.
    empty = (F.col("frag") == 0) & F.col("sequence_line").isNull() & (F.col("header") == "") & (F.col("file_lines") > 1)
    return recs.where(~empty).select(
        "file_path",
        F.col("frag").alias("record_id"),
        header.alias("fragment_head"),
        "sequence_line",
        "quality_line",
        F.coalesce(F.col("tail_nonblank"), F.lit(False)).alias("four_lines"),
    )


def split_record_numbers(blocked: DataFrame) -> DataFrame:
    """``file_path, record_id, first_line_number, line_count`` for every non-empty record.

    Each record is reported by its last line, which knows the record's line
    count (its index + 1) and, through a running window and the block
    summary, the order key of the record's first line.  No shuffle follows
    the numbering.  With raw files (no line numbers) the zero-based line
    index in the file is reported instead.
    """
    numbered = number_lines(blocked)
    by_block = Window.partitionBy("file_path", "blk").orderBy("pos")
    running = by_block.rowsBetween(Window.unboundedPreceding, 0)
    start_pos = F.coalesce(F.max(F.when(F.col("is_sep"), F.col("pos"))).over(running), F.col("open_start_pos"))
    next_is_sep = F.lead("is_sep").over(by_block)
    # the record ends here when the next line starts a record, or at the block end when
    # the next block starts with a record (or there is no next block)
    ends = F.coalesce(next_is_sep, F.coalesce(F.col("next_first_sep"), F.lit(True)))
    lines = numbered.select(
        "file_path", "frag", "idx", "line", "file_lines", "line_number", "pos", "g",
        start_pos.alias("start_pos"), ends.alias("ends"),
    ).where(F.col("ends"))
    has_numbers = "line_number" in blocked.columns
    first = F.col("start_pos") if has_numbers else F.col("g") - F.col("idx")
    empty = (F.col("frag") == 0) & (F.col("idx") == 0) & (F.col("line") == "") & (F.col("file_lines") > 1)
    return lines.where(~empty).select(
        "file_path",
        F.col("frag").alias("record_id"),
        first.cast("long").alias("first_line_number"),
        (F.col("idx") + 1).cast("long").alias("line_count"),
    )


def decode_split_records(blocked: DataFrame) -> DataFrame:
    """Typed read rows of big files, identical to decoding the whole texts."""
    recs = assemble_records(blocked)
    header = fastq.strip_leading(F.col("fragment_head"), "@")
    quality = F.coalesce(F.col("quality_line"), F.lit(""))
    ok = F.col("four_lines") & quality.rlike(fastq.LEGAL_QUALITY)
    return recs.where(ok).select(
        fastq.read_struct(header, F.coalesce(F.col("sequence_line"), F.lit("")), quality, checked=True).alias("r"),
        "record_id",
        "file_path",
    ).select("r.*", "record_id", "file_path")


def cut_lines(blocked: DataFrame, begins: Column, line_end: str = "\n") -> DataFrame:
    """Texts of records that begin at the lines where ``begins`` holds: ``file_path, owner, record_id, text, is_last``.

    A file's first line begins record 0 in any case.  ``owner`` is the block
    where the record begins, and ``is_last`` marks the last record of a file.
    Lines are joined by ``line_end``, without one at the end.
    """
    by_file = Window.partitionBy("file_path").orderBy("blk")
    begins = F.coalesce(begins, F.lit(False))
    blocks = blocked.groupBy("file_path", "blk").agg(
        F.count_if(begins).alias("starts"), F.min(F.when(begins, F.col("pos"))).alias("first_start"),
        F.min_by(begins, "pos").cast("long").alias("marked"))
    marked = F.first("marked").over(by_file)
    summary = materialize(blocks.select(
        "file_path", "blk", "first_start", open_block(F.col("starts")).alias("open_blk"),
        (F.sum("starts").over(by_file) - F.col("starts") - marked).alias("before"),
        (F.sum("starts").over(Window.partitionBy("file_path")) - marked).alias("last")))
    so_far = Window.partitionBy("file_path", "owner").orderBy("blk", "pos").rowsBetween(Window.unboundedPreceding, 0)
    record = F.first("before").over(so_far) + F.sum(begins.cast("long")).over(so_far)
    parts = F.array_sort(F.collect_list(F.struct("blk", "pos", "line")))
    return with_owners(blocked.select("file_path", "blk", "pos", "line"), summary).withColumn("record_id", record).groupBy(
        "file_path", "owner", "record_id"
    ).agg(F.array_join(F.transform(parts, lambda p: p["line"]), line_end).alias("text"), F.max("last").alias("last")).select(
        "file_path", "owner", "record_id", "text", (F.col("record_id") == F.col("last")).alias("is_last"))


def cut_at_line_starts(blocked: DataFrame, start: str) -> DataFrame:
    """Fragments ``file_path, record_id, fragment`` of files whose records begin at lines that start with ``start``.

    Equals cutting the whole text at a newline followed by ``start``: only the
    first record keeps that mark.
    """
    records = cut_lines(blocked, F.col("line").startswith(start))
    fragment = F.when(F.col("record_id") == 0, F.col("text")).otherwise(F.substr("text", F.lit(len(start) + 1)))
    # The last record also holds the text's final newline, so it is never empty.
    return records.where((fragment != "") | F.col("is_last")).select("file_path", "record_id", fragment.alias("fragment"))
