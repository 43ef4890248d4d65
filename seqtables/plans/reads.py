"""FASTQ jobs: load small files, bundles and big files into read tables.

Each job takes a Spark session and a folder of input tables:

* ``fastq_files``   one row per small file (``file_path``, ``content``)
* ``fastq_bundles`` bundle texts (``part_path``, ``content``)
* ``fastq_lines``   big files as numbered lines (``file_path``, ``line_number``, ``line``)

and returns a DataFrame.  Jobs that write (stores, stages, bundles) write
under the session's checkpoint folder unless given a path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqtables import kinds
from seqtables.operators import records, split_records, storage, validate
from seqtables.plans.tables import read_table
from seqtables.session import scratch_path
from seqtables.sources import bundles, corpus


# ---------------------------------------------------------------- small files


def small_file_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct small file once, as ``file_path, text``."""
    return corpus.corpus_from_table(corpus.distinct_file_rows(read_table(spark, tables_dir, "fastq_files")))


def small_file_fragments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record fragments of every distinct small file."""
    return records.explode_records(small_file_corpus(spark, tables_dir), records.FASTQ)


def load_small_fastq(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed read table of every well-formed record of the small files."""
    return records.decode_records(small_file_fragments(spark, tables_dir), records.FASTQ)


def dedupe_fastq_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per small-file path with its text and modification time."""
    files = corpus.distinct_file_rows(read_table(spark, tables_dir, "fastq_files"))
    return files.select("file_path", "content", "modification_time")


def explode_fastq_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record fragments of the small files with their zero-based position in the file."""
    return small_file_fragments(spark, tables_dir)


def decode_fastq_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed reads of the small files' fragments; malformed fragments are dropped."""
    return load_small_fastq(spark, tables_dir)


def split_read_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read id and description of every fragment's header line."""
    return records.fastq_headers(small_file_fragments(spark, tables_dir))


def decode_phred_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phred+33 scores of the quality line of every fragment with four lines."""
    return records.fastq_quality(small_file_fragments(spark, tables_dir))


def malformed_fastq_records(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Undecodable fragments with a reason, written beside the read table."""
    bad = records.fastq_malformed(small_file_fragments(spark, tables_dir))
    path = quarantine_path or scratch_path(spark, "malformed_fastq")
    bad.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def valid_reads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Small-file reads that pass the read kind's rule."""
    return validate.filter_valid(load_small_fastq(spark, tables_dir), kinds.READ)


def invalid_reads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Small-file reads that fail the read kind's rule (the exact complement)."""
    return validate.filter_invalid(load_small_fastq(spark, tables_dir), kinds.READ)


def count_read_validity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid and invalid small-file reads counted in one pass."""
    return validate.count_validity(load_small_fastq(spark, tables_dir), kinds.READ)


def valid_reads_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: valid and invalid reads, and bases of the valid ones."""
    reads = load_small_fastq(spark, tables_dir)
    ok = kinds.READ.rule()
    return reads.groupBy("file_path").agg(
        F.count_if(ok).alias("valid_reads"),
        F.count_if(~ok).alias("invalid_reads"),
        F.coalesce(F.sum(F.when(ok, F.col("length"))), F.lit(0)).cast("long").alias("valid_bases"),
    )


def store_read_table(spark: SparkSession, tables_dir: str, path: str | None = None,
                     num_partitions: int = -1) -> DataFrame:
    """Store the small-file read table tagged as 'read' and read it back."""
    out = path or scratch_path(spark, "read_table")
    storage.store_table(load_small_fastq(spark, tables_dir), kinds.READ, out, num_partitions)
    return storage.load_table(spark, out, kinds.READ)


def load_read_table(spark: SparkSession, tables_dir: str, num_partitions: int = -1) -> DataFrame:
    """Reload a stored read table through the kind and schema checks."""
    out = scratch_path(spark, "read_table")
    storage.store_table(load_small_fastq(spark, tables_dir), kinds.READ, out)
    return storage.load_table(spark, out, kinds.READ, num_partitions)


def clean_and_store_reads(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Valid reads to a tagged table; invalid reads and malformed fragments to a quarantine.

    Layout under ``out_path``: ``reads`` (tagged read table),
    ``quarantine/invalid_reads`` and ``quarantine/malformed_fragments``.
    The decoded scan is cached once so the three outputs read the input once.
    """
    base = out_path or scratch_path(spark, "clean_reads")
    if storage.path_exists(spark, base):
        raise FileExistsError(base)
    fragments = small_file_fragments(spark, tables_dir).persist()
    try:
        reads = records.decode_records(fragments, records.FASTQ)
        storage.store_table(validate.filter_valid(reads, kinds.READ), kinds.READ, f"{base}/reads")
        storage.store_table(validate.filter_invalid(reads, kinds.READ), kinds.READ, f"{base}/quarantine/invalid_reads")
        records.fastq_malformed(fragments).write.mode("errorifexists").parquet(f"{base}/quarantine/malformed_fragments")
    finally:
        fragments.unpersist()
    return storage.load_table(spark, f"{base}/reads", kinds.READ)


# -------------------------------------------------------------------- bundles


def bundle_small_fastq(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                       num_parts: int = -1) -> DataFrame:
    """Write the small files as a bundle and return it read back by its layout."""
    out = out_path or scratch_path(spark, "fastq_bundle")
    bundles.write_bundle(small_file_corpus(spark, tables_dir), out, num_parts)
    back = bundles.read_bundle_files(spark, out)
    return back.select("file_path", F.col("text").alias("content"))


def bundle_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each packed file of the bundle table once, as ``file_path, text``."""
    packed = bundles.unpack_entries(read_table(spark, tables_dir, "fastq_bundles"))
    return corpus.dedupe_files(packed)


def decode_bundles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed reads of every file packed in the bundle table, each path once."""
    return records.load_corpus(bundle_corpus(spark, tables_dir), records.FASTQ)


def load_fastq_bundle(spark: SparkSession, tables_dir: str, stage_path: str | None = None) -> DataFrame:
    """Decode the bundle table into a read table, materialised as a Parquet stage."""
    return storage.stage(decode_bundles(spark, tables_dir), kinds.READ,
                         path=stage_path or scratch_path(spark, "bundle_stage"))


def stage_fastq_scan(spark: SparkSession, tables_dir: str, cache: bool = True,
                     stage_path: str | None = None, write_stage: bool = True) -> DataFrame:
    """Materialise the decoded bundle scan in memory, as a Parquet stage, or both."""
    path = (stage_path or scratch_path(spark, "bundle_stage")) if write_stage else None
    return storage.stage(decode_bundles(spark, tables_dir), kinds.READ, cache=cache, path=path)


# ------------------------------------------------------------------ big files


def blocked_lines(spark: SparkSession, tables_dir: str, paths: list[str] | None = None,
                  block_lines: int | None = None, table: str = "fastq_lines") -> DataFrame:
    """A big-file line table, optionally narrowed to some paths, in blocks of line numbers."""
    lines = read_table(spark, tables_dir, table).select("file_path", "line_number", "line")
    if paths is not None:
        lines = lines.where(F.col("file_path").isin(list(dict.fromkeys(paths))))
    return split_records.blocks_from_line_numbers(lines, block_lines)


def big_fastq_reads(spark: SparkSession, tables_dir: str, paths: list[str] | None = None,
                    block_lines: int | None = None) -> DataFrame:
    """Lazy read table of the big files (no stage written)."""
    return split_records.decode_split_records(blocked_lines(spark, tables_dir, paths, block_lines))


def warn_unsplittable(paths: list[str]) -> None:
    """Log the requested files whose compression keeps them to a single task."""
    import logging

    from seqtables.sources.lines import UNSPLITTABLE_SUFFIXES

    for p in dict.fromkeys(paths):
        if p.endswith(UNSPLITTABLE_SUFFIXES):
            logging.getLogger(__name__).warning("%s is compressed with a codec that cannot be split", p)


def _check_requested(spark: SparkSession, tables_dir: str, paths: list[str], table: str) -> None:
    present = read_table(spark, tables_dir, table).select("file_path")
    want = spark.createDataFrame([(p,) for p in dict.fromkeys(paths)], "file_path string")
    missing = want.join(present, "file_path", "left_anti").collect()
    if missing:
        raise FileNotFoundError(f"requested files not in the input: {[r.file_path for r in missing]}")


def load_big_fastq(spark: SparkSession, tables_dir: str, paths: list[str] | None = None,
                   stage_path: str | None = None,
                   block_lines: int | None = None) -> DataFrame:
    """Big FASTQ files decoded in parallel blocks into a tagged Parquet stage; see ``load_big_table``."""
    return load_big_table(spark, "fastq_lines", tables_dir, records.FASTQ, paths, stage_path, block_lines)


def load_big_table(spark: SparkSession, table: str, tables_dir: str, fmt: records.RecordFormat,
                   paths: list[str] | None = None, stage_path: str | None = None,
                   block_lines: int | None = None) -> DataFrame:
    """Big files of a line table, decoded in parallel blocks into a tagged Parquet stage.

    With a ``stage_path`` that already exists, the stage is returned when it
    records exactly the requested paths (inputs are not read); a different
    set raises :class:`~seqtables.errors.StageMismatchError`.  The requested
    paths are recorded beside the stage.  Missing paths fail before anything
    is written.
    """
    out = stage_path or scratch_path(spark, f"{table}_stage")
    if paths is None:
        requested = read_table(spark, tables_dir, table).select("file_path").distinct()
    else:
        requested = spark.createDataFrame([(p,) for p in dict.fromkeys(paths)], "file_path string")
    reused = storage.reuse_stage(spark, out, requested if paths is None else paths, fmt.kind)
    if reused is not None:
        return reused
    if paths is not None:
        _check_requested(spark, tables_dir, paths, table)
        warn_unsplittable(paths)
    decoded = records.load_blocks(blocked_lines(spark, tables_dir, paths, block_lines, table), fmt)
    storage.store_table(decoded, fmt.kind, out)
    requested.write.mode("errorifexists").parquet(f"{out}/{storage.REQUESTED_PATHS}")
    return storage.load_table(spark, out, fmt.kind)


def number_split_records(spark: SparkSession, tables_dir: str,
                         block_lines: int | None = None) -> DataFrame:
    """Per record of the big files: position in the whole file, first line number and line count."""
    return split_records.split_record_numbers(blocked_lines(spark, tables_dir, None, block_lines))


def fastq_source_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct source files of the staged big-file read table with their read counts."""
    return storage.source_files(load_big_fastq(spark, tables_dir))


def union_fastq_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reads from small files, bundles and big files in one table, every row kept."""
    return (
        load_small_fastq(spark, tables_dir)
        .unionByName(decode_bundles(spark, tables_dir))
        .unionByName(big_fastq_reads(spark, tables_dir))
    )


# One row per distinct small-file path, stated in SQL (DuckDB dialect).
DEDUPE_FASTQ_FILES_SQL = (
    "SELECT DISTINCT file_path, content, CAST(modification_time AS TIMESTAMP) AS modification_time FROM fastq_files"
)


def small_file_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per small FASTQ file: loaded and valid reads, mean score and Q30 share of valid bases."""
    from seqtables.functions import sequence as seqf

    loaded = load_small_fastq(spark, tables_dir)
    ok = kinds.READ.rule()
    scores = F.col("quality_scores")
    q30 = F.size(F.filter(scores, lambda s: s >= 30))
    agg = loaded.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("reads"),
        F.count_if(ok).alias("valid_reads"),
        F.sum(F.when(ok, F.col("length"))).alias("valid_bases"),
        F.sum(F.when(ok, seqf.score_sum(scores))).alias("score_total"),
        F.sum(F.when(ok, q30)).alias("q30_bases"),
    )
    return agg.select(
        "file_path", "reads", "valid_reads",
        F.coalesce("valid_bases", F.lit(0)).cast("long").alias("valid_bases"),
        F.when(F.col("valid_bases") > 0, F.col("score_total") / F.col("valid_bases")).cast("double").alias("mean_quality"),
        F.when(F.col("valid_bases") > 0, F.col("q30_bases") / F.col("valid_bases")).cast("double").alias("q30_fraction"),
    )
