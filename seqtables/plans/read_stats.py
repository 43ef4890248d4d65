"""Quality-control summaries of the valid reads of big FASTQ files.

Each job decodes the big-file line table lazily, keeps the rows passing the
read kind's rule and applies one operator of :mod:`seqtables.operators.read_qc`.
To compute several summaries, stage the read table once (``load_big_fastq``)
and apply the operators to the stage instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqtables import kinds
from seqtables.functions import sequence as seqf
from seqtables.operators import read_qc, storage, validate
from seqtables.plans.reads import big_fastq_reads, load_big_fastq
from seqtables.session import scratch_path

KMER = 21
TOP_KMERS = 100


def valid_big_reads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reads of the big files that pass the read kind's rule."""
    return validate.filter_valid(big_fastq_reads(spark, tables_dir), kinds.READ)


def per_file_read_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: valid reads, bases, length range, N bases, mean score and GC fraction."""
    return read_qc.file_read_stats(valid_big_reads(spark, tables_dir))


def read_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file and length: number of valid reads."""
    return read_qc.length_histogram(valid_big_reads(spark, tables_dir))


def per_position_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file and cycle: reads reaching it, mean score and share of scores >= 20."""
    return read_qc.position_quality(valid_big_reads(spark, tables_dir))


def base_composition_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file, cycle and upper-cased base letter: number of valid reads holding it."""
    return read_qc.position_composition(valid_big_reads(spark, tables_dir))


def gc_content_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file and whole GC percent (0-100): number of valid reads; reads without A, C, G or T are skipped."""
    return read_qc.gc_histogram(valid_big_reads(spark, tables_dir))


def duplicate_read_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: valid reads, distinct sequences and the share of reads repeating another."""
    return read_qc.duplicate_rate(valid_big_reads(spark, tables_dir))


def kmer_occurrences(spark: SparkSession, tables_dir: str, k: int = KMER) -> DataFrame:
    """One row per clean canonical k-mer occurrence of the valid reads."""
    return read_qc.canonical_kmers(valid_big_reads(spark, tables_dir), k)


def top_kmers(spark: SparkSession, tables_dir: str, k: int = KMER, top: int = TOP_KMERS) -> DataFrame:
    """The ``top`` most frequent canonical k-mers over all valid reads."""
    reads = read_qc.spread_reads(valid_big_reads(spark, tables_dir).select("sequence"))
    best = read_qc.top_kmer_counts(read_qc.canonical_kmers(reads, k, (), packed=True), top)
    return best.withColumn("kmer", seqf.unpack_kmer(F.col("kmer"), k))


def approx_distinct_kmers(spark: SparkSession, tables_dir: str, k: int = KMER, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct canonical k-mers per file (1% relative error)."""
    return read_qc.distinct_kmers_estimate(valid_big_reads(spark, tables_dir), k, rsd)


def read_trimming(spark: SparkSession, tables_dir: str, threshold: int = 20, out_path: str | None = None) -> DataFrame:
    """Trim low-quality read ends, store the reads that keep bases, and report the kept bases per file."""
    valid = validate.filter_valid(load_big_fastq(spark, tables_dir), kinds.READ)
    kept = read_qc.trim_ends(valid, threshold).where(F.col("length") > 0)
    out = out_path or scratch_path(spark, "trimmed_reads")
    storage.store_table(kept, kinds.READ, out)
    after = storage.load_table(spark, out, kinds.READ).groupBy("file_path").agg(
        F.count(F.lit(1)).alias("kept_reads"), F.sum("length").alias("kept_bases"))
    before = valid.groupBy("file_path").agg(F.count(F.lit(1)).alias("reads"), F.sum("length").alias("bases"))
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return before.join(after, "file_path", "left").select("file_path", "reads", "bases", zero("kept_reads"), zero("kept_bases"))


def approx_read_length_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per file: approximate median, 90th and 99th percentile of valid read lengths."""
    return read_qc.length_quantiles(valid_big_reads(spark, tables_dir), accuracy)


def low_quality_reads(spark: SparkSession, tables_dir: str, threshold: float = 20.0) -> DataFrame:
    """Valid reads whose mean score is below ``threshold``."""
    return read_qc.low_quality(valid_big_reads(spark, tables_dir), threshold)
