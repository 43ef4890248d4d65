"""Genome drop folder jobs: the annotation manifest and FASTA loading.

Input in the tables folder: ``genome_files``, a listing of a drop folder
(``path``, ``modification_time``, ``length``, ``content``) as produced by
Spark's ``binaryFile`` source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqtables import kinds
from seqtables.functions import genbank
from seqtables.functions import sequence as seqf
from seqtables.operators import records, storage
from seqtables.plans.tables import read_table
from seqtables.sources import manifest

DROP_FOLDER = "/data/genomes/incoming"
OUTPUT_ROOT = "/data/annotation_out"

# File name endings of nucleotide and protein FASTA files.
NUCLEOTIDE_FASTA = (".fasta", ".fa", ".fna")
PROTEIN_FASTA = (".faa",)
GENBANK = (".gbk", ".gbff", ".gb")


def genome_manifest(spark: SparkSession, tables_dir: str, folder: str = DROP_FOLDER,
                    output_root: str = OUTPUT_ROOT) -> DataFrame:
    """Genome files of the drop folder an annotation run should process, with output folders."""
    listing = read_table(spark, tables_dir, "genome_files").select("path", "length")
    return manifest.genome_manifest(listing, folder, output_root)


def count_genomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of genome files the drop folder offers (one row, 0 when none)."""
    return genome_manifest(spark, tables_dir).agg(F.count(F.lit(1)).alias("genomes"))


def _corpus(spark: SparkSession, tables_dir: str, endings: tuple[str, ...]) -> DataFrame:
    files = read_table(spark, tables_dir, "genome_files").select("path", "content")
    cond = F.lit(False)
    for e in endings:
        cond = cond | F.col("path").endswith(e)
    return files.where(cond).select(F.col("path").alias("file_path"), F.decode("content", "UTF-8").alias("text"))


def load_fasta_contigs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nucleotide FASTA files of the listing as a contig table tagged 'contig'."""
    table = records.load_corpus(_corpus(spark, tables_dir, NUCLEOTIDE_FASTA), records.FASTA_CONTIGS)
    return storage.tag(table, records.FASTA_CONTIGS.kind)


def load_fasta_proteins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Protein FASTA files of the listing as a protein table tagged 'protein'."""
    table = records.load_corpus(_corpus(spark, tables_dir, PROTEIN_FASTA), records.FASTA_PROTEINS)
    return storage.tag(table, records.FASTA_PROTEINS.kind)


def load_genbank_contigs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nucleotide sequences of the listing's GenBank files as a contig table tagged 'contig'."""
    found = _corpus(spark, tables_dir, GENBANK).select(
        "file_path", F.posexplode(genbank.sequence_records(F.col("text"))).alias("record_id", "record"))
    rows = found.select(F.col("record_id").cast("long").alias("record_id"), "file_path",
                        genbank.sequence_struct(F.col("record")).alias("contig"))
    return storage.tag(rows.select("contig.*", "record_id", "file_path"), kinds.CONTIG)


def assembly_stats(contigs: DataFrame) -> DataFrame:
    """Per file: contig count, total and longest length, N50 and GC fraction.

    Contigs shrink to per-(file, length) totals in one aggregation; all else
    follows from those.  The running sum over distinct lengths, longest first,
    reaches half the bases at N50.  A null file is a file like any other.
    """
    seq = F.col("sequence")
    by_length = contigs.groupBy("file_path", "length").agg(
        F.count(F.lit(1)).alias("contigs"),
        F.coalesce(F.sum("length"), F.lit(0)).alias("bases"),
        F.sum(seqf.gc_count(seq)).alias("gc"),
        F.sum(seqf.acgt_count(seq)).alias("acgt"),
    )
    file = Window.partitionBy("file_path")
    longest_first = file.orderBy(F.col("length").desc()).rowsBetween(Window.unboundedPreceding, 0)
    reached = by_length.withColumn("half", F.sum("bases").over(longest_first) * 2 >= F.sum("bases").over(file))
    return reached.groupBy("file_path").agg(
        F.sum("contigs").alias("contigs"),
        F.sum("bases").cast("long").alias("total_bases"),
        F.max("length").cast("long").alias("longest"),
        F.max(F.when(F.col("half"), F.col("length"))).alias("n50"),
        F.sum("gc").alias("gc"),
        F.sum("acgt").alias("acgt"),
    ).select(
        "file_path", "contigs", "total_bases", "longest",
        F.when(F.col("total_bases") > 0, F.col("n50")).otherwise(F.lit(0)).cast("long").alias("n50"),
        F.when(F.col("acgt") > 0, F.col("gc").cast("double") / F.col("acgt")).alias("gc_fraction"),
    )


def genome_assembly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assembly statistics of every nucleotide FASTA file in the listing."""
    return assembly_stats(load_fasta_contigs(spark, tables_dir))


# The manifest stated in SQL over the listing (DuckDB dialect).
GENOME_MANIFEST_SQL = """
SELECT path, regexp_extract(name, '^(.*)\\.[^.]*$', 1) AS stem,
       '/data/annotation_out/' || regexp_extract(name, '^(.*)\\.[^.]*$', 1) AS output_path
FROM (SELECT path, length, substr(path, length('/data/genomes/incoming/') + 1) AS name FROM genome_files
      WHERE starts_with(path, '/data/genomes/incoming/'))
WHERE length > 0 AND strpos(name, '/') = 0 AND strpos(name, '.') > 0
  AND regexp_extract(name, '\\.([^.]*)$', 1) IN ('gbff', 'gb', 'gbk', 'fasta', 'faa', 'fa')
"""
COUNT_GENOMES_SQL = f"SELECT CAST(count(*) AS BIGINT) AS genomes FROM ({GENOME_MANIFEST_SQL})"
