"""Jobs over user-built sequence tables: ``contigs``, ``proteins`` and ``read_pairs``.

These tables already have a kind's columns but carry no kind tag; they are
validated, adopted, stored and summarised here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqtables import kinds
from seqtables.functions import sequence as seqf
from seqtables.kinds import NUCLEOTIDE_LETTERS
from seqtables.operators import storage, validate
from seqtables.plans.tables import read_table, table_path
from seqtables.session import scratch_path

# A user kind: RNA contigs, with U in place of T.
RNA_CONTIG = kinds.sequence_kind("rna_contig", "ACGUNacgun")


def _table(spark: SparkSession, tables_dir: str, name: str, kind: kinds.Kind) -> DataFrame:
    return kinds.conform(read_table(spark, tables_dir, name), kind)


def valid_contigs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contig rows that pass the contig kind's rule."""
    return validate.filter_valid(_table(spark, tables_dir, "contigs", kinds.CONTIG), kinds.CONTIG)


def invalid_contigs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contig rows that fail the contig kind's rule."""
    return validate.filter_invalid(_table(spark, tables_dir, "contigs", kinds.CONTIG), kinds.CONTIG)


def count_contig_validity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid and invalid contig rows counted in one pass."""
    return validate.count_validity(_table(spark, tables_dir, "contigs", kinds.CONTIG), kinds.CONTIG)


def valid_proteins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Protein rows that pass the protein kind's rule."""
    return validate.filter_valid(_table(spark, tables_dir, "proteins", kinds.PROTEIN), kinds.PROTEIN)


def invalid_proteins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Protein rows that fail the protein kind's rule."""
    return validate.filter_invalid(_table(spark, tables_dir, "proteins", kinds.PROTEIN), kinds.PROTEIN)


def count_protein_validity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid and invalid protein rows counted in one pass."""
    return validate.count_validity(_table(spark, tables_dir, "proteins", kinds.PROTEIN), kinds.PROTEIN)


def valid_read_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paired reads whose two mates both pass the read rule."""
    return validate.filter_valid(_table(spark, tables_dir, "read_pairs", kinds.PAIRED_READ), kinds.PAIRED_READ)


def invalid_read_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paired reads that fail the paired-read rule."""
    return validate.filter_invalid(_table(spark, tables_dir, "read_pairs", kinds.PAIRED_READ), kinds.PAIRED_READ)


def count_pair_validity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid and invalid paired reads counted in one pass."""
    return validate.count_validity(_table(spark, tables_dir, "read_pairs", kinds.PAIRED_READ), kinds.PAIRED_READ)


def kind_validity_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of contigs and proteins counted by their contig and protein outcomes."""
    def judged(name: str) -> DataFrame:
        return read_table(spark, tables_dir, name).select(
            F.lit(name).alias("table_name"),
            kinds.CONTIG.rule().alias("contig_valid"),
            kinds.PROTEIN.rule().alias("protein_valid"),
        )

    both = judged("contigs").unionByName(judged("proteins"))
    return both.groupBy("table_name", "contig_valid", "protein_valid").agg(F.count(F.lit(1)).alias("rows"))


def custom_kind_validity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contig rows counted under the user kind ``rna_contig``."""
    return validate.count_validity(_table(spark, tables_dir, "contigs", RNA_CONTIG), RNA_CONTIG)


def adopt_untagged_contigs(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Adopt the untagged contig table after a schema check, store it tagged, reload it."""
    adopted = storage.adopt_table(spark, table_path(tables_dir, "contigs"), kinds.CONTIG)
    out = out_path or scratch_path(spark, "adopted_contigs")
    storage.store_table(adopted, kinds.CONTIG, out)
    return storage.load_table(spark, out, kinds.CONTIG)


def store_and_reload_proteins(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                              num_partitions: int = -1) -> DataFrame:
    """Adopt the protein table, store it tagged as 'protein' and reload it through the checks."""
    adopted = storage.adopt_table(spark, table_path(tables_dir, "proteins"), kinds.PROTEIN)
    out = out_path or scratch_path(spark, "proteins")
    storage.store_table(adopted, kinds.PROTEIN, out, num_partitions)
    return storage.load_table(spark, out, kinds.PROTEIN, num_partitions)


def repartition_read_table(spark: SparkSession, tables_dir: str, num_partitions: int = 8) -> DataFrame:
    """The paired-read table in exactly ``num_partitions`` partitions (unchanged when not positive)."""
    pairs = _table(spark, tables_dir, "read_pairs", kinds.PAIRED_READ)
    return storage.repartition_table(pairs, num_partitions)


def pair_mate_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: valid pairs, bases of each mate, and each mate's mean score."""
    pairs = valid_read_pairs(spark, tables_dir)
    return pairs.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.sum("length").cast("long").alias("bases_1"),
        F.sum("length_2").cast("long").alias("bases_2"),
        F.try_divide(F.sum(seqf.score_sum(F.col("quality_scores"))), F.sum(F.size("quality_scores"))).alias("mean_quality_1"),
        F.try_divide(F.sum(seqf.score_sum(F.col("quality_scores_2"))), F.sum(F.size("quality_scores_2"))).alias("mean_quality_2"),
    ).select(
        "file_path", "pairs", "bases_1", "bases_2",
        F.when(F.col("bases_1") > 0, F.col("mean_quality_1")).cast("double").alias("mean_quality_1"),
        F.when(F.col("bases_2") > 0, F.col("mean_quality_2")).cast("double").alias("mean_quality_2"),
    )


def pair_failure_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows counted by which checks each mate fails."""
    pairs = read_table(spark, tables_dir, "read_pairs")

    def mate(m: int, seq: str, length: str, scores: str):
        s, n, q = F.col(seq), F.col(length), F.col(scores)
        bad_letters = s.isNull() | ~kinds.only_letters(s, NUCLEOTIDE_LETTERS)
        bad_length = n.isNull() | s.isNull() | (F.length(s).cast("long") != n)
        bad_scores = q.isNull() | n.isNull() | (F.size(q).cast("long") != n)
        return F.struct(F.lit(m).alias("mate"), bad_letters.alias("bad_letters"),
                        bad_length.alias("bad_length"), bad_scores.alias("bad_scores"))

    both = pairs.select(F.explode(F.array(
        mate(1, "sequence", "length", "quality_scores"),
        mate(2, "sequence_2", "length_2", "quality_scores_2"),
    )).alias("m")).select("m.*")
    return both.groupBy("mate", "bad_letters", "bad_length", "bad_scores").agg(F.count(F.lit(1)).alias("rows"))


def contig_gc_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid contigs binned by GC fraction in twenty bins, with their bases."""
    contigs = valid_contigs(spark, tables_dir)
    acgt, gc = seqf.acgt_count(F.col("sequence")), seqf.gc_count(F.col("sequence"))
    binned = contigs.where(acgt > 0).select(
        F.least(F.floor(gc * 20 / acgt), F.lit(19)).cast("int").alias("gc_bin"), "length"
    )
    return binned.groupBy("gc_bin").agg(
        F.count(F.lit(1)).alias("contigs"), F.sum("length").cast("long").alias("bases")
    )


# SQL stating the same results over the input tables (DuckDB dialect), used
# as independent checks of the jobs above.
_CONTIG_OK = "COALESCE(regexp_full_match(sequence, '[ACGTNacgtn]*') AND length(sequence) = length, false)"
_PROTEIN_OK = "COALESCE(regexp_full_match(sequence, '[A-Za-z*_]*') AND length(sequence) = length, false)"
_PAIR_OK = (
    "COALESCE(regexp_full_match(sequence, '[ACGTNacgtn]*') AND length(sequence) = length"
    " AND len(quality_scores) = length AND regexp_full_match(sequence_2, '[ACGTNacgtn]*')"
    " AND length(sequence_2) = length_2 AND len(quality_scores_2) = length_2, false)"
)
VALID_CONTIGS_SQL = f"SELECT * FROM contigs WHERE {_CONTIG_OK}"
INVALID_CONTIGS_SQL = f"SELECT * FROM contigs WHERE NOT {_CONTIG_OK}"
COUNT_CONTIG_VALIDITY_SQL = (
    f"SELECT CAST(count(*) FILTER (WHERE {_CONTIG_OK}) AS BIGINT) AS valid,"
    f" CAST(count(*) FILTER (WHERE NOT {_CONTIG_OK}) AS BIGINT) AS invalid FROM contigs"
)
VALID_PROTEINS_SQL = f"SELECT * FROM proteins WHERE {_PROTEIN_OK}"
INVALID_PROTEINS_SQL = f"SELECT * FROM proteins WHERE NOT {_PROTEIN_OK}"
COUNT_PROTEIN_VALIDITY_SQL = (
    f"SELECT CAST(count(*) FILTER (WHERE {_PROTEIN_OK}) AS BIGINT) AS valid,"
    f" CAST(count(*) FILTER (WHERE NOT {_PROTEIN_OK}) AS BIGINT) AS invalid FROM proteins"
)
VALID_READ_PAIRS_SQL = f"SELECT * FROM read_pairs WHERE {_PAIR_OK}"
INVALID_READ_PAIRS_SQL = f"SELECT * FROM read_pairs WHERE NOT {_PAIR_OK}"
COUNT_PAIR_VALIDITY_SQL = (
    f"SELECT CAST(count(*) FILTER (WHERE {_PAIR_OK}) AS BIGINT) AS valid,"
    f" CAST(count(*) FILTER (WHERE NOT {_PAIR_OK}) AS BIGINT) AS invalid FROM read_pairs"
)
KIND_VALIDITY_MATRIX_SQL = f"""
SELECT table_name, contig_valid, protein_valid, CAST(count(*) AS BIGINT) AS rows FROM (
  SELECT 'contigs' AS table_name, {_CONTIG_OK} AS contig_valid, {_PROTEIN_OK} AS protein_valid FROM contigs
  UNION ALL
  SELECT 'proteins', {_CONTIG_OK}, {_PROTEIN_OK} FROM proteins
) GROUP BY ALL
"""
RNA_CONTIG_VALIDITY_SQL = """
SELECT CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS valid, CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS invalid
FROM (SELECT COALESCE(regexp_full_match(sequence, '[ACGUNacgun]*') AND length(sequence) = length, false) AS ok
      FROM contigs)
"""
PAIR_FAILURE_REASONS_SQL = """
SELECT mate, bad_letters, bad_length, bad_scores, CAST(count(*) AS BIGINT) AS rows FROM (
  SELECT 1 AS mate,
         sequence IS NULL OR NOT regexp_full_match(sequence, '[ACGTNacgtn]*') AS bad_letters,
         length IS NULL OR sequence IS NULL OR length(sequence) <> length AS bad_length,
         quality_scores IS NULL OR length IS NULL OR len(quality_scores) <> length AS bad_scores
  FROM read_pairs
  UNION ALL
  SELECT 2,
         sequence_2 IS NULL OR NOT regexp_full_match(sequence_2, '[ACGTNacgtn]*'),
         length_2 IS NULL OR sequence_2 IS NULL OR length(sequence_2) <> length_2,
         quality_scores_2 IS NULL OR length_2 IS NULL OR len(quality_scores_2) <> length_2
  FROM read_pairs
) GROUP BY ALL
"""
PAIR_MATE_QUALITY_SQL = f"""
SELECT file_path, CAST(count(*) AS BIGINT) AS pairs,
       CAST(sum(length) AS BIGINT) AS bases_1, CAST(sum(length_2) AS BIGINT) AS bases_2,
       CASE WHEN sum(length) > 0 THEN sum(list_sum(quality_scores))::DOUBLE / sum(len(quality_scores)) END AS mean_quality_1,
       CASE WHEN sum(length_2) > 0 THEN sum(list_sum(quality_scores_2))::DOUBLE / sum(len(quality_scores_2)) END AS mean_quality_2
FROM read_pairs WHERE {_PAIR_OK} GROUP BY file_path
"""
CONTIG_GC_HISTOGRAM_SQL = f"""
SELECT CAST(least(floor(gc * 20.0 / acgt), 19) AS INTEGER) AS gc_bin, CAST(count(*) AS BIGINT) AS contigs,
       CAST(sum(length) AS BIGINT) AS bases
FROM (SELECT length,
             length(regexp_replace(sequence, '[^GCgc]', '', 'g')) AS gc,
             length(regexp_replace(sequence, '[^ACGTacgt]', '', 'g')) AS acgt
      FROM contigs WHERE {_CONTIG_OK})
WHERE acgt > 0 GROUP BY ALL
"""
CONTIGS_AS_STORED_SQL = "SELECT * FROM contigs"
PROTEINS_AS_STORED_SQL = "SELECT * FROM proteins"
READ_PAIRS_AS_STORED_SQL = "SELECT * FROM read_pairs"


def contig_assembly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source file of the contig table: valid contigs, total and longest length, N50, GC.

    Contigs without a source file form one group of their own.
    """
    from seqtables.plans.genomes import assembly_stats

    return assembly_stats(valid_contigs(spark, tables_dir))
