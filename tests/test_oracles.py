"""Jobs compared with SQL that states the same result over the input tables (DuckDB)."""

import math

import duckdb
import pytest

from seqtables.plans import genomes, reads, regions, sequences

TABLES = ["contigs", "proteins", "read_pairs", "genome_files", "region_files", "fastq_files"]

CASES = [
    (sequences.valid_contigs, sequences.VALID_CONTIGS_SQL),
    (sequences.invalid_contigs, sequences.INVALID_CONTIGS_SQL),
    (sequences.count_contig_validity, sequences.COUNT_CONTIG_VALIDITY_SQL),
    (sequences.valid_proteins, sequences.VALID_PROTEINS_SQL),
    (sequences.invalid_proteins, sequences.INVALID_PROTEINS_SQL),
    (sequences.count_protein_validity, sequences.COUNT_PROTEIN_VALIDITY_SQL),
    (sequences.valid_read_pairs, sequences.VALID_READ_PAIRS_SQL),
    (sequences.invalid_read_pairs, sequences.INVALID_READ_PAIRS_SQL),
    (sequences.count_pair_validity, sequences.COUNT_PAIR_VALIDITY_SQL),
    (sequences.kind_validity_matrix, sequences.KIND_VALIDITY_MATRIX_SQL),
    (sequences.custom_kind_validity, sequences.RNA_CONTIG_VALIDITY_SQL),
    (sequences.pair_failure_reasons, sequences.PAIR_FAILURE_REASONS_SQL),
    (sequences.pair_mate_quality, sequences.PAIR_MATE_QUALITY_SQL),
    (sequences.contig_gc_histogram, sequences.CONTIG_GC_HISTOGRAM_SQL),
    (sequences.adopt_untagged_contigs, sequences.CONTIGS_AS_STORED_SQL),
    (sequences.store_and_reload_proteins, sequences.PROTEINS_AS_STORED_SQL),
    (sequences.repartition_read_table, sequences.READ_PAIRS_AS_STORED_SQL),
    (genomes.genome_manifest, genomes.GENOME_MANIFEST_SQL),
    (genomes.count_genomes, genomes.COUNT_GENOMES_SQL),
    (regions.scan_region_tree, regions.SCAN_REGION_TREE_SQL),
    (regions.region_path_parts, regions.REGION_PATH_PARTS_SQL),
    (reads.dedupe_fastq_files, reads.DEDUPE_FASTQ_FILES_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    import os

    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.mark.data
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    want = sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)
    df = job(spark, folder)
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    assert got == want
