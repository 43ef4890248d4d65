import pytest
from pyspark.sql import functions as F

from seqtables import kinds
from seqtables.errors import KindMismatchError, MissingKindTagError, SchemaMismatchError, StageMismatchError
from seqtables.operators import storage, validate
from seqtables.plans import reads, sequences


def _contigs(spark):
    rows = [("c1", "", "ACGT", 4, 0, "f"), ("c2", None, "ACGU", 4, 1, "f"), ("c3", "x", None, 4, None, None)]
    return spark.createDataFrame(rows, kinds.SEQUENCE_SCHEMA)


def test_store_and_load_round_trip(spark, tmp_dir):
    df = _contigs(spark)
    path = f"{tmp_dir}/t"
    storage.store_table(df, kinds.CONTIG, path, num_partitions=2)
    back = storage.load_table(spark, path, kinds.CONTIG)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    with pytest.raises(KindMismatchError):
        storage.load_table(spark, path, kinds.PROTEIN)
    with pytest.raises(Exception):
        storage.store_table(df, kinds.CONTIG, path)
    assert storage.load_table(spark, path, kinds.CONTIG, num_partitions=3).rdd.getNumPartitions() == 3


def test_tag_survives_zero_rows(spark, tmp_dir):
    empty = _contigs(spark).where(F.lit(False))
    storage.store_table(empty, kinds.CONTIG, f"{tmp_dir}/e")
    assert storage.load_table(spark, f"{tmp_dir}/e", kinds.CONTIG).count() == 0


def test_untagged_needs_adoption(spark, tmp_dir):
    _contigs(spark).write.parquet(f"{tmp_dir}/u")
    with pytest.raises(MissingKindTagError):
        storage.load_table(spark, f"{tmp_dir}/u", kinds.CONTIG)
    assert storage.adopt_table(spark, f"{tmp_dir}/u", kinds.CONTIG).count() == 3


@pytest.mark.parametrize("change", ["drop", "extra", "swap", "retype"])
def test_schema_errors(spark, change):
    df = _contigs(spark)
    bad = {
        "drop": df.drop("desc"),
        "extra": df.withColumn("lane", F.lit("L1")),
        "swap": df.select("seq_id", "desc", "length", "sequence", "record_id", "file_path"),
        "retype": df.withColumn("length", F.col("length").cast("int")),
    }[change]
    with pytest.raises(SchemaMismatchError):
        kinds.conform(bad, kinds.CONTIG)


def test_validity_table(spark):
    # (sequence, length, quality count) -> contig, protein, read outcomes.
    rows = [
        ("ACgtN", 5, 5, True, True, True), ("", 0, 0, True, True, True), ("ACGU", 4, 4, False, True, False),
        ("MK*_", 4, 4, False, True, False), ("AC-T", 4, 4, False, False, False), ("ACG\n", 4, 4, False, False, False),
        ("ACGT", 5, 5, False, False, False), ("ACGT", 4, 3, True, True, False), ("ACGT", None, 4, False, False, False),
        ("ACGT", 4, None, True, True, False), (None, 4, 4, False, False, False),
    ]
    data = [("r", "", s, n, None if q is None else [30] * q, 0, "f") for s, n, q, *_ in rows]
    df = spark.createDataFrame(data, kinds.READ_SCHEMA)
    judged = df.select(kinds.CONTIG.rule(), kinds.PROTEIN.rule(), kinds.READ.rule()).collect()
    assert [tuple(r) for r in judged] == [tuple(r[3:]) for r in rows]
    counts = validate.count_validity(df, kinds.READ).first()
    assert (counts.valid, counts.invalid) == (2, 9)


@pytest.mark.data
def test_big_file_stage_reuse_and_mismatch(spark, sf001, tmp_dir):
    stage = f"{tmp_dir}/stage"
    first = reads.load_big_fastq(spark, sf001, stage_path=stage)
    again = reads.load_big_fastq(spark, sf001, stage_path=stage)
    assert first.count() == again.count() > 0
    paths = [r.file_path for r in first.select("file_path").distinct().collect()]
    with pytest.raises(StageMismatchError):
        reads.load_big_fastq(spark, sf001, paths=paths[1:], stage_path=stage)
    with pytest.raises(FileNotFoundError):
        reads.load_big_fastq(spark, sf001, paths=["/no/such.fastq"], stage_path=f"{tmp_dir}/other")


@pytest.mark.data
def test_stage_options(spark, sf001, tmp_dir):
    with pytest.raises(ValueError):
        reads.stage_fastq_scan(spark, sf001, cache=False, write_stage=False)
    staged = reads.stage_fastq_scan(spark, sf001, cache=True, stage_path=f"{tmp_dir}/s")
    reloaded = storage.load_table(spark, f"{tmp_dir}/s", kinds.READ)
    assert staged.exceptAll(reloaded).count() == 0 and reloaded.exceptAll(staged).count() == 0
    with pytest.raises(FileExistsError):
        reads.stage_fastq_scan(spark, sf001, stage_path=f"{tmp_dir}/s")


@pytest.mark.data
def test_clean_and_store_splits_rows(spark, sf001, tmp_dir):
    kept = reads.clean_and_store_reads(spark, sf001, out_path=f"{tmp_dir}/clean")
    assert kept.exceptAll(reads.valid_reads(spark, sf001)).count() == 0
    bad = storage.load_table(spark, f"{tmp_dir}/clean/quarantine/invalid_reads", kinds.READ)
    assert bad.count() + kept.count() == reads.load_small_fastq(spark, sf001).count()
    with pytest.raises(FileExistsError):
        reads.clean_and_store_reads(spark, sf001, out_path=f"{tmp_dir}/clean")


@pytest.mark.data
def test_protein_store_refuses_wrong_kind(spark, sf001, tmp_dir):
    back = sequences.store_and_reload_proteins(spark, sf001, out_path=f"{tmp_dir}/p")
    assert back.count() == spark.read.parquet(f"{sf001}/proteins.parquet").count()
    with pytest.raises(KindMismatchError):
        storage.load_table(spark, f"{tmp_dir}/p", kinds.CONTIG)
