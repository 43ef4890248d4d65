"""Rows that summaries must not lose or fail on, built by the tests."""

import collections
import itertools

import pytest
from pyspark.sql import functions as F

from seqtables import kinds
from seqtables.errors import StageMismatchError
from seqtables.functions import genbank
from seqtables.operators import features, storage
from seqtables.plans import genomes, reads, regions, sequences

PAIR = "seq_id string, desc string, sequence string, length long, quality_scores array<tinyint>, " \
       "sequence_2 string, length_2 long, quality_scores_2 array<tinyint>, record_id long, file_path string"


def test_mate_quality_of_a_file_with_only_empty_pairs(spark, tmp_dir):
    rows = [("a", "", "", 0, [], "", 0, [], 0, "empty"), ("b", "", "AC", 2, [10, 20], "G", 1, [7], 0, "full")]
    spark.createDataFrame(rows, PAIR).write.parquet(f"{tmp_dir}/read_pairs.parquet")
    got = {r.file_path: (r.pairs, r.mean_quality_1, r.mean_quality_2) for r in sequences.pair_mate_quality(spark, tmp_dir).collect()}
    assert got == {"empty": (1, None, None), "full": (1, 15.0, 7.0)}


def test_contigs_without_a_file_are_a_group(spark):
    df = spark.createDataFrame([(None, "ACGT", 4), (None, "GG", 2), ("f", "", 0)], "file_path string, sequence string, length long")
    got = {r.file_path: (r.contigs, r.total_bases, r.longest, r.n50) for r in genomes.assembly_stats(df).collect()}
    assert got == {None: (2, 6, 4, 4), "f": (1, 0, 0, 0)}


def test_linked_components_of_a_long_chain(spark):
    from seqtables.operators.similarity import linked_components

    n = 300
    edges = spark.range(n - 1).select(((F.col("id") * 7) % n).alias("a"), (((F.col("id") + 1) * 7) % n).alias("b"))
    labels = linked_components(spark.range(n).withColumnRenamed("id", "node"), edges)
    assert {r.label for r in labels.collect()} == {0}


def test_sound_locations(spark):
    sound = ["1..5", "<1..>5", "7", "20^21", "XQ1.1:3..9", "complement(join(1..5,<7..9))", "order(1,complement(2..3))"]
    bad = ["", None, "1..", "join(1..2", "join()", "1..2,3..4", "@", "one..2", "complement(1..2)x", "join(1..2,,3)"]
    df = spark.createDataFrame([(x,) for x in sound + bad], "loc string")
    got = [r[0] for r in df.select(genbank.is_sound_location(F.col("loc"))).collect()]
    assert got == [True] * len(sound) + [False] * len(bad)


@pytest.mark.data
def test_each_uploaded_feature_is_stored_or_set_aside(spark, sf01, tmp_dir):
    rejects = regions.quarantine_region_features(spark, sf01, f"{tmp_dir}/features")
    files = spark.read.parquet(f"{sf01}/region_uploads.parquet").withColumnRenamed("content", "text")
    everything = features.explode_features(files)
    stored = storage.load_table(spark, f"{tmp_dir}/features", kinds.FEATURE)
    assert stored.count() + rejects.count() == everything.count()
    assert {r.reason for r in rejects.select("reason").distinct().collect()} == {"short_path", "bad_location"}
    assert features.rejected_features(regions.tree_features(spark, sf01)).count() == 0


@pytest.mark.data
def test_product_pairs_equal_brute_force(spark, sf01):
    want = collections.Counter()
    for r in regions.feature_rows(spark, sf01).where("feature_type = 'region'").collect():
        for pair in itertools.combinations(sorted(set(r.feature_qualifiers.get("product") or [])), 2):
            want[(r.dataset_name, *pair)] += 1
    got = {(r.dataset_name, r.product_a, r.product_b): r.regions for r in regions.region_product_cooccurrence(spark, sf01).collect()}
    assert got == dict(want)


@pytest.mark.data
def test_reuse_needs_no_input_and_errors_name_every_path(spark, sf001, tmp_dir):
    stage = f"{tmp_dir}/stage"
    paths = [r[0] for r in spark.read.parquet(f"{sf001}/fastq_lines.parquet").select("file_path").distinct().collect()]
    first = reads.load_big_fastq(spark, sf001, paths, stage)
    assert reads.load_big_fastq(spark, f"{tmp_dir}/nowhere", paths, stage).count() == first.count()
    absent = [f"/absent/{i}.fastq" for i in range(50)]
    with pytest.raises(StageMismatchError) as error:
        reads.load_big_fastq(spark, f"{tmp_dir}/nowhere", absent, stage)
    assert error.value.missing == sorted(absent) and all(p in str(error.value) for p in absent + paths)
