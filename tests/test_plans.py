"""Plan checks: jobs stay in the JVM and shuffle only where they must."""

import inspect

import pytest

from seqtables.plans import genomes, reads, regions, sequences

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
SKIP = {"malformed_fastq_records", "store_read_table", "load_read_table", "clean_and_store_reads",
        "bundle_small_fastq", "load_fastq_bundle", "stage_fastq_scan", "load_big_fastq", "fastq_source_files",
        "region_features", "region_bundle_features", "adopt_untagged_contigs", "store_and_reload_proteins"}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.data
def test_small_file_load_leaves_texts_in_place(spark, sf001):
    plan = _plan(reads.load_small_fastq(spark, sf001))
    assert plan.count("Exchange") == plan.count("BroadcastExchange") == 1


@pytest.mark.data
def test_validation_adds_no_shuffle(spark, sf001):
    assert "Exchange" not in _plan(sequences.valid_contigs(spark, sf001))
    assert "Exchange" not in _plan(regions.explode_gbk_features(spark, sf001))


@pytest.mark.data
def test_big_file_lines_are_shuffled_once(spark, sf001):
    plan = _plan(reads.big_fastq_reads(spark, sf001))
    # The summary of blocks is written before, so no other exchange is left.
    assert plan.count("Exchange hashpartitioning(file_path") == 1 == plan.count("Exchange hashpartitioning")
