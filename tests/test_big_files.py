"""Big files read in splits equal their whole texts, wherever the splits and blocks fall."""

import os
from random import Random

import pytest
from pyspark.sql import functions as F
from seqtables.operators import features, split_records
from seqtables.sources import delimited

# An invented record: a sequence whose position numbers look like features, wrapped and bare qualifiers.
RECORD = """LOCUS       {name}
COMMENT     none
FEATURES             Location/Qualifiers
     region          1..{n}
                     /product="a
                     b"
     CDS             complement(join(5..9,
                     12..20))
                     /pseudo
     5'UTR           (12.20)..90
ORIGIN
     1021 acgt acgt
//
"""


def write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as f:
        f.write(text)
    return path


@pytest.fixture
def small_splits(spark):
    yield lambda size: spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def keyed(df, *columns):
    return sorted(tuple(map(str, r)) for r in df.select(*columns).collect())


@pytest.mark.parametrize("lines_per_block", [1, 7, 1000])
def test_big_genbank_equals_whole_text(spark, lines_per_block):
    texts = {"a": "".join(RECORD.format(name=i, n=i + 30) for i in range(5)), "b": RECORD.format(name=0, n=9).replace("\n", "\r\n"),
             "c": "LOCUS no features\n//\n" + RECORD.format(name=7, n=8), "d": "\n"}
    whole = features.explode_features(spark.createDataFrame(list(texts.items()), "file_path string, text string"))
    rows = [(path, i, line) for path, text in texts.items() for i, line in enumerate(text.removesuffix("\n").split("\n"))]
    blocked = split_records.blocks_from_line_numbers(
        spark.createDataFrame(rows, "file_path string, line_number long, line string"), lines_per_block)
    got = features.explode_big_features(blocked)
    columns = ["file_path", "feature_index", "feature_type", "location", "names", "values", "feature_start", "feature_end"]
    assert keyed(got, *columns) == keyed(whole, *columns)
    assert {(r.file_path, r.feature_index, r.record_id) for r in got.collect()} == {
        (f, i, i // 3 + (f == "c")) for f, n in (("a", 15), ("b", 3), ("c", 3)) for i in range(n)}


@pytest.mark.parametrize("delimiter", ["$$", "$#", "\n//\n", "aba", "\n", "é$é", "\\E$"])
def test_any_delimiter_equals_splitting_the_text(spark, tmp_dir, small_splits, delimiter):
    draw = Random(delimiter)
    pieces = [*delimiter, delimiter, delimiter[:-1], "x", "some longer words", "\n"]
    texts = {f"{i}.txt": "".join(draw.choices(pieces, k=draw.choice([1, 5, 200]))) + draw.choice(["", delimiter]) for i in range(12)}
    paths = [write(tmp_dir, name, text) for name, text in texts.items()]
    want = sorted((name, k, part) for name, text in texts.items() for k, part in enumerate(text.split(delimiter)) if part)
    for size in (37, 1_000_000):
        small_splits(size)
        got = delimited.read_delimited(spark, paths, delimiter).collect()
        assert sorted((os.path.basename(r.file_path), r.record_id, r.fragment) for r in got) == want


def test_blocks_stay_small_for_long_reads(spark):
    reads = spark.range(2000).select(F.lit("f").alias("file_path"), F.col("id").alias("line_number"), F.repeat(F.lit("A"), 100_000).alias("line"))
    blocks = split_records.blocks_from_line_numbers(reads, split_records.fitting_block_lines(reads, 10_000_000))
    assert blocks.groupBy("blk").agg(F.sum(F.octet_length("line") + 1).alias("n")).agg(F.max("n")).first()[0] <= 10_000_000
