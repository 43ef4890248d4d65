"""Assembly jobs against plain Python, on small texts made up for the tests."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from seqtables.functions import genbank
from seqtables.operators import  records, split_records

COMPLEMENT = str.maketrans("ACGT", "TGCA")


def flip(s):
    return s.translate(COMPLEMENT)[::-1]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


FASTA = {
    "plain": ">a first\nACGT\nAC\n>b\n>c >x\nGG>T\n",
    "no mark first": "lost\nACG\n>a\nAC\n",
    "empty records": "\n>\n>\n>a\n\n\n>>b\nA\n>\n",
    "single": ">only\n",
    "long": ">l\n" + "ACGTN\n" * 40,
}


@pytest.mark.parametrize("block", [1, 2, 7, 1000])
def test_big_fasta_equals_whole_texts(spark, block):
    lines = [(p, n, line) for p, t in FASTA.items() for n, line in enumerate(t[:-1].split("\n"))]
    table = spark.createDataFrame(lines, "file_path string, line_number long, line string")
    got = records.load_blocks(split_records.blocks_from_line_numbers(table, block), records.FASTA_CONTIGS)
    whole = records.load_corpus(spark.createDataFrame(list(FASTA.items()), "file_path string, text string"), records.FASTA_CONTIGS)
    assert rows(got) == rows(whole)


def python_proteins(seq, least):
    amino = dict(zip((a + b + c for a in "TCAG" for b in "TCAG" for c in "TCAG"),
                     "FFLLSSSSYY**CC*WLLLLPPPPHHQQRRRRIIIMTTTTNNKKSSRRVVVVAAAADDEEGGGG"))
    for strand, s in (("+", seq.upper()), ("-", flip(seq.upper()))):
        for frame in range(3):
            begin, letters = None, ""
            for at in range(frame, len(s) - 2, 3):
                letter = amino.get(s[at:at + 3], "X")
                if letter == "*":
                    if begin is not None and len(letters) >= least:
                        span = (begin, at + 3) if strand == "+" else (len(s) - at - 3, len(s) - begin)
                        yield (strand, *span, letters)
                    begin, letters = None, ""
                elif begin is not None or letter == "M":
                    begin = at if begin is None else begin
                    letters += letter


def made_up_pairs(spark, rng, genome):
    def read():
        at = rng.randrange(len(genome) - 40)
        part = genome[at:at + 40]
        return flip(part) if rng.random() < 0.5 else part
    data = [(f"lib{i % 2}", i, read(), read()) for i in range(30)] + [("lib0", 99, "AC", "N" * 50)]
    return data, spark.createDataFrame(data, "file_path string, record_id long, sequence string, sequence_2 string")


def kmers(s, k):
    cut = (s[i:i + k] for i in range(len(s) - k + 1))
    return [min(w, flip(w)) for w in cut if set(w) <= set("ACGT")]


def test_genbank_sequences(spark):
    text = ("LOCUS x\r\nDEFINITION  A long\r\n            name.\r\nVERSION     X.1 GI:2\r\nORIGIN      \r\n"
            "        1 acgt nNA\r\n       11 c\r\n//\r\nLOCUS y\n//\nVERSION late\nORIGIN\n 1 acgt\n")
    found = spark.createDataFrame([(text,), ("",)], "text string").select(
        F.explode(genbank.sequence_records(F.col("text"))).alias("r")).select(genbank.sequence_struct(F.col("r")).alias("c"))
    assert rows(found.select("c.*")) == sorted([("X.1", "A long name.", "acgtnNAc", 8), (None, "", "", 0)], key=repr)
