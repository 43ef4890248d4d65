"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and works on all documents that
the one before it kept:

1. drop texts that fail the quality rules
2. keep one document of each group of near duplicates
3. mask secrets inside the texts
4. mix the sources to their target weights, repeating documents where needed
5. pack the token sequences of what is left

All but the last return the columns of ``documents``.  Null and empty texts go
in the first stage; an empty table gives an empty result at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqtables.llm import ngram_join, quality_rules, secret_scan, sequence_packing, source_mixing
from seqtables.plans.tables import read_table
from seqtables.session import materialize


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents whose text passes every quality rule."""
    return quality_rules.keep_passing(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document of smallest id from every group of near duplicates."""
    return ngram_join.keep_one_of_each(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mark."""
    return secret_scan.mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents drawn so that each source has its target share of the words; some occur several times."""
    return source_mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens."""
    return sequence_packing.pack_documents(docs)


STAGES = [
    ("quality_rules", keep_good_texts),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in order over the ``documents`` table; each result but the last is written and reread."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, tables_dir))
    return STAGES[-1][1](spark, docs, tables_dir)
