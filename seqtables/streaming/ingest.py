"""Restartable ingestion of arriving files with Structured Streaming.

Each job reads a stream of arriving files (``file_path`` and ``text``, or a
folder listing), turns every micro-batch into table rows with the same batch
operators as the batch jobs, and appends them to a Parquet table.

Exactly-once rests on two facts:

* The stream's checkpoint records which source files each micro-batch
  holds, so after a stop or crash the query resumes with the next files.
* ``foreachBatch`` writes micro-batch ``k`` to its own partition folder
  ``ingest_batch=k`` with overwrite.  A batch replayed after a crash
  replaces its own output and nothing else.

Paths seen in earlier batches are recorded in ``<table>/_ingested_paths``
and anti-joined away, so a path that arrives again adds nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seqtables.operators import features, records, storage
from seqtables.sources import corpus, manifest

BATCH_COLUMN = "ingest_batch"
SEEN_PATHS = "_ingested_paths"


def stream_whole_files(spark: SparkSession, folder: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Stream of ``file_path, text`` for files landing in a folder, oldest first."""
    df = (
        spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger)
        .text(folder, wholetext=True)
    )
    return df.select(corpus.decoded_file_path().alias("file_path"), F.col("value").alias("text"))


def stream_listing(spark: SparkSession, folder: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Stream of ``path, length, modification_time`` for files landing in a folder."""
    df = spark.readStream.format("binaryFile").option("maxFilesPerTrigger", max_files_per_trigger).load(folder)
    return df.select("path", "length", "modification_time")


def _seen_paths(spark: SparkSession, table_path: str, batch_id: int, key: str) -> DataFrame | None:
    """Paths ingested by earlier batches, or ``None`` before the first batch is written."""
    if not storage.path_exists(spark, f"{table_path}/{SEEN_PATHS}"):
        return None
    seen = spark.read.parquet(f"{table_path}/{SEEN_PATHS}")
    return seen.where(F.col(BATCH_COLUMN) < batch_id).select(key)


def _append_new(transform: Callable[[DataFrame], DataFrame], table_path: str, key: str):
    """foreachBatch body: drop paths seen before, transform, write this batch's partition."""

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = batch.dropDuplicates([key])
        seen = _seen_paths(spark, table_path, batch_id, key)
        if seen is not None:
            fresh = fresh.join(seen, key, "left_anti")
        fresh = fresh.persist()
        try:
            transform(fresh).write.mode("overwrite").parquet(f"{table_path}/{BATCH_COLUMN}={batch_id}")
            fresh.select(key).write.mode("overwrite").parquet(
                f"{table_path}/{SEEN_PATHS}/{BATCH_COLUMN}={batch_id}"
            )
        finally:
            fresh.unpersist()

    return run


def start_ingest(stream: DataFrame, transform: Callable[[DataFrame], DataFrame], table_path: str,
                 checkpoint_path: str, key: str = "file_path", available_now: bool = True) -> StreamingQuery:
    """Start appending ``transform`` of every newly arrived file to ``table_path``."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(
        _append_new(transform, table_path, key)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """The ingested table without its batch column."""
    return spark.read.parquet(table_path).drop(BATCH_COLUMN)


def fastq_reads(files: DataFrame) -> DataFrame:
    """Read rows of arrived FASTQ files (``file_path, text``)."""
    return records.load_corpus(files.select("file_path", "text"), records.FASTQ)


def region_feature_rows(root: str) -> Callable[[DataFrame], DataFrame]:
    """Batch transform: feature-table rows of the region files among arrived files."""
    def transform(files: DataFrame) -> DataFrame:
        chosen = features.select_region_files(files.select("file_path", "text"), root)
        return features.feature_table(features.explode_features(chosen))

    return transform


def manifest_rows(folder: str, output_root: str) -> Callable[[DataFrame], DataFrame]:
    """Batch transform: manifest rows of arrived genome files."""
    def transform(listing: DataFrame) -> DataFrame:
        return manifest.genome_manifest(listing, folder, output_root)

    return transform


def ingest_fastq(stream: DataFrame, table_path: str, checkpoint_path: str, **kw) -> StreamingQuery:
    """Append decoded reads of arriving FASTQ files to ``table_path``."""
    return start_ingest(stream, fastq_reads, table_path, checkpoint_path, **kw)


def ingest_regions(stream: DataFrame, table_path: str, checkpoint_path: str, root: str, **kw) -> StreamingQuery:
    """Append feature-table rows of arriving region files under ``root`` to ``table_path``."""
    return start_ingest(stream, region_feature_rows(root), table_path, checkpoint_path, **kw)


def watch_genome_drops(stream: DataFrame, table_path: str, checkpoint_path: str, folder: str,
                       output_root: str, **kw) -> StreamingQuery:
    """Keep the genome manifest of a drop folder up to date as files land."""
    return start_ingest(stream, manifest_rows(folder, output_root), table_path, checkpoint_path, key="path", **kw)
