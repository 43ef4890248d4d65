"""Genome manifests: which files of a drop folder an annotation run should process."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# File name extensions an annotation run accepts (case-sensitive).
GENOME_EXTENSIONS = ("gbff", "gb", "gbk", "fasta", "faa", "fa")


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """``path, length, modification_time`` of files in a folder, without reading contents.

    The ``binaryFile`` source lists the files; selecting no ``content``
    keeps the scan to metadata.
    """
    df = spark.read.format("binaryFile").load(folder)
    return df.select("path", "length", "modification_time")


def genome_manifest(listing: DataFrame, folder: str, output_root: str,
                    extensions: tuple[str, ...] = GENOME_EXTENSIONS) -> DataFrame:
    """``path, stem, output_path`` of non-empty files directly in ``folder``
    whose last extension is accepted."""
    prefix = folder.rstrip("/") + "/"
    name = F.substr(F.col("path"), F.lit(len(prefix) + 1))
    ext = F.regexp_extract(name, r"\.([^.]*)\z", 1)
    stem = F.regexp_extract(name, r"\A(.*)\.[^.]*\z", 1)
    in_folder = F.col("path").rlike(r"\A" + re.escape(prefix) + r"[^/]+\z")
    rows = listing.where(
        F.col("path").startswith(prefix) & (F.col("length") > 0)
        & in_folder & (F.instr(name, ".") > 0) & ext.isin(list(extensions))
    )
    return rows.select("path", stem.alias("stem"), F.concat(F.lit(output_root.rstrip("/") + "/"), stem).alias("output_path"))
