"""Tagged Parquet storage, staging and stage reuse.

A stored table records its kind name and schema inside the Parquet data, as
metadata on its first column.  Spark keeps field metadata in the Parquet
footer, so the tag travels with the files to any storage system and survives
zero-row tables.  Loading checks the tag and the column names, order and
types before any row is read.
"""

from __future__ import annotations

import json

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqtables.errors import KindMismatchError, MissingKindTagError, StageMismatchError
from seqtables.kinds import Kind, conform
from seqtables.session import scratch_path

KIND_TAG = "seqtables.kind"
SCHEMA_TAG = "seqtables.schema"
REQUESTED_PATHS = "_requested_paths"


def tag(df: DataFrame, kind: Kind) -> DataFrame:
    """Attach the kind tag to the first column (no data moves)."""
    first = df.columns[0]
    meta = dict(df.schema[first].metadata)
    meta[KIND_TAG] = kind.name
    meta[SCHEMA_TAG] = json.dumps(df.schema.jsonValue())
    return df.withMetadata(first, meta)


def kind_of(df: DataFrame) -> str | None:
    """Kind name recorded on a DataFrame, if any."""
    if not df.columns:
        return None
    return df.schema[df.columns[0]].metadata.get(KIND_TAG)


def store_table(df: DataFrame, kind: Kind, path: str, num_partitions: int = -1) -> None:
    """Write ``df`` as Parquet tagged with ``kind``; an existing path fails untouched.

    A positive ``num_partitions`` rebalances into that many files first.
    """
    conform(df, kind)
    out = tag(df, kind)
    if num_partitions > 0:
        out = out.repartition(num_partitions)
    out.write.mode("errorifexists").parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether any file or folder exists at ``path`` on its storage system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder on its storage system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def load_table(spark: SparkSession, path: str, kind: Kind, num_partitions: int = -1,
               adopt: bool = False) -> DataFrame:
    """Read a stored table as ``kind``.

    Raises :class:`MissingKindTagError` on untagged Parquet unless ``adopt``
    is set, :class:`KindMismatchError` when another kind is recorded and
    :class:`~seqtables.errors.SchemaMismatchError` when the columns differ.
    The file's own schema is read first, so missing columns are reported
    rather than filled with NULL.
    """
    df = spark.read.parquet(path)
    recorded = kind_of(df)
    if recorded is None and not adopt:
        raise MissingKindTagError(f"no kind tag in {path}; adopt it explicitly after a schema check")
    if recorded is not None and recorded != kind.name:
        raise KindMismatchError(f"{path} holds a '{recorded}' table, not '{kind.name}'")
    conform(df, kind)
    if num_partitions > 0:
        df = df.repartition(num_partitions)
    return df


def adopt_table(spark: SparkSession, path: str, kind: Kind) -> DataFrame:
    """Accept untagged Parquet as ``kind`` after a schema check, tagged in memory."""
    return tag(load_table(spark, path, kind, adopt=True), kind)


def repartition_table(df: DataFrame, num_partitions: int) -> DataFrame:
    """Exactly ``num_partitions`` partitions when positive; otherwise unchanged."""
    return df.repartition(num_partitions) if num_partitions > 0 else df


def stage(df: DataFrame, kind: Kind, cache: bool = False, path: str | None = None) -> DataFrame:
    """Materialise a scan once so later queries reuse it.

    ``cache`` keeps it in executor memory (spilling to disk), ``path`` writes
    a tagged Parquet stage and reads it back; both may be chosen.  Choosing
    neither, or a stage path that exists, fails.
    """
    if not cache and not path:
        raise ValueError("choose cache, a stage path, or both")
    spark = df.sparkSession
    if path and path_exists(spark, path):
        raise FileExistsError(f"stage path exists: {path}")
    if path:
        store_table(df, kind, path)
        df = load_table(spark, path, kind)
    if cache:
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        df.count()
    return df


def source_files(df: DataFrame) -> DataFrame:
    """Distinct source paths of a table with their row counts."""
    return df.groupBy("file_path").agg(F.count(F.lit(1)).alias("reads"))


def diff_paths(requested: DataFrame, staged: DataFrame) -> DataFrame:
    """Paths in exactly one of two single-column (``file_path``) sets, with their side.

    ``missing``: requested but not staged; ``extra``: staged but not requested.
    """
    req = requested.select("file_path").distinct().withColumn("r", F.lit(True))
    stg = staged.select("file_path").distinct().withColumn("s", F.lit(True))
    both = req.join(stg, "file_path", "full_outer")
    return both.where(F.col("r").isNull() | F.col("s").isNull()).select(
        "file_path", F.when(F.col("s").isNull(), F.lit("missing")).otherwise(F.lit("extra")).alias("side")
    )


def write_requested_paths(spark: SparkSession, stage_path: str, paths: list[str]) -> None:
    """Record the requested source paths beside a stage (hidden from its readers)."""
    spark.createDataFrame([(p,) for p in sorted(set(paths))], "file_path string").coalesce(1).write.mode(
        "errorifexists"
    ).parquet(f"{stage_path}/{REQUESTED_PATHS}")


def read_requested_paths(spark: SparkSession, stage_path: str) -> DataFrame:
    """The source paths recorded beside a stage."""
    return spark.read.parquet(f"{stage_path}/{REQUESTED_PATHS}")


def reuse_stage(spark: SparkSession, stage_path: str, requested: list[str] | DataFrame, kind: Kind) -> DataFrame | None:
    """The stage's rows when it records exactly the requested paths.

    ``requested`` is a list of paths or a one-column (``file_path``)
    DataFrame.  Returns ``None`` when there is no stage; raises
    :class:`StageMismatchError` naming missing and extra paths when the sets
    differ.  Only paths are compared: changed file contents go unnoticed.
    """
    if not path_exists(spark, stage_path):
        return None
    if not path_exists(spark, f"{stage_path}/{REQUESTED_PATHS}"):
        raise StageMismatchError([], [], f"{stage_path} holds no record of its source paths, so its load never finished; choose another path")
    recorded = read_requested_paths(spark, stage_path)
    if isinstance(requested, DataFrame):
        want = requested.select("file_path")
    else:
        want = spark.createDataFrame([(p,) for p in set(requested)], "file_path string")
    diff = diff_paths(want, recorded)
    if isinstance(requested, DataFrame):
        # Such a set may be too large to name here: the difference becomes a table.
        if not diff.isEmpty():
            table = scratch_path(spark, "stage_difference")
            diff.write.parquet(table)
            counts = {r.side: r["count"] for r in spark.read.parquet(table).groupBy("side").count().collect()}
            raise StageMismatchError([], [], (
                f"stage does not match the requested files: {counts.get('missing', 0)} missing, "
                f"{counts.get('extra', 0)} extra, all listed in {table}"))
    elif named := diff.collect():
        raise StageMismatchError(
            [r.file_path for r in named if r.side == "missing"], [r.file_path for r in named if r.side == "extra"]
        )
    return load_table(spark, stage_path, kind)
