"""GenBank features as rows, and the flattened feature table.

:func:`explode_features` turns a corpus of GenBank files into one row per
feature with its position in the file, key, location, qualifiers and bounds.
The feature table (kind ``feature``) keeps the dataset, genome and file name
taken from the path instead of the full path.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqtables import kinds
from seqtables.functions import genbank
from seqtables.operators import split_records
from seqtables.session import materialize


def explode_features(corpus: DataFrame) -> DataFrame:
    """``file_path, feature_index, feature_type, location, names, values, feature_start, feature_end``.

    ``feature_index`` is zero-based across the records of a file.  The
    generator runs per file row; no shuffle is involved.
    """
    return parse_features(corpus.select(
        "file_path", F.posexplode(genbank.feature_texts(F.col("text"))).alias("feature_index", "f")))


def parse_features(feats: DataFrame, *extra: str) -> DataFrame:
    """The columns of ``explode_features``, and ``extra`` ones, from feature texts ``f`` with their ``feature_index``."""
    parsed = feats.select(
        "file_path", *extra,
        F.col("feature_index").cast("long").alias("feature_index"),
        genbank.feature_type(F.col("f")).alias("feature_type"),
        genbank.feature_location(F.col("f")).alias("location"),
        genbank.qualifier_names(F.col("f")).alias("names"),
        genbank.qualifier_raw_values(F.col("f")).alias("raw_values"),
    )
    bounds = genbank.location_bounds(F.col("location"))
    return parsed.select(
        "file_path", *extra, "feature_index", "feature_type", "location", "names",
        genbank.clean_values(F.col("names"), F.col("raw_values")).alias("values"),
        bounds["start"].alias("feature_start"), bounds["end"].alias("feature_end"),
    )


def with_qualifier_map(features: DataFrame) -> DataFrame:
    """Add ``feature_qualifiers``: each qualifier name mapped to all its values in order."""
    return features.withColumn("feature_qualifiers", genbank.qualifier_map(F.col("names"), F.col("values")))


def qualifier_rows(features: DataFrame) -> DataFrame:
    """One row per qualifier value: ``file_path, feature_index, name, position, value``.

    ``position`` counts earlier values of the same name inside the feature's
    own arrays, so no shuffle is needed.
    """
    entries = F.transform(
        "names",
        lambda n, i: F.struct(
            n.alias("name"),
            F.size(F.filter(F.slice("names", 1, i), lambda m: m == n)).alias("position"),
            F.get(F.col("values"), i).alias("value"),
        ),
    )
    return features.select("file_path", "feature_index", F.explode(entries).alias("q")).select(
        "file_path", "feature_index", "q.name", F.col("q.position").cast("int").alias("position"), "q.value"
    )


def path_parts(df: DataFrame, path_col: str = "file_path") -> DataFrame:
    """Add ``dataset_name, genome_name, file_name``: the path's last three segments."""
    p = F.col(path_col)
    return df.withColumns({
        "dataset_name": genbank.path_part(p, -3),
        "genome_name": genbank.path_part(p, -2),
        "file_name": genbank.path_part(p, -1),
    })


def rejection_reason(strict: bool = False) -> Column:
    """Why a feature can't be placed: ``short_path`` or ``bad_location``; null if it can.

    A location needs numbers to give bounds.  If ``strict``, all of it must be
    in today's notation; older files hold forms such as ``(12.20)..90``.
    """
    short = F.size(F.split("file_path", "/", -1)) < 3
    placed = genbank.is_sound_location(F.col("location")) if strict else F.col("feature_start").isNotNull()
    return F.when(short, "short_path").when(~placed, "bad_location")


def feature_table(features: DataFrame, strict: bool = False) -> DataFrame:
    """The feature kind's columns, for the features that can be placed; see ``rejected_features``."""
    rows = path_parts(with_qualifier_map(features.where(rejection_reason(strict).isNull())))
    return rows.select(*[f.name for f in kinds.FEATURE_SCHEMA.fields])


def rejected_features(features: DataFrame, strict: bool = False) -> DataFrame:
    """The features that ``feature_table`` leaves out, each with its reason."""
    return features.select("file_path", "feature_index", "feature_type", "location",
                           rejection_reason(strict).alias("reason")).where(F.col("reason").isNotNull())


def _line_mark(line: Column) -> Column:
    """What a line of GenBank text starts: features (F), nothing more (E, after ``//``), another section (T) or,
    among features, one of them (S); null if it continues what is there."""
    return (F.when(line.startswith("FEATURES"), "F").when(line.startswith("//"), "E")
            .when(~line.startswith(" "), "T").when(line.rlike(r"^ {5}\S"), "S"))


def explode_big_features(blocked: DataFrame) -> DataFrame:
    """The features of big GenBank files given as blocks of lines: ``explode_features`` plus ``record_id``.

    ``blocked`` is as in :mod:`seqtables.operators.split_records`.  Only the
    lines of one feature are ever put together, so neither a file nor a record,
    such as a whole chromosome, has to fit into a row.  ``record_id`` and
    ``feature_index`` count from 0 through the whole file.
    """
    mark = _line_mark(F.col("line"))
    top = lambda m: F.when(m != "S", m)
    in_block = Window.partitionBy("file_path", "blk").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    slim = blocked.select("file_path", "blk", "pos", mark.alias("mark")).where("mark is not null")
    slim = slim.withColumn("section", F.last(top(F.col("mark")), ignorenulls=True).over(in_block))
    begins = F.col("mark") == "S"
    blocks = slim.groupBy("file_path", "blk").agg(
        F.min("pos").alias("first_start"), F.count_if(F.col("mark") == "E").alias("ends"),
        F.max_by("section", "pos").alias("section"), F.count_if(begins & (F.col("section") == "F")).alias("inside"),
        F.count_if(begins & F.col("section").isNull()).alias("leading"))
    # Blocks without any mark, inside one very long feature or sequence, have owners too.
    all_blocks = blocked.groupBy("file_path", "blk").agg(F.min("pos").alias("first_pos")).join(
        blocks, ["file_path", "blk"], "left").fillna(0, ["ends", "inside", "leading"])
    earlier = Window.partitionBy("file_path").orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda count: F.coalesce(F.sum(count).over(earlier), F.lit(0))
    summary = all_blocks.withColumn("section_before", F.last("section", ignorenulls=True).over(earlier)).withColumn(
        "features", F.col("inside") + F.when(F.col("section_before") == "F", F.col("leading")).otherwise(0))
    summary = materialize(summary.select(
        "file_path", "blk", "first_start", "section_before", before("ends").alias("records_before"),
        before("features").alias("features_before"),
        split_records.open_block(F.col("first_start").isNotNull().cast("int")).alias("open_blk")))

    so_far = Window.partitionBy("file_path", "owner").orderBy("blk", "pos").rowsBetween(Window.unboundedPreceding, 0)
    last = lambda c: F.last(c, ignorenulls=True).over(so_far)
    first = lambda name: F.first(name).over(so_far)
    lines = split_records.with_owners(blocked.select("file_path", "blk", "pos", "line"), summary).withColumn("mark", mark)
    lines = lines.withColumn("section", F.coalesce(last(top(F.col("mark"))), first("section_before")))
    numbered = lines.withColumns({
        "record_id": first("records_before") + F.sum((F.col("mark") == "E").cast("long")).over(so_far),
        "feature_index": first("features_before") - 1 + F.sum(F.when(begins & (F.col("section") == "F"), 1).otherwise(0)).over(so_far),
        "within": last(F.col("mark")),
    }).where("section = 'F' and within = 'S'")
    parts = F.array_sort(F.collect_list(F.struct("blk", "pos", F.regexp_replace("line", r"\r\z", "").alias("line"))))
    texts = numbered.groupBy("file_path", "owner", "record_id", "feature_index").agg(
        F.array_join(F.transform(parts, lambda p: p["line"]), "\n").alias("f"))
    return parse_features(texts, "record_id")


def region_file_pattern(root: str) -> str:
    """Java regex for ``<root>/<dataset>/<genome>/*.region*.gbk`` (case-sensitive)."""
    return r"\A" + re.escape(root.rstrip("/")) + r"/[^/]+/[^/]+/[^/]*\.region[^/]*\.gbk\z"


def region_file_glob(root: str) -> str:
    """Hadoop glob selecting the same files on storage."""
    return f"{root.rstrip('/')}/*/*/*.region*.gbk"


def select_region_files(files: DataFrame, root: str, path_col: str = "file_path") -> DataFrame:
    """Rows whose path is a region file exactly three levels under ``root``.

    The prefix test reaches the Parquet scan as a pushed filter; the pattern
    then decides exactly.
    """
    path = F.col(path_col)
    return files.where(path.startswith(root.rstrip("/") + "/") & path.rlike(region_file_pattern(root)))
