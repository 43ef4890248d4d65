"""Gene-cluster annotation jobs: region files to the feature table and its summaries.

Inputs in the tables folder:

* ``region_files``    one row per file of an annotation results tree (``file_path``, ``content``)
* ``region_bundles``  bundle texts packing region files (``part_path``, ``content``)

The results tree is ``<root>/<dataset>/<genome>/<contig>.regionNNN.gbk``;
only files of exactly that shape are region files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqtables import kinds
from seqtables.functions import genbank
from seqtables.operators import features, region_stats, validate
from seqtables.plans.files import store_features
from seqtables.plans.tables import read_table
from seqtables.session import scratch_path
from seqtables.sources import bundles, corpus

RESULTS_ROOT = "/data/bgc/results"


def scan_region_tree(spark: SparkSession, tables_dir: str, root: str = RESULTS_ROOT) -> DataFrame:
    """Region files of the results tree (exactly ``<root>/<dataset>/<genome>/*.region*.gbk``), read whole."""
    files = read_table(spark, tables_dir, "region_files").select("file_path", "content")
    return features.select_region_files(files, root)


def scan_region_bundle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per entry packed in the region bundle table; repeated entries kept."""
    packed = bundles.unpack_entries(read_table(spark, tables_dir, "region_bundles"),
                                    marker=bundles.REGION_BUNDLE_MARKER, drop_last=False)
    return packed.select("file_path", F.col("text").alias("content"))


def region_path_parts(spark: SparkSession, tables_dir: str, root: str = RESULTS_ROOT) -> DataFrame:
    """Dataset, genome and file name of every region file of the tree."""
    tree = scan_region_tree(spark, tables_dir, root).select("file_path")
    return features.path_parts(tree)


def tree_features(spark: SparkSession, tables_dir: str, root: str = RESULTS_ROOT) -> DataFrame:
    """Every feature of every region file, with position and parsed qualifiers."""
    return features.explode_features(corpus.corpus_from_table(scan_region_tree(spark, tables_dir, root)))


def explode_gbk_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per feature of every region file: type, bounds and number of qualifier values."""
    f = tree_features(spark, tables_dir)
    return f.select("file_path", "feature_index", "feature_type", "feature_start", "feature_end",
                    F.size("values").cast("long").alias("qualifier_count"))


def feature_qualifier_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per qualifier value of every feature, with its position among that name's values."""
    return features.qualifier_rows(tree_features(spark, tables_dir))


def feature_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location text and outer zero-based bounds of every feature."""
    f = tree_features(spark, tables_dir)
    return f.select("file_path", "feature_index", "location", "feature_start", "feature_end")


def feature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table, lazily (nothing written)."""
    return features.feature_table(tree_features(spark, tables_dir))


def region_features(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                    num_partitions: int = -1) -> DataFrame:
    """Write the feature table of the results tree as tagged Parquet and read it back."""
    out = out_path or scratch_path(spark, "region_features")
    return store_features(tree_features(spark, tables_dir), out, num_partitions)


def region_bundle_features(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                           num_partitions: int = -1) -> DataFrame:
    """Feature table of bundled region files; repeated entries count each time."""
    packed = corpus.corpus_from_table(scan_region_bundle(spark, tables_dir))
    out = out_path or scratch_path(spark, "region_bundle_features")
    return store_features(features.explode_features(packed), out, num_partitions)


def quarantine_region_features(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Store the features of region files from other groups; returns those set aside, each with its reason."""
    out = out_path or scratch_path(spark, "uploaded_features")
    store_features(features.explode_features(corpus.corpus_from_table(
        read_table(spark, tables_dir, "region_uploads"))), out, strict=True)
    return spark.read.parquet(f"{out}_rejects")


def region_product_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset, how often two product classes share one hybrid region."""
    return region_stats.product_pairs(feature_rows(spark, tables_dir))


def feature_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset, genome and feature type: features and distinct region files holding them."""
    return region_stats.type_counts(feature_rows(spark, tables_dir))


def region_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset and product class: region features listing it and distinct genomes."""
    return region_stats.products_per_dataset(feature_rows(spark, tables_dir))


def edge_region_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset: regions, those on a contig edge, and their share."""
    return region_stats.edge_share(feature_rows(spark, tables_dir))


def cds_per_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region feature: CDS of the same file inside its bounds, and the biosynthetic ones.

    A file is one row, so its regions meet its CDS there: one scan, no shuffle.
    """
    def parsed(feature: Column) -> Column:
        names = genbank.qualifier_names(feature)
        values = genbank.clean_values(names, genbank.qualifier_raw_values(feature))
        marks = F.zip_with(names, values, lambda n, v: (n == "gene_kind") & (v == "biosynthetic"))
        return F.struct(genbank.feature_type(feature).alias("type"), F.exists(marks, lambda m: m).alias("biosynthetic"),
                        genbank.location_bounds(genbank.feature_location(feature)).alias("at"))

    wanted = F.filter(genbank.feature_texts(F.col("content")), lambda f: genbank.feature_type(f).isin("region", "CDS"))
    files = scan_region_tree(spark, tables_dir).select("file_path", F.transform(wanted, parsed).alias("found"))
    rows = files.select("file_path", "found", F.explode(F.filter("found", lambda f: f["type"] == "region")).alias("region"))
    region = F.col("region.at")
    inside = F.filter("found", lambda f: (f["type"] == "CDS") & (f["at"]["start"] >= region["start"]) & (
        f["at"]["end"] <= region["end"]))
    counted = features.path_parts(rows.where(region["start"].isNotNull()).withColumn("inside", inside))
    return counted.select(
        "dataset_name", "genome_name", "file_name",
        region["start"].alias("region_start"), region["end"].alias("region_end"),
        F.size("inside").cast("long").alias("cds_total"),
        F.size(F.filter("inside", lambda f: f["biosynthetic"])).cast("long").alias("cds_biosynthetic"),
    )


def cds_translation_proteins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CDS translations as a protein table with each row's validity."""
    f = features.with_qualifier_map(tree_features(spark, tables_dir))
    q = F.col("feature_qualifiers")
    prot = f.where((F.col("feature_type") == "CDS") & q["translation"].isNotNull()).select(
        F.get(q["locus_tag"], 0).alias("seq_id"),
        F.coalesce(F.get(q["product"], 0), F.lit("")).alias("desc"),
        F.get(q["translation"], 0).alias("sequence"),
        F.length(F.get(q["translation"], 0)).cast("long").alias("length"),
        F.col("feature_index").alias("record_id"),
        "file_path",
    )
    return validate.with_validity(prot, kinds.PROTEIN)


file_key = region_stats.file_key


def domain_profile_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region file: ``file_key, dataset_name, domains, domain_features``."""
    return region_stats.domain_profiles(feature_rows(spark, tables_dir))


def region_domain_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region file: its sorted set of PFAM domain names and its PFAM feature count."""
    return domain_profile_rows(spark, tables_dir).select("file_key", "domains", "domain_features")


def domain_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset and domain: region files whose domain set holds it, and the dataset's files."""
    return region_stats.domain_frequency(domain_profile_rows(spark, tables_dir))


# Region file selection and path parts stated in SQL (DuckDB dialect).
SCAN_REGION_TREE_SQL = """
SELECT file_path, content FROM region_files
WHERE regexp_full_match(file_path, '/data/bgc/results/[^/]+/[^/]+/[^/]*\\.region[^/]*\\.gbk')
"""
REGION_PATH_PARTS_SQL = f"""
SELECT file_path, split_part(file_path, '/', -3) AS dataset_name, split_part(file_path, '/', -2) AS genome_name,
       split_part(file_path, '/', -1) AS file_name
FROM ({SCAN_REGION_TREE_SQL})
"""


def region_gene_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset and CDS gene kind (biosynthetic, transport, ...): CDS count and region files.

    A CDS without a ``gene_kind`` qualifier counts under 'unannotated'.
    """
    return region_stats.gene_kinds(feature_rows(spark, tables_dir))
