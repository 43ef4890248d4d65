"""Summaries of a feature table (kind ``feature``).

Each operator takes the flattened feature table (for example the one stored
by the region feature job) and returns a small summary.  Grouping keys are
datasets, genomes, products or domains; all aggregations are partial before
their shuffle, so a dataset holding half of all genomes is spread over every
task that reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def file_key() -> Column:
    """``dataset/genome/file`` key of a region file."""
    return F.concat_ws("/", "dataset_name", "genome_name", "file_name")


def _regions(features: DataFrame) -> DataFrame:
    return features.where(F.col("feature_type") == "region")


def product_pairs(features: DataFrame) -> DataFrame:
    """Per dataset and pair of different products: region features that list both."""
    products = F.array_sort(F.array_distinct(F.col("feature_qualifiers")["product"]))
    regions = _regions(features).select("dataset_name", products.alias("products"))
    pairs = F.flatten(F.transform("products", lambda a, i: F.transform(
        F.slice("products", i + 2, F.size("products")), lambda b: F.struct(a.alias("product_a"), b.alias("product_b")))))
    return regions.select("dataset_name", F.explode(pairs).alias("pair")).groupBy(
        "dataset_name", "pair.product_a", "pair.product_b").agg(F.count(F.lit(1)).alias("regions"))


def products_per_dataset(features: DataFrame) -> DataFrame:
    """Per dataset and product class: region features listing it and distinct genomes."""
    regions = _regions(features).select(
        "dataset_name", "genome_name",
        F.explode(F.array_distinct(F.col("feature_qualifiers")["product"])).alias("product"),
    )
    return regions.groupBy("dataset_name", "product").agg(
        F.count(F.lit(1)).alias("regions"), F.countDistinct("genome_name").alias("genomes")
    )


def edge_share(features: DataFrame) -> DataFrame:
    """Per dataset: regions, those whose first ``contig_edge`` value is 'True', and their share."""
    edge = F.coalesce(F.get(F.col("feature_qualifiers")["contig_edge"], 0) == "True", F.lit(False))
    return (
        _regions(features)
        .groupBy("dataset_name")
        .agg(F.count(F.lit(1)).alias("regions"), F.count_if(edge).alias("edge_regions"))
        .withColumn("share", F.col("edge_regions").cast("double") / F.col("regions"))
    )


def type_counts(features: DataFrame) -> DataFrame:
    """Per dataset, genome and feature type: features and distinct region files holding them."""
    return features.groupBy("dataset_name", "genome_name", "feature_type").agg(
        F.count(F.lit(1)).alias("features"),
        F.countDistinct("file_name").alias("region_files"),
    )


def gene_kinds(features: DataFrame) -> DataFrame:
    """Per dataset and CDS gene kind: CDS count and region files ('unannotated' when absent)."""
    cds = features.where(F.col("feature_type") == "CDS")
    kind = F.coalesce(F.get(F.col("feature_qualifiers")["gene_kind"], 0), F.lit("unannotated"))
    return cds.groupBy("dataset_name", kind.alias("gene_kind")).agg(
        F.count(F.lit(1)).alias("cds"),
        F.countDistinct("genome_name", "file_name").alias("region_files"),
    )


def domain_profiles(features: DataFrame) -> DataFrame:
    """Per region file: ``file_key, dataset_name, domains, domain_features``.

    ``domains`` is the sorted set of ``domain`` values over its PFAM_domain
    features (empty when none); ``domain_features`` counts those features.
    The set per file is bounded by the domain vocabulary.
    """
    pfam = F.col("feature_type") == "PFAM_domain"
    doms = F.when(pfam, F.col("feature_qualifiers")["domain"])
    exploded = features.select(
        "dataset_name", "genome_name", "file_name", pfam.alias("pfam"), F.posexplode_outer(doms).alias("pos", "domain")
    )
    return exploded.groupBy(file_key().alias("file_key"), "dataset_name").agg(
        F.array_sort(F.collect_set("domain")).alias("domains"),
        F.count_if(F.col("pfam") & (F.coalesce(F.col("pos"), F.lit(0)) == 0)).alias("domain_features"),
    )


def domain_frequency(profiles: DataFrame) -> DataFrame:
    """Per dataset and domain: files whose domain set holds it, and the dataset's files."""
    per_dataset = profiles.groupBy("dataset_name").agg(F.count(F.lit(1)).alias("dataset_files"))
    counts = profiles.select("dataset_name", F.explode("domains").alias("domain")).groupBy(
        "dataset_name", "domain"
    ).agg(F.count(F.lit(1)).alias("files"))
    return counts.join(per_dataset, "dataset_name").select("dataset_name", "domain", "files", "dataset_files")
