"""Cluster-family analysis of region files by their protein domain sets.

Every job starts from :func:`seqtables.plans.regions.region_domain_profiles`
(files with an empty domain set take no part) and compares files by the
Jaccard index of their domain sets, using the set classes and prefix
filtering of :mod:`seqtables.operators.similarity`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqtables.operators import features
from seqtables.operators import similarity as sim
from seqtables.plans.regions import domain_profile_rows, file_key, tree_features
from seqtables.session import materialize

NEIGHBOURS = 5
FAMILY_LINK = 0.7
# Held-out files for the class model: genome names ending in these digits.
HELD_OUT_DIGITS = ("0", "1")
# A region joins a family model when its Jaccard distance to it is at most this.
FAMILY_DISTANCE = 0.5
# Share of a family's members that must hold a domain for it to enter the family's model.
CORE_SHARE = 0.5


def _profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files with a non-empty domain set, written once for the iterative steps."""
    return materialize(domain_profile_rows(spark, tables_dir).where(F.size("domains") > 0))


def region_nearest_neighbours(spark: SparkSession, tables_dir: str, k: int = NEIGHBOURS) -> DataFrame:
    """Exact ``k`` most similar other region files per file by domain Jaccard."""
    return sim.nearest_neighbours(_profiles(spark, tables_dir), k)


def approx_region_neighbours(spark: SparkSession, tables_dir: str, k: int = NEIGHBOURS) -> DataFrame:
    """Approximate ``k`` most similar region files per file (MinHash candidates, exact scores)."""
    near = sim.minhash_neighbours(_profiles(spark, tables_dir), k)
    return near.select("file_key", "neighbour_key", F.col("jaccard").alias("jaccard_estimate"))


def family_clusters(profiles: DataFrame, link: float = FAMILY_LINK) -> DataFrame:
    """``file_key, family_key, family_size``: connected groups of files linked by ``J >= link``."""
    classes, membership = sim.set_classes(profiles, top=1)
    links = sim.threshold_links(classes, link)
    labels = sim.linked_components(classes.select(F.col("class_id").alias("node")), links)
    sized = labels.join(classes.select(F.col("class_id").alias("node"), "members"), "node")
    fam = sized.groupBy("label").agg(F.sum("members").cast("long").alias("family_size"))
    return membership.join(labels.withColumnRenamed("node", "class_id"), "class_id").join(fam, "label").select(
        "file_key", F.col("label").alias("family_key"), "family_size"
    )


def bgc_family_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gene-cluster families: files linked by domain Jaccard of at least 0.7, grouped."""
    return family_clusters(_profiles(spark, tables_dir))


def region_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: the first product of its earliest region feature."""
    feats = features.path_parts(features.with_qualifier_map(tree_features(spark, tables_dir))).where(
        F.col("feature_type") == "region"
    )
    return feats.groupBy(file_key().alias("file_key")).agg(
        F.min_by(F.get(F.col("feature_qualifiers")["product"], 0), F.col("feature_index")).alias("label")
    )


def region_class_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict held-out regions' product class from the most similar training region.

    A nearest-neighbour model: the prediction is the label of the training
    file with the highest Jaccard (ties to the smaller key); a file sharing
    no domain with any training file gets the most frequent training label.
    """
    profiles = materialize(_profiles(spark, tables_dir).join(region_labels(spark, tables_dir), "file_key", "left"))
    genome = F.split("file_key", "/").getItem(1)
    held = F.substring(genome, -1, 1).isin(list(HELD_OUT_DIGITS))
    train = profiles.where(~held & F.col("label").isNotNull())
    test = profiles.where(held)
    # the fallback label is one value, fetched once
    top = train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("n").desc(), F.col("label")).first()
    majority = F.lit(top.label if top else None).cast("string")

    both = train.select("file_key", "domains").unionByName(test.select("file_key", "domains"))
    classes, membership = sim.set_classes(both, top=1)
    train_classes = classes.join(
        membership.join(train.select("file_key"), "file_key", "left_semi").select("class_id").distinct(), "class_id"
    )
    test_classes = classes.join(membership.join(test.select("file_key"), "file_key", "left_semi")
                                .select("class_id").distinct(), "class_id")
    # training members of each class, smallest key first, with labels
    train_members = membership.join(train.select("file_key", "label"), "file_key")
    first_train = train_members.groupBy("class_id").agg(
        F.min("file_key").alias("train_key"), F.min_by("label", "file_key").alias("train_label")
    )
    # every class takes part in the domain order; only classes holding held-out files need a partner
    flagged = classes.join(test_classes.select("class_id").withColumn("held", F.lit(True)), "class_id", "left")
    pairs = sim.class_neighbours(flagged, F.when(F.col("held"), F.lit(1)).otherwise(F.lit(0)), right=train_classes)
    scored = pairs.join(first_train.withColumnRenamed("class_id", "b"), "b")
    # a test class identical to a training class is its own best match
    same = test_classes.select(F.col("class_id").alias("a")).join(
        first_train.withColumnRenamed("class_id", "a"), "a"
    ).withColumn("jaccard", F.lit(1.0))
    cands = scored.select("a", "jaccard", "train_key", "train_label").unionByName(
        same.select("a", "jaccard", "train_key", "train_label")
    )
    w = Window.partitionBy("a").orderBy(F.col("jaccard").desc(), F.col("train_key"))
    best = cands.withColumn("r", F.row_number().over(w)).where(F.col("r") == 1).select(
        F.col("a").alias("class_id"), F.col("train_label").alias("predicted")
    )
    out = test.select("file_key", F.col("label").alias("actual_product")).join(membership, "file_key")
    return out.join(best, "class_id", "left").select(
        "file_key", "actual_product", F.coalesce(F.col("predicted"), majority).alias("predicted_product")
    )


def gcf_model_assignment(spark: SparkSession, tables_dir: str, reference_dataset: str | None = None,
                         max_distance: float = FAMILY_DISTANCE) -> DataFrame:
    """Fit family models on one dataset and assign other datasets' regions to the nearest one.

    Families are the linked groups of :func:`family_clusters` within the
    reference dataset (by default the one with the most region files).  A
    family's model is its core domain set: domains held by at least half of
    its members.  A region of another dataset is assigned to the family whose
    core is nearest by Jaccard distance when that distance is at most
    ``max_distance``; otherwise its family is NULL.
    """
    profiles = _profiles(spark, tables_dir)
    if reference_dataset is None:
        top = profiles.groupBy("dataset_name").agg(F.count(F.lit(1)).alias("n")).orderBy(
            F.col("n").desc(), F.col("dataset_name")
        ).limit(1)
        ref = profiles.join(top.select("dataset_name"), "dataset_name", "left_semi")
        others = profiles.join(top.select("dataset_name"), "dataset_name", "left_anti")
    else:
        ref = profiles.where(F.col("dataset_name") == reference_dataset)
        others = profiles.where(F.col("dataset_name") != reference_dataset)
    fams = materialize(family_clusters(ref))
    held = ref.select("file_key", F.explode("domains").alias("domain")).join(fams, "file_key")
    core = held.groupBy("family_key", "family_size", "domain").agg(F.count(F.lit(1)).alias("c")).where(
        F.col("c") >= F.col("family_size") * CORE_SHARE
    ).groupBy("family_key").agg(F.array_sort(F.collect_list("domain")).alias("domains"))
    models = core.select(F.concat(F.lit("family:"), "family_key").alias("file_key"), "domains")
    both = others.select("file_key", "domains").unionByName(models)
    classes, membership = sim.set_classes(both, top=1)
    model_classes = classes.join(membership.join(models.select("file_key"), "file_key", "left_semi")
                                 .select("class_id").distinct(), "class_id")
    region_classes = classes.join(membership.join(others.select("file_key"), "file_key", "left_semi")
                                  .select("class_id").distinct(), "class_id")
    t = 1.0 - max_distance
    order = sim.token_order(classes)
    tokens = materialize(sim.ordered_tokens(classes, order))
    pairs = sim.similar_pairs(region_classes, model_classes, classes, t, tokens, tokens)
    fam_of = membership.join(models.select("file_key"), "file_key").select(
        F.col("class_id").alias("b"), F.substr("file_key", F.lit(8)).alias("family_key")
    )
    same = region_classes.select(F.col("class_id").alias("a")).join(
        model_classes.select(F.col("class_id").alias("b")), F.col("a") == F.col("b")
    ).withColumn("jaccard", F.lit(1.0))
    cands = pairs.select("a", "b", "jaccard").unionByName(same.select("a", "b", "jaccard")).join(fam_of, "b")
    w = Window.partitionBy("a").orderBy(F.col("jaccard").desc(), F.col("family_key"))
    best = cands.withColumn("r", F.row_number().over(w)).where(F.col("r") == 1).select(
        F.col("a").alias("class_id"), "family_key", (1 - F.col("jaccard")).alias("distance")
    )
    return others.select("file_key", "dataset_name").join(membership, "file_key").join(best, "class_id", "left").select(
        "file_key", "dataset_name", "family_key", F.col("distance").cast("double")
    )
