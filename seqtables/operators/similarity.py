"""Jaccard similarity between domain sets without comparing every pair.

Two ideas keep the work near-linear in the number of files:

* **Set classes.**  Files with identical domain sets form one class.  A
  class is compared once, however many files share it; inside a class every
  pair has Jaccard 1, so a file's best partners there are simply the
  smallest other keys, taken from a bounded per-class top list.
* **Prefix filtering.**  Order domains from rare to common.  If
  ``J(A, B) >= t`` then A's first ``|A| - ceil(t |A|) + 1`` domains and B's
  share a domain, so joining classes on those prefix domains only finds every
  pair with ``J >= t``.  Rare domains come first, so the join mostly touches
  short posting lists.  Searching at falling thresholds finishes each class
  as soon as enough partners are certain.

Candidates are always verified with the exact Jaccard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqtables.session import materialize

# Tolerance for t * n landing a hair above an integer in floating point.
_EPS = 1e-9
# Buckets a class's members are spread over when taking its smallest keys.
_SALT = 64


def jaccard(a: Column, b: Column) -> Column:
    """Jaccard index of two arrays of distinct values, as a double."""
    return (F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))).cast("double")


def set_classes(profiles: DataFrame, top: int = 6) -> tuple[DataFrame, DataFrame]:
    """Classes of identical domain sets and file membership.

    Returns ``classes(class_id, domains, n, members, top_keys)`` where
    ``class_id`` is the smallest member key and ``top_keys`` the ``top``
    smallest member keys, and ``membership(file_key, class_id)``.  The top
    keys come from salted buckets, so a class holding a large share of all
    files is still spread over many tasks.
    """
    p = profiles.select("file_key", "domains").where(F.size("domains") > 0)
    salted = p.withColumn("salt", F.abs(F.xxhash64("file_key")) % _SALT)
    w = Window.partitionBy("domains", "salt").orderBy("file_key")
    firsts = salted.withColumn("r", F.row_number().over(w)).where(F.col("r") <= top)
    tops = firsts.groupBy("domains").agg(F.slice(F.array_sort(F.collect_list("file_key")), 1, top).alias("top_keys"))
    sizes = p.groupBy("domains").agg(F.count(F.lit(1)).alias("members"), F.min("file_key").alias("class_id"))
    classes = sizes.join(tops, "domains").select(
        "class_id", "domains", F.size("domains").alias("n"), "members", "top_keys"
    )
    classes = materialize(classes)
    membership = p.join(classes.select("domains", "class_id"), "domains").select("file_key", "class_id")
    return classes, membership


def token_order(classes: DataFrame) -> DataFrame:
    """Per domain, the number of classes holding it (its rarity)."""
    return classes.select(F.explode("domains").alias("domain")).groupBy("domain").agg(
        F.count(F.lit(1)).alias("freq")
    )


def ordered_tokens(classes: DataFrame, order: DataFrame) -> DataFrame:
    """``class_id, n, tokens`` with tokens sorted rare-first (ties by name)."""
    exploded = classes.select("class_id", "n", F.explode("domains").alias("domain")).join(order, "domain")
    return exploded.groupBy("class_id", "n").agg(
        F.array_sort(F.collect_list(F.struct("freq", "domain"))).alias("tokens")
    )


def prefix_rows(tokens: DataFrame, t: float) -> DataFrame:
    """``class_id, n, domain`` for the prefix domains at threshold ``t``."""
    need = F.ceil(F.col("n") * F.lit(t) - F.lit(_EPS))
    plen = F.least(F.col("n"), F.col("n") - need + 1)
    return tokens.select(
        "class_id", "n", F.explode(F.slice("tokens", 1, plen)).alias("tok")
    ).select("class_id", "n", F.col("tok.domain").alias("domain"))


def similar_pairs(left: DataFrame, right: DataFrame, classes: DataFrame, t: float,
                  left_tokens: DataFrame, right_tokens: DataFrame) -> DataFrame:
    """All class pairs ``(a, b)``, a from ``left`` and b from ``right``, with ``J >= t``
    (``J > 0`` when ``t == 0``), as ``a, b, jaccard``."""
    lp = prefix_rows(left_tokens.join(left.select("class_id"), "class_id"), t).select(
        F.col("class_id").alias("a"), F.col("n").alias("na"), "domain"
    )
    rp = prefix_rows(right_tokens.join(right.select("class_id"), "class_id"), t).select(
        F.col("class_id").alias("b"), F.col("n").alias("nb"), "domain"
    )
    cand = lp.join(rp, "domain").where(F.col("a") != F.col("b"))
    if t > 0:
        cand = cand.where((F.col("nb") >= F.col("na") * t - _EPS) & (F.col("na") >= F.col("nb") * t - _EPS))
    cand = cand.select("a", "b").distinct()
    da = classes.select(F.col("class_id").alias("a"), F.col("domains").alias("da"))
    db = classes.select(F.col("class_id").alias("b"), F.col("domains").alias("db"), F.col("members").alias("mb"),
                        F.col("top_keys").alias("kb"))
    scored = cand.join(da, "a").join(db, "b").withColumn("jaccard", jaccard(F.col("da"), F.col("db")))
    keep = F.col("jaccard") >= t if t > 0 else F.col("jaccard") > 0
    return scored.where(keep).select("a", "b", "jaccard", "mb", "kb")


DEFAULT_LEVELS = (0.5, 0.2, 0.0)


def class_neighbours(classes: DataFrame, need: Column, right: DataFrame | None = None,
                     levels: tuple[float, ...] = DEFAULT_LEVELS) -> DataFrame:
    """For every class ``a``: partner classes ``b`` with ``J(a, b)``, complete down to the
    ``need``-th best partner file (files counted by class size).

    At each threshold the classes whose partners at or above it hold at least
    ``need`` files are finished; the others go on to the next, lower
    threshold.  The last level (``J > 0``) finishes everyone.  Each level's
    state is checkpointed to keep plans short.
    """
    right = classes if right is None else right
    order = token_order(classes)
    all_tokens = materialize(ordered_tokens(classes, order))
    right_tokens = all_tokens.join(right.select("class_id"), "class_id")
    remaining = classes.withColumn("need", need).where(F.col("need") > 0).select("class_id", "need")
    found = None
    for i, t in enumerate(levels):
        last = i == len(levels) - 1
        pairs = materialize(similar_pairs(remaining, right, classes, t, all_tokens, right_tokens))
        got = pairs.groupBy("a").agg(F.sum("mb").alias("files"))
        done = remaining.join(got, remaining["class_id"] == got["a"], "left").where(
            F.lit(last) | (F.coalesce(F.col("files"), F.lit(0)) >= F.col("need"))
        ).select("class_id")
        kept = pairs.join(done.withColumnRenamed("class_id", "a"), "a", "left_semi")
        found = kept if found is None else found.unionByName(kept)
        remaining = materialize(remaining.join(done, "class_id", "left_anti"))
        if last or remaining.isEmpty():
            break
    return found


def top_neighbours(classes: DataFrame, membership: DataFrame, pairs: DataFrame, k: int) -> DataFrame:
    """Per file: the ``k`` best other files by (Jaccard desc, key asc).

    Candidates of a class are its own smallest keys (Jaccard 1) and the
    smallest keys of each partner class; a file drops itself and keeps its
    first ``k``.  Rows stay linear in the number of files.
    """
    own = classes.select(F.col("class_id").alias("a"), F.explode("top_keys").alias("neighbour_key"),
                         F.lit(1.0).alias("jaccard"))
    other = pairs.select("a", F.explode(F.slice("kb", 1, k)).alias("neighbour_key"), "jaccard")
    cand = own.unionByName(other)
    wc = Window.partitionBy("a").orderBy(F.col("jaccard").desc(), F.col("neighbour_key"))
    best = cand.withColumn("r", F.row_number().over(wc)).where(F.col("r") <= k + 1).drop("r")
    per_file = membership.join(best, membership["class_id"] == best["a"]).where(
        F.col("file_key") != F.col("neighbour_key")
    )
    wf = Window.partitionBy("file_key").orderBy(F.col("jaccard").desc(), F.col("neighbour_key"))
    return per_file.withColumn("rank", F.row_number().over(wf).cast("int")).where(F.col("rank") <= k).select(
        "file_key", "rank", "neighbour_key", "jaccard"
    )


def nearest_neighbours(profiles: DataFrame, k: int = 5) -> DataFrame:
    """Exact ``k`` most similar other files per file (Jaccard > 0)."""
    classes, membership = set_classes(profiles, top=k + 1)
    need = F.greatest(F.lit(0), F.lit(k) - (F.col("members") - 1))
    pairs = class_neighbours(classes, need)
    return top_neighbours(classes, membership, pairs, k)


def minhash_neighbours(profiles: DataFrame, k: int = 5, bands: int = 16, rows: int = 2,
                       seed: int = 17) -> DataFrame:
    """Approximate ``k`` nearest files: MinHash banding proposes class pairs, which are
    then scored exactly.

    Banding finds similar pairs in one pass without threshold levels but
    rarely proposes pairs of low similarity; classes it leaves without any
    partner go to the exact prefix-filter search, so every file with a
    partner gets rows.
    """
    classes, membership = set_classes(profiles, top=k + 1)
    hashes = bands * rows

    def min_hash(i: int) -> Column:
        return F.array_min(F.transform("domains", lambda d: F.xxhash64(d, F.lit(seed + i))))

    sig = classes.select("class_id", F.array(*[min_hash(i) for i in range(hashes)]).alias("sig"))
    buckets = sig.select(
        "class_id",
        F.posexplode(F.array(*[
            F.xxhash64(*[F.get(F.col("sig"), b * rows + j) for j in range(rows)]) for b in range(bands)
        ])).alias("band", "bucket"),
    )
    left = buckets.select(F.col("class_id").alias("a"), "band", "bucket")
    right = buckets.select(F.col("class_id").alias("b"), "band", "bucket")
    cand = left.join(right, ["band", "bucket"]).where(F.col("a") != F.col("b")).select("a", "b").distinct()
    da = classes.select(F.col("class_id").alias("a"), F.col("domains").alias("da"))
    db = classes.select(F.col("class_id").alias("b"), F.col("domains").alias("db"), F.col("top_keys").alias("kb"))
    banded = cand.join(da, "a").join(db, "b").withColumn("jaccard", jaccard(F.col("da"), F.col("db")))
    banded = materialize(banded.where(F.col("jaccard") > 0).select("a", "b", "jaccard", "kb"))

    covered = banded.select(F.col("a").alias("class_id")).distinct().withColumn("covered", F.lit(True))
    flagged = classes.join(covered, "class_id", "left")
    need = F.when(F.col("covered"), F.lit(0)).otherwise(F.greatest(F.lit(0), F.lit(k) - (F.col("members") - 1)))
    rest = class_neighbours(flagged, need)
    pairs = banded.unionByName(rest.select("a", "b", "jaccard", "kb"))
    return top_neighbours(classes, membership, pairs, k)


def linked_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Connected components by minimum-label propagation: ``node, label``.

    ``nodes(node)``; ``edges(a, b)`` undirected.  Each round gives every node
    the least label among itself and its neighbours, then jumps each label to
    its own label's label, so chains shrink geometrically instead of by one
    hop per round.  Rounds go on until no label changes; labels are written
    every round.
    """
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    labels = nodes.select("node", F.col("node").alias("label"))
    while True:
        offers = both.join(labels.withColumnRenamed("node", "a"), "a").select(F.col("b").alias("node"), "label")
        spread = labels.unionByName(offers).groupBy("node").agg(F.min("label").alias("label"))
        hop = spread.alias("x").join(spread.alias("y"), F.col("x.label") == F.col("y.node")).select(
            F.col("x.node").alias("node"), F.least(F.col("x.label"), F.col("y.label")).alias("label")
        )
        new = materialize(hop)
        changed = new.join(labels.withColumnRenamed("label", "old"), "node").where(F.col("label") != F.col("old"))
        if changed.isEmpty():
            return new
        labels = new


def threshold_links(classes: DataFrame, t: float) -> DataFrame:
    """Class pairs with ``J >= t`` (each pair in both directions)."""
    order = token_order(classes)
    tokens = materialize(ordered_tokens(classes, order))
    return similar_pairs(classes, classes, classes, t, tokens, tokens).select("a", "b", "jaccard")

