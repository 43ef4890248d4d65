"""Nearest neighbours by inner product: inverted lists with an adaptive dimension scan.

Vectors gain one coordinate that gives all the same length, so the largest
inner product is the smallest distance.  A random rotation spreads every
difference evenly over the coordinates; the distance over the first few then
estimates the whole, with a known error.  Vectors lie in lists around
centroids.  A query visits its nearest lists and scans them column block by
column block: after each, a hypothesis test drops the candidates whose partial
distance already shows that they are too far.

A query starts with the distance of a close neighbour in the sample, which no
true neighbour exceeds, so most lists have nothing to report.

Only the centroids, that first bound and the number of lists to visit come from a bounded sample.
Every vector is indexed, and scores are inner products of the original vectors.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqtables.plans.tables import read_table
from seqtables.session import materialize

NEIGHBOURS = 20
SAMPLE = 20_000
TARGET_RECALL = 0.97
# Rows of a list on average, unless the sample is too small to place that many centroids.
LIST_ROWS = 1_000
COLUMNS_PER_STEP = 16
# Standard errors by which a partial distance must exceed the best ones for a candidate to be dropped.
CONFIDENCE = 2.5
# The first bound admits this many times the neighbours asked for, so that the scan may miss some.
SPARE = 3
# Rows of a list, and of its queries, that one task compares.
BLOCK_ROWS = 16_384


class Index(NamedTuple):
    """Rotation, list centroids and sample (both rotated), squared common length, number of lists to visit."""

    rotation: np.ndarray
    centroids: np.ndarray
    sample: np.ndarray
    square: float
    visits: int

    def place(self, vectors: np.ndarray, stored: bool) -> np.ndarray:
        """Vectors in the rotated space; stored ones get the coordinate that evens out their length."""
        extra = np.maximum(self.square - np.einsum("ij,ij->i", vectors, vectors), 0.0) ** 0.5 * stored
        return (np.column_stack([vectors, extra]) @ self.rotation).astype(np.float32)

    def nearest_lists(self, placed: np.ndarray, n: int) -> np.ndarray:
        distance = (self.centroids**2).sum(1) - 2 * placed @ self.centroids.T
        return np.argpartition(distance, n - 1, axis=1)[:, :n] if n < len(self.centroids) else np.tile(
            np.arange(len(self.centroids)), (len(placed), 1))

    def bounds(self, asked: np.ndarray, lists: np.ndarray, k: int) -> np.ndarray:
        """Per query, a squared distance within which its ``lists`` hold ``k`` vectors; infinite if the sample has fewer."""
        if len(self.sample) < k:
            return np.full(len(asked), np.inf)
        square, owner = (self.sample**2).sum(1), self.nearest_lists(self.sample, 1)[:, 0]
        parts = []
        for at in range(0, len(asked), 256):
            part = asked[at : at + 256]
            visited = np.zeros((len(part), len(self.centroids)), bool)
            np.put_along_axis(visited, lists[at : at + 256], True, axis=1)
            distance = np.where(visited[:, owner], square - 2 * part @ self.sample.T, np.inf)
            parts.append(np.partition(distance, k - 1, axis=1)[:, k - 1] + (part**2).sum(1))
        # Single precision may be off by a little of the vectors' own length.
        return np.maximum(np.concatenate(parts), 0.0) + 1e-5 * self.square


def matrix(column: pa.ChunkedArray | pa.Array, d: int) -> np.ndarray:
    """A list column as a matrix of doubles."""
    parts = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    return np.concatenate([np.zeros(0), *(p.flatten().to_numpy(zero_copy_only=False) for p in parts)]).reshape(-1, d)


def train(sample: np.ndarray, rows: int, square: float, k: int, seed: int = 3) -> Index:
    """Centroids by k-means on the sample, and as many visits as give the target recall there."""
    rng = np.random.default_rng(seed)
    d = sample.shape[1] + 1
    rotation = np.linalg.qr(rng.normal(size=(d, d)))[0]
    index = Index(rotation, np.zeros((1, d), np.float32), np.zeros((0, d), np.float32), square, 1)
    placed = index.place(sample, True)
    lists = max(1, min(len(sample) // 40, rows // LIST_ROWS))
    centroids = placed[rng.choice(len(placed), lists, replace=False)]
    for _ in range(10):
        own = index._replace(centroids=centroids).nearest_lists(placed, 1)[:, 0]
        size = np.bincount(own, minlength=lists)
        for column in range(d):
            mean = np.bincount(own, placed[:, column], lists) / np.maximum(size, 1)
            centroids[:, column] = np.where(size > 0, mean, centroids[:, column])
    index = index._replace(centroids=centroids, sample=placed)

    own = index.nearest_lists(placed, 1)[:, 0]
    asked = sample[rng.choice(len(sample), min(500, len(sample)), replace=False)]
    k = min(k, len(sample))
    best = np.argpartition(-(asked @ sample.T), k - 1, axis=1)[:, :k]
    distance = (centroids**2).sum(1) - 2 * index.place(asked, False) @ centroids.T
    rank = np.argsort(np.argsort(distance, axis=1), axis=1)
    needed = np.sort(np.take_along_axis(rank, own[best], axis=1).ravel())
    return index._replace(visits=int(needed[math.ceil(TARGET_RECALL * len(needed)) - 1]) + 1)


def scan(stored: np.ndarray, asked: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """Per query, the rows of ``stored`` that the adaptive scan finds within the query's bound; both are rotated."""
    d = stored.shape[1]
    first = slice(0, COLUMNS_PER_STEP)
    partial = (stored[:, first] ** 2).sum(1) - 2 * asked[:, first] @ stored[:, first].T + (
        asked[:, first] ** 2).sum(1)[:, None]
    found = []
    for query, distance, bound in zip(asked, partial, bounds):
        left = np.arange(len(stored))
        for seen in range(COLUMNS_PER_STEP, d, COLUMNS_PER_STEP):
            keep = np.flatnonzero(distance <= bound * min(1.0, seen / d * (1 + CONFIDENCE / math.sqrt(seen)) ** 2))
            left = left[keep]
            block = slice(seen, seen + COLUMNS_PER_STEP)
            distance = distance[keep] + ((stored[left, block] - query[block]) ** 2).sum(1)
        found.append(left[distance <= bound])
    return found


def usable(vector: Column) -> Column:
    """Whether a vector can take part: neither null nor zero, and all its components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` nearest other rows of every query row: ``query_id, rank, vec_id, score``.

    ``vectors`` holds ``vec_id, embedding``; vectors that are not ``usable``,
    or not of the most frequent length, take no part.  Ties go to the smaller
    ``vec_id``; fewer candidates than ``k`` are all returned.

    Of equal vectors only the ``k + 1`` with the smallest ids can be among
    anyone's nearest, so only those are indexed as candidates, and equal
    queries are searched once.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    schema = "query_id long, rank int, vec_id long, score double"
    lengths = rows.groupBy(F.size("embedding").alias("d")).count().orderBy(F.desc("count"), "d").first()
    if lengths is None:
        return spark.createDataFrame([], schema)
    d = lengths["d"]
    rows = rows.where(F.size("embedding") == d)
    same = Window.partitionBy("embedding").orderBy("vec_id")
    stored = materialize(rows.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1).drop("copy"))
    queries = rows.where(is_query)
    searched = materialize(queries.groupBy("embedding").agg(F.min("vec_id").alias("search")))

    square = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x)
    total = stored.agg(F.count(F.lit(1)).alias("n"), F.max(square).alias("square")).first()
    sample = stored.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toArrow()
    index = train(matrix(sample["embedding"], d), total["n"], total["square"], k)

    def listed(n: int, is_stored: bool):
        def run(batches):
            for batch in batches:
                if batch.num_rows:
                    placed = index.place(matrix(batch.column(1), d), is_stored)
                    lists = index.nearest_lists(placed, n)
                    bounds = np.zeros(len(placed)) if is_stored else index.bounds(placed, lists, SPARE * (k + 1))
                    offsets = pa.array(np.arange(len(lists) + 1, dtype=np.int32) * n)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0), batch.column(1), pa.array(bounds.astype(float)),
                         pa.ListArray.from_arrays(offsets, pa.array(lists.ravel().astype(np.int32)))],
                        ["id", "embedding", "bound", "lists"])
        return run

    shape = "id long, embedding array<double>, bound double, lists array<int>"
    left = stored.select("vec_id", "embedding").mapInArrow(listed(1, True), shape)
    right = searched.select("search", "embedding").mapInArrow(listed(index.visits, False), shape)
    left, right = (materialize(x.select("id", "embedding", "bound", F.explode("lists").alias("list"))) for x in (left, right))

    def blocks(side: DataFrame, name: str) -> DataFrame:
        """Blocks that each list's rows are cut into; at most one row per centroid."""
        return side.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias(name))

    cut = F.broadcast(blocks(left, "n_left").join(blocks(right, "n_right"), "list"))

    def spread(side: DataFrame, own: str, n_own: str, other: str, n_other: str) -> DataFrame:
        return side.join(cut, "list").select(
            "id", "embedding", "bound", "list", F.pmod(F.xxhash64("id"), F.col(n_own)).alias(own),
            F.explode(F.sequence(F.lit(0), F.col(n_other) - 1).cast("array<long>")).alias(other))

    def search(candidates: pa.Table, asked: pa.Table) -> pa.Table:
        ids, search_ids = candidates["id"].to_numpy(), asked["id"].to_numpy()
        out = [(np.zeros(0, np.int64),) * 2 + (np.zeros(0),)]
        if len(ids) and len(search_ids):
            x, q = matrix(candidates["embedding"], d), matrix(asked["embedding"], d)
            for i, found in enumerate(scan(index.place(x, True), index.place(q, False), asked["bound"].to_numpy())):
                score = (x[found] * q[i]).sum(1)
                best = found[order := np.lexsort((ids[found], -score))[: k + 1]]
                out.append((np.full(len(best), search_ids[i]), ids[best], score[order]))
        return pa.table(dict(zip(("search", "vec_id", "score"), map(np.concatenate, zip(*out)))))

    keys = ("list", "i", "j")
    hits = spread(left, "i", "n_left", "j", "n_right").groupBy(*keys).cogroup(
        spread(right, "j", "n_right", "i", "n_left").groupBy(*keys)
    ).applyInArrow(search, "search long, vec_id long, score double")
    order = Window.partitionBy("search").orderBy(F.desc("score"), "vec_id")
    best = hits.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
    answers = best.groupBy("search").agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("hits"))
    own = queries.join(searched.join(answers, "search"), "embedding").select(F.col("vec_id").alias("query_id"), "hits")
    others = F.slice(F.filter("hits", lambda h: h["vec_id"] != F.col("query_id")), 1, k)
    return own.select("query_id", F.posexplode(others).alias("rank", "hit")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", "hit.score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
