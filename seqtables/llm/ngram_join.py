"""Near-duplicate texts: a Jaccard join on word 5-grams.

1. **Classes.**  Texts with the same set of n-grams form a class, compared once
   however many copies it has.
2. **Forest.**  Each class has one signature of MinHash values per tree, and a
   tree is the sorted list of its signatures: classes that share a prefix stand
   side by side, as in a trie.
3. **Matches.**  The prefix of two neighbours is shortened to what they share,
   but no further than the length at which a pair at the threshold still meets
   in some tree with the target probability.  Neighbours that match by chance
   alone are told by a sketch of their other hashes and stay apart.  There is
   one match per class and tree at most, however many classes share a prefix.
4. **Verification.**  Classes connected by matches form a group.  All pairs
   inside a group are compared exactly, by counting shared n-grams.  A task
   holds one pair of blocks of a group and returns one row per class: how many
   texts it is linked to, and to which set of linked classes it belongs.  Pairs
   themselves are never written out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqtables.operators.similarity import linked_components
from seqtables.plans.tables import read_table
from seqtables.session import materialize

WORDS = 5
THRESHOLD = 0.8
TARGET_RECALL = 0.999
# Hashes of a whole signature, and the shortest prefix that counts as a match.
DEPTH = 12
LEAST_DEPTH = 6
# Hashes of all trees that tell chance matches from similar texts.
SKETCH = 48
# Similarity that unrelated texts may have, and how many of them a text may match by chance on average.
CHANCE_SIMILARITY = 0.02
CHANCE_MATCHES = 0.05
# Text that one side of a comparison may hold, in bytes; larger groups are compared block by block.
BLOCK_BYTES = 8_000_000

_ODD = np.uint64(1)


def _multipliers(n: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 1 << 63, n, np.uint64) * np.uint64(2) | _ODD


def forest_shape(texts: int, threshold: float = THRESHOLD, recall: float = TARGET_RECALL) -> tuple[int, int]:
    """Trees and the length that prefixes may be shortened to, for a number of texts.

    A pair of similarity ``threshold`` meets in some tree with probability
    ``recall``; more similar pairs meet more often, so this bounds the recall
    of them all.  Longer prefixes need more trees, shorter ones match by chance.
    """
    def trees(length: int) -> int:
        missed = 1 - threshold**length
        return math.ceil(math.log(1 - recall) / math.log(missed)) if missed else 1

    length = DEPTH
    while length > LEAST_DEPTH and texts * trees(length - 1) * CHANCE_SIMILARITY ** (length - 1) <= CHANCE_MATCHES:
        length -= 1
    return trees(length), length


def ngram_hashes(text: str, n: int = WORDS) -> np.ndarray:
    """Sorted distinct hashes of a text's word n-grams.

    Words are parted by ASCII white space.  A text of fewer than ``n`` words
    has one n-gram, made of all of them; one without words has none.
    """
    words = text.encode("utf-8", "surrogatepass").split()
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if not len(h):
        return h
    n = min(n, len(h))
    grams = np.zeros(len(h) - n + 1, np.uint64)
    for k, factor in enumerate(_multipliers(n, 5)):
        grams += h[k : len(h) - n + 1 + k] * factor
    grams ^= grams >> np.uint64(32)
    return np.unique(grams * np.uint64(0x9E3779B97F4A7C15))


def signatures(grams: np.ndarray, trees: int) -> np.ndarray:
    """One entry per tree, as bytes: the tree's number, its ``DEPTH`` hashes, and the sketch that all trees share."""
    factors = (_multipliers(trees * DEPTH, 7) >> np.uint64(32)).astype(np.uint32)[:, None] | np.uint32(1)
    short = (grams >> np.uint64(32)).astype(np.uint32)
    least = np.full(trees * DEPTH, np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(short), 2048):
        np.minimum(least, (short[None, at : at + 2048] * factors).min(1), out=least)
    hashes = np.column_stack([np.arange(trees), least.reshape(trees, DEPTH)]).astype(">u2")
    sketch = least[:: -(-len(least) // SKETCH)].astype(np.uint8)
    return np.hstack([hashes.view(np.uint8), np.tile(sketch, (trees, 1))])


def sketch(docs: DataFrame, trees: int, words: int = WORDS) -> DataFrame:
    """Per document with a word: ``doc_id``, ``grams`` (a digest of its n-gram set), ``bytes`` and ``entries``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, digests, sizes, entries = [], [], [], []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                grams = ngram_hashes(text or "", words)
                if len(grams):
                    ids.append(doc_id)
                    digests.append(xxhash.xxh3_128_digest(grams.tobytes()))
                    sizes.append(len(text))
                    entries.append([entry.tobytes() for entry in signatures(grams, trees)])
            if ids:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, batch.schema.types[0]), pa.array(digests, pa.binary()), pa.array(sizes, pa.int64()),
                     pa.array(entries, pa.list_(pa.binary()))],
                    ["doc_id", "grams", "bytes", "entries"],
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, grams binary, bytes long, entries array<binary>"
    )


def matches(entries: np.ndarray, length: int, threshold: float) -> np.ndarray:
    """Which of the sorted ``entries`` match the one before them; the first never does."""
    head = 2 * (DEPTH + 1)
    same = entries[1:] == entries[:-1]
    shared = same[:, : 2 * (length + 1)].all(1)
    agreement = same[:, head:].mean(1) if len(same) else np.zeros(0)
    # Five standard errors below the threshold: hardly any similar pair agrees in so few hashes.
    least = threshold - 5 * math.sqrt(threshold * (1 - threshold) / (entries.shape[1] - head))
    return np.append(False, shared & (agreement >= least))


def forest_matches(entries: DataFrame, length: int, threshold: float) -> DataFrame:
    """Pairs ``a, b`` of classes that match in some tree, from ``node, entry``.

    The trees are sorted as one list, cut into ranges of even size whatever
    prefixes are common.  Where a range ends inside a tree, its last entry
    meets the first one of the next in a second pass over the ends alone.
    """
    node_type = entries.schema["node"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def ends(row: pa.RecordBatch) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([row.column(0), pa.nulls(1, row.schema.types[0]), row.column(1)], ["a", "b", "entry"])

        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if last is None:
                yield ends(batch.slice(0, 1))
            else:
                batch = pa.Table.from_batches([last, batch]).combine_chunks().to_batches()[0]
            rows = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(batch.num_rows, -1)
            at = np.flatnonzero(matches(rows, length, threshold))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at)), batch.column(0).take(pa.array(at - 1)), pa.nulls(len(at), pa.binary())],
                ["a", "b", "entry"])
            last = batch.slice(batch.num_rows - 1)
        if last is not None:
            yield ends(last)

    def scan(ordered: DataFrame) -> DataFrame:
        return ordered.sortWithinPartitions("entry", "node").mapInArrow(run, f"a {node_type}, b {node_type}, entry binary")

    found = materialize(scan(entries.select("node", "entry").repartitionByRange("entry", "node")))
    ends = found.where("entry is not null").select(F.col("a").alias("node"), "entry").repartition(1)
    return found.unionByName(scan(ends)).where("entry is null").select("a", "b").distinct()


def compare(left: list[np.ndarray], right: list[np.ndarray] | None, copies: np.ndarray,
            threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Compare n-gram sets: all pairs within ``left``, or all across ``left`` and ``right``.

    Returns, for every set of both lists, the ``copies`` of the sets it is
    similar to, and the first set that links connect it with.
    """
    sets = left + (right or [])
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    code = np.unique(np.concatenate(sets), return_inverse=True)[1]
    holders = owner[np.argsort(code, kind="stable")]
    held = np.bincount(code)
    first = np.cumsum(held) - held
    starts = np.cumsum(sizes) - sizes
    links, label = np.zeros(len(sets), np.int64), np.arange(len(sets))
    for a in range(len(left)):
        own = code[starts[a] : starts[a] + sizes[a]]
        n = held[own]
        at = np.repeat(first[own] - np.cumsum(n) + n, n) + np.arange(n.sum())
        shared = np.bincount(holders[at], minlength=len(sets))
        similar = shared >= threshold * (sizes[a] + sizes - shared) - 1e-9
        similar[: a + 1 if right is None else len(left)] = False
        found = np.flatnonzero(similar)
        if len(found):
            links[a] += copies[found].sum()
            links[found] += copies[a]
            joined = np.unique(label[np.append(found, a)])
            if len(joined) > 1:
                label[np.isin(label, joined)] = joined[0]
    return links, label


def _verify(classes: DataFrame, groups: DataFrame, docs: DataFrame, threshold: float, words: int) -> DataFrame:
    """Compare all classes of each group: ``node, links, root`` per class and pair of blocks."""
    members = groups.join(classes.select(F.col("first_id").alias("node"), "copies", "bytes"), "node")
    blocks = members.groupBy("label").agg(F.ceil(F.sum("bytes") / BLOCK_BYTES).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    spread = members.join(blocks, "label").withColumn("own", own).select(
        "node", "label", "copies", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    ).withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")})
    texts = docs.select(F.col("doc_id").alias("node"), "text").join(
        members.select("node"), "node", "left_semi").dropDuplicates(["node"])

    def verify(table: pa.Table) -> pa.Table:
        node, copies = table["node"].to_pylist(), table["copies"].to_numpy()
        own, i, j = (table[c].to_numpy() for c in ("own", "i", "j"))
        order = np.lexsort((node, own))
        text = table["text"]
        sets = [ngram_hashes(text[k].as_py(), words) for k in order.tolist()]
        split = len(sets) if i[0] == j[0] else int((own == i[0]).sum())
        links, label = compare(sets[:split], None if i[0] == j[0] else sets[split:], copies[order], threshold)
        node = [node[k] for k in order]
        return pa.table({"node": pa.array(node, table.schema.field("node").type), "links": links,
                         "root": pa.array([node[k] for k in label], table.schema.field("node").type)})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return spread.join(texts, "node").groupBy("label", "i", "j").applyInArrow(
        verify, f"node {id_type}, links long, root {id_type}"
    )


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD, words: int = WORDS) -> DataFrame:
    """Per document: ``doc_id``, ``class_id`` and ``n_links``.

    Two documents are linked if their sets of word n-grams have a Jaccard
    similarity of at least ``threshold``; ``n_links`` counts a document's
    partners, copies included.  ``class_id`` is the smallest id among the
    documents that links connect, directly or through others.

    Documents without a word (null and empty texts) have no n-grams and stay
    alone.  Rows that share a ``doc_id`` should share their text.  Rows without
    a ``doc_id`` link nothing: they have the class of a row with the same
    n-grams, or else a null one and no links.  Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    trees, length = forest_shape(docs.count(), threshold)
    sketches = materialize(sketch(docs, trees, words))
    classes = materialize(sketches.where(F.col("doc_id").isNotNull()).groupBy("grams").agg(
        F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"),
        F.max("bytes").alias("bytes"), F.first("entries").alias("entries"),
    ))
    entries = classes.select(F.col("first_id").alias("node"), F.explode("entries").alias("entry"))
    candidates = materialize(forest_matches(entries, length, threshold))
    groups = _components(candidates)
    verified = materialize(_verify(classes, groups, docs, threshold, words))
    joined = _components(verified.where("node != root").select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = verified.groupBy("node").agg(F.sum("links").alias("links"))
    known = classes.select("grams", "first_id", "copies").join(
        links.join(joined, "node", "left").withColumnRenamed("node", "first_id"), "first_id", "left"
    ).select("grams", F.coalesce("label", "first_id").alias("class_id"),
             (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    found = sketches.select("doc_id", "grams").join(known, "grams", "left").select(
        "doc_id", "class_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"))
    alone = docs.where(~F.coalesce(F.col("text"), F.lit("")).rlike(r"[^\x20\x09-\x0D]")).select(
        "doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links")
    )
    return found.unionByName(alone)


def _components(edges: DataFrame) -> DataFrame:
    """``node, label`` for the nodes of ``edges(a, b)``."""
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    return linked_components(nodes, edges)


def keep_one_of_each(docs: DataFrame, threshold: float = THRESHOLD, words: int = WORDS) -> DataFrame:
    """``docs`` without those that are linked to a document of smaller id, directly or through others.

    Of rows that repeat both ``doc_id`` and text one stays; rows without a ``doc_id`` all stay.
    """
    found = near_duplicates(docs, threshold, words)
    surplus = found.where("doc_id != class_id").select("doc_id").distinct()
    kept = docs.join(surplus, "doc_id", "left_anti").select(*docs.columns)
    repeated = materialize(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once).select(*docs.columns)


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate classes and link counts of all documents."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
