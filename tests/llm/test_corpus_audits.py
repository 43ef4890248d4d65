"""Exact duplicates, dataset manifests and filter audits against plain Python on made-up rows."""

import hashlib
import re
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from seqtables.llm import exact_dedup, filter_audit, merkle_manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("n", [0, 1, 2, 3, 100, 40_000])
def test_fuse_filter_accepts_all_members_and_few_others(n):
    keys = np.random.default_rng(n).integers(0, 1 << 63, n + 100_000, np.uint64)
    made = exact_dedup.build_filter(keys[:n])
    assert made.accepts(keys[:n]).all() and made.accepts(keys[n:]).mean() < 0.006
    assert n < 1000 or len(made.cells) < 1.25 * n


def test_exact_duplicates_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "BUCKET_KEYS", 16)
    texts = [None, "", " \n", "a b", "ab", "a  b\t", "Ab", "a b", "é " * 3000, "é" * 3000, "🙂 x", "🙂x"]
    rows = [(i, texts[i % len(texts)] if i % 3 else f"text {i // 4}", "s", 0) for i in range(300)]
    rows += [(7, rows[7][1], "s", 0), (None, "ab", "s", 0), (None, "nobody", "s", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string, members int")
    plain = [re.sub(r"[\x20\x09-\x0D]+", "", t or "") for _, t, *_ in rows]
    order = lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0)
    groups = {}
    for row, text in zip(rows, plain):
        groups.setdefault(text, []).append(row)
    want = []
    for row, text in zip(rows, plain):
        best = min(groups[text], key=order)
        want.append((row[0], best[0], len(groups[text]), order(row) == order(best), sha(text)))
    for batches in (1, 3):
        got = exact_dedup.exact_duplicates(docs, F.pmod(F.xxhash64("doc_id", "text"), F.lit(batches)), batches)
        assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert exact_dedup.exact_duplicates(docs.limit(0), F.lit(0), 2).count() == 0


def test_only_digests_that_the_filter_accepts_are_compared(spark):
    groups = lambda low, high: spark.range(low, high).select(
        F.sha2(F.col("id").cast("string"), 256).alias("digest"), F.struct("id").alias("best"), F.lit(1).alias("members"))
    snapshot = exact_dedup.take_snapshot(groups(0, 5000))
    accepted = exact_dedup.screen(groups(4000, 9000), snapshot)
    assert accepted.join(groups(4000, 5000), "digest").count() == 1000 and accepted.count() < 1060


def test_bitmaps_pass_wanted_rows_and_few_others(spark):
    docs = spark.range(60_000).withColumnRenamed("id", "doc_id").unionByName(spark.createDataFrame([(None,)], "doc_id long"))
    wanted = docs.where("doc_id % 10 = 3 or doc_id is null").withColumnRenamed("doc_id", "own_id")
    passed = exact_dedup.may_hold(docs, wanted)
    assert passed.where("doc_id % 10 = 3 or doc_id is null").count() == 6001 and passed.count() < 6001 + 54_000 * 0.07


def plain_manifest(rows):
    """Per row: subroot, root and siblings, straight from the definition."""
    leaf = lambda r: sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in r))

    def climb(nodes):
        """The root, and each node's siblings."""
        paths, at = [[] for _ in nodes], list(range(len(nodes)))
        while len(nodes) > 1:
            for i, path in enumerate(paths):
                start = at[i] // 3 * 3
                path += [nodes[k] for k in range(start, min(start + 3, len(nodes))) if k != at[i]]
                at[i] //= 3
            nodes = [sha("".join(nodes[k : k + 3])) for k in range(0, len(nodes), 3)]
        return nodes[0], paths

    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        own = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        trees.append((own, *climb([leaf(r) for r in own])))
    root, above = climb([subroot for _, subroot, _ in trees])
    return sorted(((r[0], leaf(r), subroot, root, sha("".join(path + above[k]))) for k, (own, subroot, paths) in enumerate(trees)
                   for r, path in zip(own, paths)), key=str)


@pytest.mark.parametrize("height", [1, 2, 8])
def test_manifest_equals_its_definition(spark, height):
    rows = [(i * 7 % 1000, "hot" if i % 3 else f"é{i % 40}", f"text\n{i}") for i in range(300)]
    rows += [(None, None, None), (5000, None, ""), (5000, None, ""), (5000, None, "x"), (6000, "", "alone"), (6001, "🙂", "a\nb")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("position", F.lit("kept"))
    fields = [F.col("doc_id"), F.col("source")]
    found = F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    got = merkle_manifest.verify_rows(docs, merkle_manifest.row_digest(*fields, F.col("text")),
                                      merkle_manifest.row_digest(*fields, found), height).collect()
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, sha(re.sub("[*,]", "", r.proof))) for r in got), key=str) == plain_manifest(rows)
    assert all(merkle_manifest.fold(r.leaf, r.proof) == r.root for r in got)
    assert {r.doc_id for r in got if not r.verified} == {i for i, _, t in rows if i is not None and i % 2 == 0 and "\n" in t}
    assert all(r.verified == (r.folded_root == r.root) for r in got)


def test_manifest_of_one_row_and_of_none(spark):
    docs = spark.createDataFrame([(1, "s")], "doc_id long, source string")
    digest = merkle_manifest.row_digest(F.col("doc_id"), F.col("source"))
    (row,) = merkle_manifest.verify_rows(docs, digest, digest).collect()
    assert (row.leaf, row.proof, row.verified) == (sha("1:11:s"), "", True) and row.leaf == row.subroot == row.root
    assert merkle_manifest.verify_rows(docs.limit(0), digest, digest).count() == 0


def failing(rows):
    """The set of filters that each row fails."""
    out = []
    for doc_id, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        copy = any((t or "") == text and i is not None and (doc_id is None or i < doc_id) for i, t, *_ in rows)
        fails = (len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                 bool(re.search("[#$%&*|]", text)), copy)
        out.append({f for f, fail in zip("ABCDE", fails) if fail})
    return out


def test_audit_equals_running_every_order(spark):
    rng = np.random.default_rng(3)
    texts = [None, "", "# a", "AB c"] + [
        " ".join(rng.choice([f"w{k}" for k in range(low)] + ["BIG" * caps or "w", sign or "w"], 130))
        for low in (20, 4000) for caps in (0, 30) for sign in ("", "#")]
    rows = [(i, texts[rng.integers(len(texts))], [None, "en", "de", ""][i % 4]) for i in range(160)]
    rows += [(3, rows[3][1], "de"), (3, rows[3][1], "en"), (None, texts[4], "en"), (None, texts[4], "en")]
    labels = [(i, int(i % 3 == 0), int(i % 5 == 0)) for i in range(0, 160, 2)] + [(0, None, None), (None, 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("mask", F.lit("kept"))
    label_rows = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_audit.audit_filters(docs, label_rows, F.col("lang")).collect()}

    fails = failing(rows)
    good, toxic = ({i for i, *x in labels if i is not None and x[at] == 1} for at in (0, 1))
    want = {}
    for part in ("", "en", "de"):
        own = [(row, f) for row, f in zip(rows, fails) if (row[2] or "") == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order):
                out = [x for x in left if name in x[1]]
                left = [x for x in left if name not in x[1]]
                shapley[name] += len(out)
                want[part, "".join(order), step + 1] = [
                    len(left), len(out), sum(name in f for _, f in own) - len(out), sum(f == {name} for _, f in own),
                    sum(r[0] in good for r, _ in out), sum(r[0] in toxic for r, _ in out), name]
        for key in [k for k in want if k[0] == part]:
            want[key] = (*want[key][:-1], shapley[want[key][-1]])
    assert got == want
    assert filter_audit.audit_filters(docs.limit(0), label_rows, F.col("lang")).count() == 0


def test_packed_fields_hold_very_large_counts():
    import pandas as pd

    counts = pd.DataFrame({"part": "x", "mask": [1, 3, 0], "n": [1 << 61, 1 << 61, 5], "good": False, "toxic": True})
    row = filter_audit._audit_part(counts).iloc[0]
    assert (row["filter_order"], row["removed"], row["kept"], row["toxic_lost"], row["good_lost"]) == ("ABCDE", 1 << 62, 5, 1 << 62, 0)
