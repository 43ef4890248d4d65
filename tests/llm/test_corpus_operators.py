"""Operators that compare or mix rows, against brute force on made-up rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from seqtables.llm import ngram_join, sequence_packing, source_mixing, url_filter, vector_search


def ngrams(text):
    words = (text or "").encode().split()
    n = min(5, len(words))
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if n else set()


def brute_force(rows):
    """Per id: smallest connected id, and partners."""
    sets = [ngrams(t) for _, t in rows]
    label, links = [i for i, _ in rows], [0] * len(rows)
    for a in range(len(rows)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if shared and shared >= 0.8 * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = [new if x == old else x for x in label]
    return {i: (c, n) for (i, _), c, n in zip(rows, label, links)}


def corpus(seed=1):
    rng = np.random.default_rng(seed)
    rows = [(0, None), (1, ""), (2, "short"), (3, "short"), (4, "a b c d e"), (5, "a  b\tc d e")]
    for group in range(12):
        words = [f"g{group}w{k}" for k in rng.permutation(60)]
        for _ in range(8):
            own = list(words)
            for at in rng.choice(60, rng.integers(0, 4), replace=False):
                own[at] = f"x{rng.integers(1000)}"
            rows.append((len(rows), " ".join(own)))
    return rows


@pytest.mark.parametrize("block_bytes", [8_000_000, 1_500])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(ngram_join, "BLOCK_BYTES", block_bytes)
    rows = corpus()
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id long, text string, links int, label string")
    got = {r.doc_id: (r.class_id, r.n_links) for r in ngram_join.near_duplicates(docs).collect()}
    want = brute_force(rows)
    assert got == want
    if block_bytes > 10_000:
        kept = ngram_join.keep_one_of_each(docs)
        assert kept.columns == docs.columns
        assert {r.doc_id for r in kept.collect()} == {c for c, _ in want.values()}
        assert ngram_join.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("texts", [0, 1_000, 10**9, 10**12])
@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.99])
def test_forest_meets_the_target_recall_and_few_texts_by_chance(texts, threshold):
    trees, length = ngram_join.forest_shape(texts, threshold)
    assert 1 - (1 - threshold**length) ** trees >= 0.999
    assert texts * trees * 0.02**length <= 0.05 and 6 <= length <= 12


def test_prefixes_lengthen_with_the_number_of_texts():
    assert [ngram_join.forest_shape(n, 0.8)[1] for n in (1_000, 10**8, 10**10)] == [6, 7, 8]


def entry(tree, path, sketch):
    """A made-up signature entry: hashes of a path, padded with zeros, and a sketch of 48 equal bytes."""
    path = np.array([tree, *path, *[0] * (ngram_join.DEPTH - len(path))], ">u2")
    return path.tobytes() + bytes([sketch]) * 48


@pytest.mark.parametrize("partitions", ["1", "3", "8"])
def test_forest_matches_neighbours_that_share_a_prefix(spark, partitions):
    common = [5] * 6
    rows = [(k, entry(0, common + [k], 1)) for k in range(40)]  # one crowded prefix, cut by several ranges
    rows += [(100, entry(1, common, 1)), (101, entry(1, [5] * 5 + [6], 1))]  # five shared hashes are too few
    rows += [(200, entry(2, common, 1)), (201, entry(2, common, 2))]  # the prefix alone agrees: a chance match
    rows += [(300, entry(3, common, 1)), (301, entry(4, common, 1))]  # other trees
    entries = spark.createDataFrame(rows, "node long, entry binary")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        found = {(r.a, r.b) for r in ngram_join.forest_matches(entries, 6, 0.8).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert all(a < 40 and b < 40 for a, b in found) and len(found) <= 39 + 2 * int(partitions)
    assert {(k + 1, k) for k in range(39)} <= found


def test_signatures_find_pairs_at_the_threshold_and_part_unrelated_texts():
    rng = np.random.default_rng(4)
    trees, length = ngram_join.forest_shape(1_000, 0.8)

    def meet(shared, size=600):
        grams = rng.integers(0, 1 << 63, 2 * size - shared, np.uint64)
        pair = [ngram_join.signatures(g, trees) for g in (grams[:size], grams[size - shared :])]
        return any(ngram_join.matches(np.vstack(both), length, 0.8)[1] for both in zip(*pair))

    assert sum(meet(534) for _ in range(300)) >= 297  # similarity 0.8
    assert not any(meet(60) for _ in range(300))


def test_longer_prefixes_find_the_same_links(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "LEAST_DEPTH", 9)
    rows = corpus(2)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.class_id, r.n_links) for r in ngram_join.near_duplicates(docs).collect()}
    assert got == brute_force(rows)


def test_rows_without_an_id_and_repeated_ones(spark):
    text = " ".join(f"w{k}" for k in range(30))
    rows = [(None, text), (None, "no other row has these words"), (1, text), (1, text), (2, text + " end"), (3, "alone"), (3, "alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = ngram_join.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    assert sorted((r.class_id or 0) for r in found if r.doc_id is None) == [0, 1]
    kept = [r.doc_id for r in ngram_join.keep_one_of_each(docs).collect()]
    assert sorted(i or 0 for i in kept) == [0, 0, 1, 3]


def test_targets_are_capped_and_reshared():
    targets = source_mixing.share_targets(np.array([10, 100, 0, 400]), np.array([3.0, 1.0, 3.0, 1.0]))
    assert targets.tolist() == [30, 240, 0, 240]


def test_quotas_are_dealt_out_whole():
    rng = np.random.default_rng(0)
    quotas = np.array([1000, 0, 37, 3])
    dealt = source_mixing.split_quotas(quotas, 13, rng)
    assert dealt.sum(0).tolist() == quotas.tolist() and np.ptp(dealt.sum(1)) <= 1


def test_mix_meets_targets_and_repeats_itself(spark):
    rows = [(i, f"s{i % 4}" if i % 5 else None, "w " * (1 + i % 17), 1.0) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, target double")
    drawn = source_mixing.draw_documents(docs, source_mixing.word_count(F.col("text")))
    got = drawn.select("doc_id", "source", "mix.*").collect()
    again = drawn.select("doc_id", "mix.shards").collect()
    assert sorted((r.doc_id, r.shards) for r in got) == sorted((r.doc_id, r.shards) for r in again)
    assert len(got) == 3000 and max(len(r.shards) for r in got) <= 3
    for source in {r.source for r in got}:
        own = [r for r in got if r.source == source]
        assert sum(r["size"] * len(r.shards) for r in own) == pytest.approx(own[0].target, rel=0.01)
    mixed = source_mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(len(r.shards) for r in got)
    assert source_mixing.mix_documents(docs.limit(0)).count() == 0


def test_mix_leaves_columns_of_any_name_alone(spark):
    names = ["mix_size", "mix_key", "own_source", "own_block", "mix", "mix_shards", "mix_shard", "carried_0", "size"]
    rows = [(i, f"s{i % 2}", "w " * 5, *range(len(names))) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, " + ", ".join(f"{n} int" for n in names))
    mixed = source_mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert {tuple(r)[3:] for r in mixed.collect()} == {tuple(range(len(names)))}
    drawn = source_mixing.draw_documents(docs, F.lit(5))
    assert drawn.count() == 200 and drawn.select("mix.shards", "mix_size").first().mix_size == 0


def test_shards_spread_over_many_tasks_keep_every_row(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"s{i % 40}", "w " * 10) for i in range(4000)], "doc_id long, source string, text string")
    monkeypatch.setattr(source_mixing, "PART_WORDS", 2_000)
    rows = source_mixing.mix_documents(docs, shards=2).groupBy("doc_id").count().agg(F.sum("count")).first()[0]
    assert rows == pytest.approx(4000, rel=0.05)


@pytest.mark.parametrize("hot_words", [1, 50])
def test_mix_of_many_sources_meets_every_target(spark, monkeypatch, hot_words):
    monkeypatch.setattr(source_mixing, "MOST_ROWS", 4096)
    rows = [(i, "hot", hot_words * (1 + i % 7)) for i in range(4000)] + [(i, f"s{i % 900}", 1 + i % 5) for i in range(4000, 9400)]
    rows += [(i, f"one{i}", 10) for i in range(9400, 9700)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, words int")
    own = {}
    for r in source_mixing.draw_documents(docs, F.col("words")).select("source", "mix.*").collect():
        own.setdefault(r.source, []).append(r)
    sizes = np.array([sum(r["size"] for r in own[s]) for s in sorted(own)])
    want = source_mixing.share_targets(sizes, np.arange(len(own)) % 3 + 1.0)
    taken = np.array([sum(r["size"] * len(r.shards) for r in own[s]) for s in sorted(own)])
    assert sum(map(len, own.values())) == len(rows)
    assert [own[s][0].target for s in sorted(own)] == pytest.approx(want.tolist())
    assert all(abs(t - w) < max(r["size"] for r in own[s]) + 1e-6 for s, t, w in zip(sorted(own), taken, want) if s != "hot")
    at = sorted(own).index("hot")
    assert abs(taken[at] - want[at]) <= max(7, 0.002 * want[at])
    assert taken.sum() == pytest.approx(sizes.sum(), rel=0.03)


def test_packing_is_near_the_lower_bound():
    rng = np.random.default_rng(2)
    lengths = np.clip(rng.lognormal(5, 1, 20_000), 1, 1024).astype(int)
    histogram = np.bincount(lengths, minlength=1025)
    plan = sequence_packing.plan_sequences(histogram, 1024)
    used = np.zeros_like(histogram)
    for held, times in plan:
        assert sum(length * n for length, n in held) <= 1024
        for length, n in held:
            used[length] += n * times
    assert (used == histogram).all()
    assert sum(times for _, times in plan) <= -(-lengths.sum() // 1024) * 1.005 + 1


def test_urls(spark):
    urls = {
        1: "http://A.Example.NET/en/x?q=/fr/", 2: "https://b.net", 3: "https://b.net/", 4: "x://example.com/de/#a",
        5: "http://org/fr/", 6: "http://a.org/frx", 7: None, 8: "no scheme/net/", 9: "http://cheap-pills.org/en/", 10: "http://notexample.net/en/",
    }
    pages = spark.createDataFrame([(i, u, "kept") for i, u in urls.items()], "page_id long, url string, url_path string")
    judged = url_filter.judge_urls(pages)
    got = {r.page_id: r.judged for r in judged.collect()}
    assert {i: (g.rule, g.verdict) for i, g in got.items()} == {
        1: ("example.net/en/", "allow"), 2: (None, "allow"), 3: ("net/", "block"), 4: ("example.com/de/", "block"),
        5: ("org/fr/", "allow"), 6: (None, "allow"), 7: (None, "allow"), 8: (None, "allow"), 9: (None, "block"),
        10: ("net/", "block"),
    }
    assert (got[1].host, got[1].path, got[2].path, got[8].host) == ("a.example.net", "/en/x", "", "")
    assert judged.where("url_path = 'kept'").count() == len(urls)
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_cascade_is_exact_over_its_universe(spark):
    listed = np.arange(0, 40_000, 7)
    cascade = url_filter.build_cascade(listed, spark.range(40_000).withColumnRenamed("id", "key"))
    assert np.flatnonzero(cascade.contains(np.arange(40_000))).tolist() == listed.tolist()
    assert len(cascade.levels) > 2


def test_url_filter_gathers_few_keys_of_many_pages(spark, monkeypatch):
    gathered, accepted = [], url_filter._accepted
    monkeypatch.setattr(url_filter, "_accepted", lambda *a: gathered.append(accepted(*a)) or gathered[-1])
    pages = spark.range(20_000).select(F.format_string("http://h%d.example.net/p%d/", "id", "id").alias("url"))
    url_filter.judge_urls(pages)
    assert len(gathered[0]) <= len(url_filter.RULES) + len(url_filter.BLOCKED_WORDS)


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(1500, 24)) * rng.uniform(0.5, 2, (1500, 1))
    vectors[300:700] = vectors[300]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5020, [0.0] * 24), (5040, [float("nan")] * 24), (5060, [1.0, None] * 12), (5080, [1.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in vector_search.nearest(df, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = 0
    for q in range(0, 1500, 20):
        score = (vectors * vectors[q]).sum(1)
        score[q] = -np.inf
        best = np.lexsort((np.arange(1500), -score))[:20]
        hits += len(set(best.tolist()) & {v for v, _ in got[q]})
        assert [s for _, s in got[q]] == pytest.approx([score[v] for v, _ in got[q]])
    assert set(got) == set(range(0, 1500, 20)) and hits >= 0.9 * 20 * len(got)
    few = vector_search.nearest(df.where("vec_id < 3 or vec_id >= 5000"), F.col("vec_id") % 20 == 0)
    assert [r.vec_id for r in few.orderBy("rank").collect()] == sorted((1, 2), key=lambda v: -vectors[0] @ vectors[v])
    assert vector_search.nearest(df.limit(0), F.lit(True)).count() == 0


def test_pipeline_stages(spark):
    good = "the cat{0} of house{0} is in garden{0} with a bird{0} "
    rows = [(i, " ".join(good.format(f"{i}x{k}") for k in range(8)), "en", f"s{i % 3}", 1) for i in range(60)]
    rows += [(100, rows[0][1] + "end", "en", "s0", 1), (101, None, None, None, None), (102, "too short", "en", "s1", 9)]
    # An invented credential.
    rows += [(103, rows[1][1].replace("cat", "dog") + " password=abcdefgh99", "en", "s1", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    seen = []
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "").cache()
        seen.append({r.doc_id for r in docs.collect()})
        if name == "secrets":
            assert docs.where("text like '%[secret]' and n_chars = length(text)").count() == 1
        if name != "packing":
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert seen[0] == {*range(60), 100, 103} and seen[1] == {*range(60), 103} == seen[2]
    assert seen[3] <= seen[2] and seen[4] == seen[3]
