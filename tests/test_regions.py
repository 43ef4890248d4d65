import itertools

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from seqtables.operators import features, similarity
from seqtables.plans import regions
from seqtables.plans import similarity as sim_jobs

# A two-record GenBank file covering wrapped locations, repeated, quoted,
# escaped and bare qualifiers, a single base and a site.
SAMPLE = """LOCUS       C1                       120 bp    DNA     linear   BCT 01-JAN-2020
FEATURES             Location/Qualifiers
     region          1..120
                     /product="NRPS"
                     /product="T1PKS"
     CDS             complement(join(10..30,
                     50..>90))
                     /note="a ""quoted"" word and
                     /a slash"
                     /translation="MKV
                     LAA"
                     /pseudo
                     /codon_start=1
     misc_feature    7
     misc_feature    20^21
ORIGIN
//
LOCUS       C2                        60 bp    DNA     linear   BCT 01-JAN-2020
FEATURES             Location/Qualifiers
     gene            <5..40
                     /locus_tag="g2"
     CDS             XQ000001.1:3..9
ORIGIN
//
"""

EXPECTED = [
    ("region", 0, 120, {"product": ["NRPS", "T1PKS"]}),
    ("CDS", 9, 90, {"note": ['a "quoted" word and /a slash'], "translation": ["MKVLAA"], "pseudo": [""],
                    "codon_start": ["1"]}),
    ("misc_feature", 6, 7, {}),
    ("misc_feature", 20, 20, {}),
    ("gene", 4, 40, {"locus_tag": ["g2"]}),
    ("CDS", 2, 9, {}),
]


@pytest.mark.parametrize("newline", ["\n", "\r\n"])
def test_genbank_sample(spark, newline):
    df = spark.createDataFrame([("ds/g1/c.region001.gbk", SAMPLE.replace("\n", newline))], "file_path string, text string")
    table = features.feature_table(features.explode_features(df))
    got = [(r.feature_type, r.feature_start, r.feature_end, r.feature_qualifiers) for r in table.collect()]
    assert sorted(got, key=str) == sorted(EXPECTED, key=str)
    rows = features.qualifier_rows(features.explode_features(df)).where(F.col("name") == "product").collect()
    assert [(r.position, r.value) for r in sorted(rows, key=lambda r: r.position)] == [(0, "NRPS"), (1, "T1PKS")]
    ids = [r.feature_index for r in features.explode_features(df).collect()]
    assert sorted(ids) == list(range(6))


def test_region_file_selection(spark):
    paths = [
        "/data/bgc/results/ds/g/c.region001.gbk",
        "/data/bgc/results/ds/g/c.gbk",
        "/data/bgc/results/ds/g/c.region001.GBK",
        "/data/bgc/results/ds/g/knownclusterblast/c.region001.gbk",
        "/data/bgc/results/ds/c.region001.gbk",
    ]
    df = spark.createDataFrame([(p, "") for p in paths], "file_path string, content string")
    got = [r.file_path for r in features.select_region_files(df, "/data/bgc/results").collect()]
    assert got == paths[:1]


@pytest.mark.data
def test_bundle_features_equal_tree_features(spark, sf01, tmp_dir):
    tree = regions.feature_rows(spark, sf01)
    bundled = regions.scan_region_tree(spark, sf01).select(
        F.concat(F.lit(">>>split_gbk_file:#"), "file_path", F.lit("\n"), "content").alias("content")
    )
    bundled.write.parquet(f"{tmp_dir}/region_bundles.parquet")
    from seqtables.operators import features as feats
    from seqtables.sources import bundles, corpus

    packed = bundles.unpack_entries(spark.read.parquet(f"{tmp_dir}/region_bundles.parquet"),
                                    marker=bundles.REGION_BUNDLE_MARKER, drop_last=False)
    from_bundle = feats.feature_table(feats.explode_features(corpus.corpus_from_table(packed, text_col="text")))

    def flat(df):
        return sorted((r.dataset_name, r.genome_name, r.file_name, r.feature_type, r.feature_start, r.feature_end,
                       sorted(r.feature_qualifiers.items())) for r in df.collect())

    assert flat(from_bundle) == flat(tree)


@pytest.mark.data
def test_cds_per_region_matches_brute_force(spark, sf01):
    rows = regions.feature_rows(spark, sf01).collect()
    expected = []
    for r in rows:
        if r.feature_type != "region":
            continue
        inside = [c for c in rows if c.feature_type == "CDS" and (c.dataset_name, c.genome_name, c.file_name)
                  == (r.dataset_name, r.genome_name, r.file_name)
                  and c.feature_start >= r.feature_start and c.feature_end <= r.feature_end]
        bio = [c for c in inside if "biosynthetic" in (c.feature_qualifiers.get("gene_kind") or [])]
        expected.append((r.dataset_name, r.genome_name, r.file_name, r.feature_start, r.feature_end,
                         len(inside), len(bio)))
    got = sorted(tuple(x) for x in regions.cds_per_region(spark, sf01).collect())
    assert got == sorted(expected)


def _brute_top(profiles, k=5):
    sets = {f: set(d) for f, d in profiles}
    out = []
    for f, a in sets.items():
        cands = []
        for g, b in sets.items():
            if g != f:
                j = len(a & b) / len(a | b)
                if j > 0:
                    cands.append((-j, g))
        cands.sort()
        out += [(f, i + 1, g, -j) for i, (j, g) in enumerate(cands[:k])]
    return sorted(out)


def test_neighbours_with_copies_match_brute_force(spark):
    # Invented domain sets: a large group of identical sets, near copies and loners.
    profiles = [(f"a{i:02d}", ["D1", "D2", "D3"]) for i in range(9)]
    profiles += [("b1", ["D1", "D2", "D3", "D4"]), ("b2", ["D2", "D3", "D4"]), ("b3", ["D9"]),
                 ("b4", ["D4", "D5", "D6", "D7", "D8"]), ("b5", ["D8", "D10"]), ("b6", ["D11"])]
    df = spark.createDataFrame(profiles, "file_key string, domains array<string>")
    got = sorted((r.file_key, r.rank, r.neighbour_key, round(r.jaccard, 12))
                 for r in similarity.nearest_neighbours(df, 5).collect())
    want = [(f, r, g, round(j, 12)) for f, r, g, j in _brute_top(profiles)]
    assert got == want


@pytest.mark.data
def test_region_neighbours_match_brute_force(spark, sf01):
    prof = regions.region_domain_profiles(spark, sf01).where(F.size("domains") > 0).collect()
    profiles = [(r.file_key, list(r.domains)) for r in prof]
    got = sorted((r.file_key, r.rank, r.neighbour_key, round(r.jaccard, 12))
                 for r in sim_jobs.region_nearest_neighbours(spark, sf01).collect())
    assert got == [(f, r, g, round(j, 12)) for f, r, g, j in _brute_top(profiles)]


def test_families_match_union_find(spark):
    # Invented domain sets forming two chains and a loner.
    profiles = [("p1", ["A", "B", "C"]), ("p2", ["A", "B", "C"]), ("p3", ["A", "B", "C", "D"]),
                ("p4", ["A", "B", "C", "D", "E"]), ("q1", ["X", "Y"]), ("q2", ["X", "Y", "Z"]), ("r", ["A"])]
    df = spark.createDataFrame(profiles, "file_key string, domains array<string>")
    got = {r.file_key: (r.family_key, r.family_size) for r in sim_jobs.family_clusters(df).collect()}
    parent = {f: f for f, _ in profiles}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for (f, a), (g, b) in itertools.combinations(profiles, 2):
        if len(set(a) & set(b)) / len(set(a) | set(b)) >= 0.7:
            parent[max(find(f), find(g))] = min(find(f), find(g))
    comps = {}
    for f, _ in profiles:
        comps.setdefault(find(f), []).append(f)
    want = {f: (min(m), len(m)) for m in comps.values() for f in m}
    assert got == want


@pytest.mark.data
def test_approx_neighbours_within_error(spark, sf01):
    exact = {(r.file_key, r.rank): r.jaccard for r in sim_jobs.region_nearest_neighbours(spark, sf01).collect()}
    approx = sim_jobs.approx_region_neighbours(spark, sf01).collect()
    fifth = {}
    for (f, rank), j in exact.items():
        fifth[f] = min(fifth.get(f, 1.0), j)
    ok = [r for r in approx if r.jaccard_estimate >= fifth.get(r.file_key, 0) - 0.1]
    assert len(ok) >= 0.9 * len(approx)
    assert len({(r.file_key, r.neighbour_key) for r in approx}) == len(approx)
    with_partner = {f for f, _ in exact}
    assert len({r.file_key for r in approx} & with_partner) >= 0.9 * len(with_partner)


@pytest.mark.data
def test_region_tables_read(spark, sf01):
    files = pq.read_table(f"{sf01}/region_files.parquet").to_pylist()
    tree = [r["file_path"] for r in files if r["file_path"].endswith(".gbk") and ".region" in r["file_path"]
            and r["file_path"].count("/") == 6]
    got = sorted(r.file_path for r in regions.scan_region_tree(spark, sf01).collect())
    assert got == sorted(tree)


def test_components_of_a_long_chain(spark):
    n = 40
    nodes = spark.createDataFrame([(f"n{i:03d}",) for i in range(n)], "node string")
    edges = spark.createDataFrame([(f"n{i:03d}", f"n{i + 1:03d}") for i in range(n - 1) if i != 19], "a string, b string")
    labels = {r.node: r.label for r in similarity.linked_components(nodes, edges).collect()}
    assert {labels[f"n{i:03d}"] for i in range(20)} == {"n000"}
    assert {labels[f"n{i:03d}"] for i in range(20, n)} == {"n020"}


@pytest.mark.data
def test_class_model_held_out_accuracy(spark):
    import os
    from collections import Counter

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    pred = sim_jobs.region_class_model(spark, folder).collect()
    prof = {r.file_key: set(r.domains) for r in regions.region_domain_profiles(spark, folder).collect() if r.domains}
    labels = {r.file_key: r.label for r in sim_jobs.region_labels(spark, folder).collect()}
    held = {r.file_key for r in pred}
    train = [k for k in prof if k not in held and labels.get(k)]
    near = [r for r in pred
            if any(len(prof[r.file_key] & prof[t]) / len(prof[r.file_key] | prof[t]) >= 0.5 for t in train)]
    assert sum(r.actual_product == r.predicted_product for r in near) >= 0.8 * len(near)
    majority = Counter(labels[t] for t in train).most_common(1)[0][1] / len(train)
    assert sum(r.actual_product == r.predicted_product for r in pred) / len(pred) > majority
    assert all(r.predicted_product in {labels[t] for t in train} for r in pred)
    # the model is a 1-nearest-neighbour rule: check every prediction by brute force
    top_label = sorted(Counter(labels[t] for t in train).items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
    for r in pred:
        best = sorted((-len(prof[r.file_key] & prof[t]) / len(prof[r.file_key] | prof[t]), t) for t in train
                      if prof[r.file_key] & prof[t])
        assert r.predicted_product == (labels[best[0][1]] if best else top_label), r.file_key


@pytest.mark.data
@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_region_summaries_match_python(spark, name):
    import collections
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    rows = regions.feature_rows(spark, folder).collect()
    regs = [r for r in rows if r.feature_type == "region"]

    products = collections.defaultdict(lambda: [0, set()])
    for r in regs:
        for p in set(r.feature_qualifiers.get("product") or []):
            products[(r.dataset_name, p)][0] += 1
            products[(r.dataset_name, p)][1].add(r.genome_name)
    got = {(r.dataset_name, r.product): (r.regions, r.genomes) for r in regions.region_products(spark, folder).collect()}
    assert got == {k: (v[0], len(v[1])) for k, v in products.items()}

    edges = collections.defaultdict(lambda: [0, 0])
    for r in regs:
        edges[r.dataset_name][0] += 1
        edges[r.dataset_name][1] += (r.feature_qualifiers.get("contig_edge") or [None])[0] == "True"
    got = {r.dataset_name: (r.regions, r.edge_regions, r.share) for r in regions.edge_region_share(spark, folder).collect()}
    assert got == {k: (a, b, b / a) for k, (a, b) in edges.items()}

    types = collections.defaultdict(lambda: [0, set()])
    for r in rows:
        types[(r.dataset_name, r.genome_name, r.feature_type)][0] += 1
        types[(r.dataset_name, r.genome_name, r.feature_type)][1].add(r.file_name)
    got = {(r.dataset_name, r.genome_name, r.feature_type): (r.features, r.region_files)
           for r in regions.feature_type_counts(spark, folder).collect()}
    assert got == {k: (v[0], len(v[1])) for k, v in types.items()}

    profiles = collections.defaultdict(lambda: [set(), 0])
    for r in rows:
        key = f"{r.dataset_name}/{r.genome_name}/{r.file_name}"
        if r.feature_type == "PFAM_domain":
            profiles[key][0].update(r.feature_qualifiers.get("domain") or [])
            profiles[key][1] += 1
        else:
            profiles[key]
    got = {r.file_key: (list(r.domains), r.domain_features) for r in regions.region_domain_profiles(spark, folder).collect()}
    assert got == {k: (sorted(v[0]), v[1]) for k, v in profiles.items()}

    freq = collections.Counter()
    files_per = collections.Counter()
    for key, (doms, _) in profiles.items():
        ds = key.split("/")[0]
        files_per[ds] += 1
        for d in doms:
            freq[(ds, d)] += 1
    got = {(r.dataset_name, r.domain): (r.files, r.dataset_files) for r in regions.domain_frequency(spark, folder).collect()}
    assert got == {k: (v, files_per[k[0]]) for k, v in freq.items()}

    prots = regions.cds_translation_proteins(spark, folder).collect()
    cds = [r for r in rows if r.feature_type == "CDS" and r.feature_qualifiers.get("translation")]
    assert len(prots) == len(cds)
    for p in prots:
        assert p.valid == (p.sequence is not None and all(c.isascii() and (c.isalpha() or c in "*_") for c in p.sequence)
                           and len(p.sequence) == p.length)


def test_random_families_match_union_find(spark):
    import random

    # Invented domain sets drawn from a small vocabulary so that links and chains form.
    rnd = random.Random(3)
    vocab = [f"D{i}" for i in range(12)]
    profiles = [(f"f{i:03d}", sorted(set(rnd.sample(vocab, rnd.randint(1, 4))))) for i in range(120)]
    df = spark.createDataFrame(profiles, "file_key string, domains array<string>")
    got = {r.file_key: (r.family_key, r.family_size) for r in sim_jobs.family_clusters(df).collect()}
    parent = {f: f for f, _ in profiles}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for (f, a), (g, b) in itertools.combinations(profiles, 2):
        if len(set(a) & set(b)) / len(set(a) | set(b)) >= 0.7:
            ra, rb = find(f), find(g)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for f, _ in profiles:
        comps.setdefault(find(f), []).append(f)
    assert got == {f: (min(m), len(m)) for m in comps.values() for f in m}
    near = sorted((r.file_key, r.rank, r.neighbour_key, round(r.jaccard, 12))
                  for r in similarity.nearest_neighbours(df, 5).collect())
    assert near == [(f, r, g, round(j, 12)) for f, r, g, j in _brute_top(profiles)]
