import collections
import math
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from seqtables.plans import genomes, read_stats, reads
from seqtables.streaming import ingest

from model import decode_fastq


@pytest.mark.data
def test_fastq_stream_survives_restart(spark, sf01, tmp_dir):
    files = spark.read.parquet(f"{sf01}/fastq_files.parquet").select(
        "file_path", F.col("content").alias("text"), "modification_time"
    )
    ordered = [r for r in files.orderBy("modification_time").collect()]
    half = len(ordered) // 2
    landing, table, ckpt = f"{tmp_dir}/landing", f"{tmp_dir}/table", f"{tmp_dir}/ckpt"
    schema = "file_path string, text string, modification_time timestamp"
    # the second landing repeats one already ingested path, which must add nothing
    for i, part in enumerate([ordered[:half], ordered[half:] + ordered[:1]]):
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(f"{landing}/arrival-{i}")
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option(
            "recursiveFileLookup", "true").parquet(landing)
        ingest.ingest_fastq(stream, table, ckpt).awaitTermination()
    got = ingest.read_ingested(spark, table)
    want = reads.load_small_fastq(spark, sf01)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


@pytest.mark.data
def test_read_stats_match_model(spark, sf01):
    rows = pq.read_table(f"{sf01}/fastq_lines.parquet").to_pylist()
    by_file = collections.defaultdict(list)
    for r in rows:
        by_file[r["file_path"]].append((r["line_number"], r["line"]))
    valid = []
    for p, ls in by_file.items():
        ls.sort()
        for seq_id, desc, seq, n, q, rid, path in decode_fastq("".join(x + "\n" for _, x in ls), p):
            if set(seq) <= set("ACGTNacgtn") and len(q) == n:
                valid.append((path, rid, seq, q))
    counts = collections.Counter()
    for _, _, seq, _ in valid:
        s = seq.upper()
        for i in range(len(s) - 20):
            w = s[i:i + 21]
            if set(w) <= set("ACGT"):
                rc = w[::-1].translate(str.maketrans("ACGT", "TGCA"))
                counts[min(w, rc)] += 1
    best = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:100]
    got = [(r.rank, r.kmer, r.occurrences) for r in read_stats.top_kmers(spark, sf01).orderBy("rank").collect()]
    assert got == [(i + 1, k, c) for i, (k, c) in enumerate(best)]

    pos = collections.defaultdict(list)
    for path, _, _, q in valid:
        for i, s in enumerate(q):
            pos[(path, i + 1)].append(s)
    got_pos = {(r.file_path, r.position): (r.reads, r.mean_quality, r.q20_fraction)
               for r in read_stats.per_position_quality(spark, sf01).collect()}
    assert set(got_pos) == set(pos)
    for key, sc in pos.items():
        n, mean, q20 = got_pos[key]
        assert n == len(sc) and math.isclose(mean, sum(sc) / len(sc)) and math.isclose(q20, sum(s >= 20 for s in sc) / len(sc))

    gc_hist = collections.Counter()
    for path, _, seq, _ in valid:
        acgt = sum(c in "ACGTacgt" for c in seq)
        if acgt:
            gc_hist[(path, (100 * sum(c in "GCgc" for c in seq)) // acgt)] += 1
    got_gc = {(r.file_path, r.gc_percent): r.reads for r in read_stats.gc_content_histogram(spark, sf01).collect()}
    assert got_gc == dict(gc_hist)

    est = {r.file_path: r.distinct_kmers_estimate for r in read_stats.approx_distinct_kmers(spark, sf01).collect()}
    for path in {p for p, *_ in valid}:
        exact = set()
        for p, _, seq, _ in valid:
            if p != path:
                continue
            s = seq.upper()
            for i in range(len(s) - 20):
                w = s[i:i + 21]
                if set(w) <= set("ACGT"):
                    exact.add(min(w, w[::-1].translate(str.maketrans("ACGT", "TGCA"))))
        n = len(exact)
        assert abs(est[path] - n) <= (0.05 * n if n >= 1000 else 50)


@pytest.mark.data
def test_fasta_loading_matches_model(spark, sf01):
    rows = pq.read_table(f"{sf01}/genome_files.parquet").to_pylist()
    want = []
    for r in rows:
        if not r["path"].endswith((".fasta", ".fa", ".fna")):
            continue
        text = r["content"].decode("utf-8")
        for i, frag in enumerate(text.split("\n>")):
            if not frag:
                continue
            body = frag[1:] if frag.startswith(">") else frag
            lines = body.rstrip("\r\n").replace("\r\n", "\n").split("\n")
            seq_id, _, desc = lines[0].partition(" ")
            seq = "".join(lines[1:])
            want.append((seq_id, desc, seq, len(seq), i, r["path"]))
    got = sorted(tuple(r) for r in genomes.load_fasta_contigs(spark, sf01).collect())
    assert got == sorted(want)


@pytest.mark.data
def test_own_summaries_match_model(spark, sf01):
    from seqtables.plans import regions, sequences

    contigs = pq.read_table(f"{sf01}/contigs.parquet").to_pylist()
    per_file = collections.defaultdict(list)
    for r in contigs:
        s, n = r["sequence"], r["length"]
        if s is not None and n is not None and set(s) <= set("ACGTNacgtn") and len(s) == n:
            per_file[r["file_path"]].append(s)
    got = {r.file_path: (r.contigs, r.total_bases, r.longest, r.n50) for r in
           sequences.contig_assembly_stats(spark, sf01).collect()}
    want = {}
    for p, seqs in per_file.items():
        lengths = sorted((len(s) for s in seqs), reverse=True)
        total = sum(lengths)
        n50, run = 0, 0
        for ln in lengths:
            run += ln
            if 2 * run >= total:
                n50 = ln if total else 0
                break
        want[p] = (len(seqs), total, lengths[0], n50)
    assert got == want

    feats = regions.feature_rows(spark, sf01).where(F.col("feature_type") == "CDS").collect()
    counts = collections.Counter()
    files = collections.defaultdict(set)
    for f in feats:
        kind = (f.feature_qualifiers.get("gene_kind") or ["unannotated"])[0]
        counts[(f.dataset_name, kind)] += 1
        files[(f.dataset_name, kind)].add((f.genome_name, f.file_name))
    got = {(r.dataset_name, r.gene_kind): (r.cds, r.region_files) for r in regions.region_gene_kinds(spark, sf01).collect()}
    assert got == {k: (counts[k], len(files[k])) for k in counts}

    small = {r.file_path: r for r in reads.small_file_quality(spark, sf01).collect()}
    loaded = reads.load_small_fastq(spark, sf01).collect()
    assert sum(r.reads for r in small.values()) == len(loaded)
