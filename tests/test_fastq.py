import pyarrow.parquet as pq
import pytest

from seqtables import kinds
from seqtables.operators import records, split_records, validate
from seqtables.plans import reads
from seqtables.sources import corpus

from model import decode_fastq, malformed_fastq, record_lines, valid_read

# Hand-made FASTQ texts covering the decoder's corner cases, with the rows
# (record_id, seq_id, desc, sequence, quality_scores) each must give.
CASES = [
    ("plain", "@r1 a b\nACGT\n+\n!+5I\n@r2\nGG\n+r2\n~~\n",
     [(0, "r1", "a b", "ACGT", [0, 10, 20, 40]), (1, "r2", "", "GG", [93, 93])]),
    ("at_quality", "@r1\nAC\n+\n@I\n@r2\nGG\n+\nII\n",
     [(0, "r1", "", "AC", [31, 40]), (1, "r2", "", "GG", [40, 40])]),
    ("at_only_quality", "@r1\nA\n+\n@\n@r2\nG\n+\nI\n",
     [(0, "r1", "", "A", [31]), (1, "r2", "", "G", [40])]),
    ("truncated", "@r1\nAC\n@r2\nGG\n+\nII\n", [(1, "r2", "", "GG", [40, 40])]),
    ("short_quality", "@r1\nACGT\n+\nII\n", [(0, "r1", "", "ACGT", [40, 40])]),
    ("space_in_quality", "@r1\nAC\n+\nI \n", []),
    ("crlf", "@r1\r\nAC\r\n+\r\nII\r\n", []),
    ("zero_length", "@r1\n\n+\n\n", []),
    ("tab_header_no_final_newline", "@r1\tx\nAC\n+\nII", [(0, "r1\tx", "", "AC", [40, 40])]),
    ("leading_blank_line", "\n@r1\nAC\n+\nII\n", [(1, "r1", "", "AC", [40, 40])]),
    ("markers_unchecked", "r1\nAC\nxx\nII\n", [(0, "r1", "", "AC", [40, 40])]),
    ("wrapped_lines", "@r1\nAC\nGT\n+\nII\nII\n", [(0, "r1", "", "AC", [10])]),
    ("empty_file", "", []),
    ("blank_line_after_at_line", "@r1\nAC\n+\n@I\n\n@r2\nGG\n+\nII\n",
     [(0, "r1", "", "AC", [31, 40]), (1, "r2", "", "GG", [40, 40])]),
    ("double_at_header", "@r0\nA\n+\nI\n@@r1  x\nAC\n+\nII\n",
     [(0, "r0", "", "A", [40]), (1, "r1", " x", "AC", [40, 40])]),
]


def _expected_by_case():
    return sorted((name, *row) for name, _, rows in CASES for row in rows)


def test_whole_text_cases(spark):
    df = spark.createDataFrame([(name, text) for name, text, _ in CASES], "file_path string, text string")
    got = records.load_corpus(df, records.FASTQ).collect()
    got = sorted((r.file_path, r.record_id, r.seq_id, r.desc, r.sequence, list(r.quality_scores)) for r in got)
    assert got == _expected_by_case()
    for name, text, rows in CASES:
        assert sorted(decode_fastq(text, name)) == sorted(
            (s, d, q, len(q), sc, i, name) for i, s, d, q, sc in rows
        )


@pytest.mark.parametrize("block", [1, 2, 5, 1 << 20])
def test_split_blocks_match_whole_text(spark, block):
    cases = [c for c in CASES if c[1].endswith("\n")]
    data = [(name, i * 3, line) for name, text, _ in cases for i, line in enumerate(text.split("\n")[:-1])]
    df = spark.createDataFrame(data, "file_path string, line_number long, line string")
    got = split_records.decode_split_records(split_records.blocks_from_line_numbers(df, block * 3)).collect()
    got = sorted((r.file_path, r.record_id, r.seq_id, r.desc, r.sequence, list(r.quality_scores)) for r in got)
    assert got == sorted((name, *row) for name, _, rows in cases for row in rows)


def test_decode_has_no_exchange_or_python(spark):
    df = spark.createDataFrame([("f.fastq", "@r1\nAC\n+\nII\n")], "file_path string, text string")
    plan = records.load_corpus(df, records.FASTQ)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    import os

    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.mark.data
def test_small_files_match_model(spark, folder):
    sf01 = folder
    files = pq.read_table(f"{sf01}/fastq_files.parquet").to_pylist()
    texts = {r["file_path"]: r["content"] for r in files}
    expected = sorted(row for p, t in texts.items() for row in decode_fastq(t, p))
    got = reads.load_small_fastq(spark, sf01).collect()
    got = sorted((r.seq_id, r.desc, r.sequence, r.length, list(r.quality_scores), r.record_id, r.file_path) for r in got)
    assert got == [tuple(x) for x in expected]
    bad = sorted(row for p, t in texts.items() for row in malformed_fastq(t, p))
    got_bad = sorted(tuple(r) for r in records.fastq_malformed(reads.small_file_fragments(spark, sf01)).collect())
    assert got_bad == bad


@pytest.mark.data
def test_big_files_match_model(spark, folder):
    sf01 = folder
    rows = pq.read_table(f"{sf01}/fastq_lines.parquet").to_pylist()
    by_file = {}
    for r in rows:
        by_file.setdefault(r["file_path"], []).append((r["line_number"], r["line"]))
    expected, numbers = [], []
    for p, ls in by_file.items():
        ls.sort()
        expected += decode_fastq("".join(line + "\n" for _, line in ls), p)
        numbers += [(p, *t) for t in record_lines(ls)]
    for block in (1 << 20, 97, 4):
        got = reads.big_fastq_reads(spark, sf01, block_lines=block).collect()
        got = sorted((r.seq_id, r.desc, r.sequence, r.length, list(r.quality_scores), r.record_id, r.file_path) for r in got)
        assert got == sorted(tuple(x) for x in expected)
        got_n = sorted(tuple(r) for r in reads.number_split_records(spark, sf01, block_lines=block).collect())
        assert got_n == sorted(numbers)


@pytest.mark.data
def test_validity_partitions_reads(spark, sf01):
    df = reads.load_small_fastq(spark, sf01)
    total = df.count()
    v = validate.filter_valid(df, kinds.READ).collect()
    inv = validate.filter_invalid(df, kinds.READ).count()
    assert len(v) + inv == total
    assert all(valid_read(r.sequence, r.length, r.quality_scores) for r in v)
    counts = validate.count_validity(df, kinds.READ).first()
    assert (counts.valid, counts.invalid) == (len(v), inv)


@pytest.mark.data
def test_bundle_round_trip(spark, sf01, tmp_dir):
    out = f"{tmp_dir}/bundle"
    back = reads.bundle_small_fastq(spark, sf01, out_path=out, num_parts=3)
    files = pq.read_table(f"{sf01}/fastq_files.parquet").to_pylist()
    texts = {r["file_path"]: r["content"] for r in files}
    got = {r.file_path: r.content for r in back.collect()}
    assert got == texts
    with pytest.raises(Exception):
        reads.bundle_small_fastq(spark, sf01, out_path=out)
    bundled = records.load_corpus(corpus.dedupe_files(back.withColumnRenamed("content", "text")), records.FASTQ)
    assert bundled.exceptAll(reads.load_small_fastq(spark, sf01)).count() == 0
    assert reads.load_small_fastq(spark, sf01).exceptAll(bundled).count() == 0


def test_bundle_rejects_marker(spark, tmp_dir):
    df = spark.createDataFrame([("a", "x\n>>>>>file_path:y")], "file_path string, text string")
    from seqtables.sources import bundles
    with pytest.raises(Exception):
        bundles.write_bundle(df, f"{tmp_dir}/b")


@pytest.mark.data
def test_bundle_table_decodes_like_packed_files(spark, folder):
    sf01 = folder
    got = reads.decode_bundles(spark, sf01)
    parts = pq.read_table(f"{sf01}/fastq_bundles.parquet").to_pylist()
    texts = {}
    for part in parts:
        for entry in part["content"].split("\n>>>>>file_path:"):
            entry = entry[:-1]
            if entry:
                path, _, text = entry.partition("\n")
                texts[path] = text
    expected = sorted(row for p, t in texts.items() for row in decode_fastq(t, p))
    rows = sorted((r.seq_id, r.desc, r.sequence, r.length, list(r.quality_scores), r.record_id, r.file_path)
                  for r in got.collect())
    assert rows == [tuple(x) for x in expected]


@pytest.mark.data
def test_fragments_rejoin_to_text(spark, folder):
    from model import SEP

    files = pq.read_table(f"{folder}/fastq_files.parquet").to_pylist()
    texts = {r["file_path"]: r["content"] for r in files}
    got = {}
    for r in reads.explode_fastq_records(spark, folder).collect():
        got.setdefault(r.file_path, {})[r.record_id] = r.fragment
    for path, text in texts.items():
        parts = SEP.split(text)
        assert got.get(path, {}) == {i: f for i, f in enumerate(parts) if f}
        assert "\n@".join(got.get(path, {}).get(i, "") for i in range(len(parts))) == text
