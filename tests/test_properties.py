"""Property tests: random FASTQ-like texts decode the same way by every route."""

import random

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from seqtables.operators import records, split_records

from model import decode_fastq, record_lines

# Line shapes drawn at random to make dirty, made-up FASTQ text: headers,
# bases, separators, quality lines (including ones starting with '@' or '+'),
# blank lines and junk.
LINE = st.one_of(
    st.sampled_from(["@r1", "@r2 desc", "@@x", "@", "+", "+r1", "", " ", "II", "@I", "+I", "I I", "\r"]),
    st.text(alphabet="ACGTNacgU", max_size=6),
    st.text(alphabet="!#+5?@ABCI~", max_size=6),
)
TEXT = st.lists(LINE, min_size=1, max_size=30)


@settings(max_examples=8, deadline=None, phases=[Phase.explicit, Phase.reuse, Phase.generate],
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(files=st.lists(TEXT, min_size=1, max_size=6), block=st.integers(min_value=1, max_value=9))
def test_split_and_whole_text_agree(spark, files, block):
    texts = {f"f{i}": "".join(line + "\n" for line in lines) for i, lines in enumerate(files)}
    want = sorted((p, rid, s, d, q, tuple(sc)) for p, t in texts.items()
                  for s, d, q, n, sc, rid, _ in decode_fastq(t, p))

    corpus = spark.createDataFrame(list(texts.items()), "file_path string, text string")
    whole = sorted((r.file_path, r.record_id, r.seq_id, r.desc, r.sequence, tuple(r.quality_scores))
                   for r in records.load_corpus(corpus, records.FASTQ).collect())
    assert whole == want

    rows = [(p, i * 2, line) for p, lines in zip(texts, files) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_path string, line_number long, line string")
    blocked = split_records.blocks_from_line_numbers(df, block * 2)
    split = sorted((r.file_path, r.record_id, r.seq_id, r.desc, r.sequence, tuple(r.quality_scores))
                   for r in split_records.decode_split_records(blocked).collect())
    assert split == want

    numbers = sorted(tuple(r) for r in split_records.split_record_numbers(blocked).collect())
    expected = sorted((p, rid, first, n) for p, lines in zip(texts, files)
                      for rid, first, n in record_lines([(i * 2, x) for i, x in enumerate(lines)]))
    assert numbers == expected


# Line shapes for the seeded batch below (made-up FASTQ dirt).
SHAPES = ["@r1", "@r2 desc", "@@x", "@", "+", "+r1", "", " ", "II", "@I", "+I", "I I", "\r"]


def _random_line(rnd):
    k = rnd.random()
    if k < 0.6:
        return rnd.choice(SHAPES)
    letters = "ACGTNacgU" if k < 0.8 else "!#+5?@ABCI~"
    return "".join(rnd.choice(letters) for _ in range(rnd.randint(0, 6)))


@pytest.mark.parametrize("block", [1, 2, 3, 5])
def test_many_random_files_agree(spark, block):
    rnd = random.Random(7)
    files = [[_random_line(rnd) for _ in range(rnd.randint(1, 30))] for _ in range(300)]
    names = [f"f{i:03d}" for i in range(len(files))]
    want = sorted((p, rid, s, d, q, tuple(sc)) for p, lines in zip(names, files)
                  for s, d, q, n, sc, rid, _ in decode_fastq("".join(x + "\n" for x in lines), p))
    rows = [(p, i * 2, line) for p, lines in zip(names, files) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_path string, line_number long, line string")
    blocked = split_records.blocks_from_line_numbers(df, block * 2)
    got = sorted((r.file_path, r.record_id, r.seq_id, r.desc, r.sequence, tuple(r.quality_scores))
                 for r in split_records.decode_split_records(blocked).collect())
    assert got == want
    numbers = sorted(tuple(r) for r in split_records.split_record_numbers(blocked).collect())
    expected = sorted((p, rid, first, n) for p, lines in zip(names, files)
                      for rid, first, n in record_lines([(i * 2, x) for i, x in enumerate(lines)]))
    assert numbers == expected
