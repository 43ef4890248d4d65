"""Packing tokenised documents into sequences of a fixed number of tokens.

Only the histogram of piece lengths matters for how well pieces fit, and it
has no more entries than a sequence has tokens, whatever the corpus.  The plan
is made on that histogram:

1. Enumerate patterns of two or three lengths that fill a sequence exactly.
2. Fit how often to repeat each pattern by non-negative least squares against
   the histogram, and round down.
3. Pack what is left by best fit, longest first, many equal pieces at a time.

Spark then ranks the pieces of each length and every rank looks up its place.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqtables.llm import tokens
from seqtables.plans.tables import read_table
from seqtables.session import materialize

SEQUENCE_TOKENS = 4096
END_ID = 1
# Lengths that may stand in the middle of a three-piece pattern: the most frequent ones.
_MIDDLE_LENGTHS = 48
_FIT_STEPS = 150
# Pieces of one length that are ranked together, on average, if they are very many.
_RANKED_TOGETHER = 1_000_000


def token_pieces(docs: DataFrame, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID,
                 vocab: str | None = None) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: ``doc_id, piece, start, length, ids_crc32``.

    A document's tokens end with ``end_id``; only longer documents are cut.
    ``ids_crc32`` is the checksum of the piece's ids as little-endian unsigned
    32-bit numbers.
    """
    vocab = vocab or tokens.vocabulary()
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokens.encoder(vocab).encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                ids = b"".join(encode(text or "")[1]) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(own) // 4, zlib.crc32(own)))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (batch.schema.types[0], pa.int32(), *[pa.int64()] * 3))],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long"
    )


def _patterns(histogram: np.ndarray, capacity: int) -> np.ndarray:
    """Rows of three lengths (0: none), rising, that fill a sequence exactly and occur in the histogram."""
    there = np.flatnonzero(histogram)
    middle = np.append(there[np.argsort(-histogram[there], kind="stable")][:_MIDDLE_LENGTHS], 0)
    first, second = (x.ravel() for x in np.meshgrid(there, middle, indexing="ij"))
    third = capacity - first - second
    fits = third > 0
    rows = np.sort(np.stack([first, second, third], 1)[fits], axis=1)
    used = (histogram[rows] > 0) | (rows == 0)
    return np.unique(rows[used.all(1)], axis=0)


def fit_patterns(histogram: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns and their repeat counts, by non-negative least squares with multiplicative steps."""
    rows = _patterns(histogram, capacity)
    if not len(rows):
        return rows, np.zeros(0, np.int64)
    target = histogram.astype(float)
    target[0] = 0.0
    wanted = target[rows].sum(1)
    repeats = np.full(len(rows), target.sum() / (3 * len(rows)))
    for _ in range(_FIT_STEPS):
        made = np.bincount(rows.ravel(), np.repeat(repeats, 3), len(target))
        made[0] = 0.0
        repeats *= wanted / np.maximum(made[rows].sum(1), 1e-12)
    return rows, np.floor(repeats).astype(np.int64)


def plan_sequences(histogram: np.ndarray, capacity: int) -> list[tuple[tuple[tuple[int, int], ...], int]]:
    """What to put into sequences: ``(((length, pieces), ...), sequences)``; uses every piece once.

    ``histogram[n]`` is the number of pieces of ``n`` tokens.
    """
    left = histogram.astype(np.int64).copy()
    plan = []
    rows, repeats = fit_patterns(left, capacity)
    for k in np.argsort(-repeats, kind="stable"):
        if repeats[k] < 1:
            break
        lengths, each = np.unique(rows[k][rows[k] > 0], return_counts=True)
        times = int(min(repeats[k], (left[lengths] // each).min()))
        if times:
            left[lengths] -= each * times
            plan.append((tuple(zip(lengths.tolist(), each.tolist())), times))
    return plan + _best_fit(left, capacity)


def _best_fit(left: np.ndarray, capacity: int) -> list[tuple[tuple[tuple[int, int], ...], int]]:
    """Best fit, longest first, where equal sequences are handled as one entry with a count."""
    by_room: dict[int, list] = defaultdict(list)
    room_there = np.zeros(capacity + 1, bool)
    for length in np.flatnonzero(left)[::-1].tolist():
        count = int(left[length])
        while count:
            rooms = np.flatnonzero(room_there[length:])
            room = length + int(rooms[0]) if rooms.size else capacity
            held, sequences = by_room[room].pop() if rooms.size else ((), count)
            each = min(room // length, count)
            used = min(sequences, count // each)
            count -= used * each
            if rooms.size and used < sequences:
                by_room[room].append((held, sequences - used))
            by_room[room - each * length].append(((*held, (length, each)), used))
            room_there[[room, room - each * length]] = bool(by_room[room]), True
    return [entry for entries in by_room.values() for entry in entries]


def _places(plan: list, capacity: int) -> np.ndarray:
    """Per run of equal pieces, sorted: length, first rank, pieces in each sequence, first sequence, offset."""
    ranks = np.zeros(capacity + 1, np.int64)
    rows, first = [], 0
    for held, sequences in plan:
        offset = 0
        for length, each in held:
            rows.append((length, ranks[length], each, first, offset))
            ranks[length] += each * sequences
            offset += each * length
        first += sequences
    places = np.array(rows, np.int64).reshape(-1, 5)
    return places[np.lexsort((places[:, 1], places[:, 0]))]


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with a ``sequence_id`` and the piece's ``offset`` in that sequence.

    ``pieces`` holds ``doc_id, piece, length`` with lengths of 1 to
    ``capacity``; it is read twice, so pass a written or checkpointed table.
    No piece is dropped, an empty table gives an empty result, and repeated
    rows are packed each.
    """
    counts = pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()  # at most one row per length
    histogram = np.zeros(capacity + 1, np.int64)
    for row in counts:
        histogram[row.length] = row.n
    places = _places(plan_sequences(histogram, capacity), capacity)

    parts = 16 + int(histogram.max()) // _RANKED_TOGETHER
    parted = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parted.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")).select(
        "length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")
    )
    within = Window.partitionBy("length", "part").orderBy(*[c for c in pieces.columns if c != "length"])
    ranked = parted.withColumn("rank", F.row_number().over(within) - 1).join(starts, ["length", "part"]).withColumn(
        "rank", F.col("rank") + F.col("before")
    )

    # One sortable number for (length, rank): ranks stay below 2 ** 48.
    keys = (places[:, 0] << 48) + places[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        length, rank = length.to_numpy(np.int64), rank.to_numpy(np.int64)
        at = places[np.searchsorted(keys, (length << 48) + rank, side="right") - 1]
        sequence, slot = np.divmod(rank - at[:, 1], at[:, 2])
        return pd.DataFrame({"sequence_id": at[:, 3] + sequence, "offset": at[:, 4] + slot * length})

    return ranked.withColumn("place", place("length", "rank")).select(*pieces.columns, "place.sequence_id", "place.offset")


def pack_documents(docs: DataFrame, capacity: int = SEQUENCE_TOKENS, vocab: str | None = None) -> DataFrame:
    """Where every piece of every document goes: the columns of ``token_pieces``, ``sequence_id`` and ``offset``.

    ``docs`` needs ``doc_id`` and ``text``; a null text is empty and takes one
    sequence place for its end id.  Other columns are ignored.
    """
    return pack(materialize(token_pieces(docs, capacity, vocab=vocab)), capacity)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"))
