"""Cut whole file texts into records and decode them into typed tables.

The input is a *file corpus*: a DataFrame with one row per file holding
``file_path`` and its whole ``text``.  Cutting uses ``split`` with the
format's separator and ``posexplode`` for the record number, so the work is a
generator over each row with no shuffle.  A record format bundles the
separator, a decoder from fragment to typed struct, and the kind of table the
decoder produces; new text formats only need a new :class:`RecordFormat`.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqtables import kinds
from seqtables.functions import fasta, fastq
from seqtables.operators import split_records

DEFAULT_BUNDLE_MARKER = "\n>>>>>file_path:"


@dataclass(frozen=True)
class RecordFormat:
    """How to read one text format.

    ``separator`` is a Java regular expression that cuts a whole text into
    fragments (separators are removed).  ``prepare`` maps a fragment to an
    intermediate value (typically its lines), computed once per fragment;
    ``accept`` tells from it whether the fragment is well formed and
    ``decode`` builds the struct of the kind's columns.  ``bundle_marker``
    starts each packed file in a bundle.

    Big files are read in blocks of lines if records begin exactly at the
    lines that start with ``line_start``, or if ``decode_blocks`` decodes such
    blocks itself.  Files of any other format can be read in splits if it
    names its literal ``delimiter``; see ``delimited_format``.
    """

    name: str
    separator: str
    prepare: Callable[[Column], Column]
    accept: Callable[[Column], Column]
    decode: Callable[[Column], Column]
    kind: kinds.Kind
    bundle_marker: str = DEFAULT_BUNDLE_MARKER
    line_start: str | None = None
    decode_blocks: Callable[[DataFrame], DataFrame] | None = None
    delimiter: str | None = None


def literal(text: str) -> str:
    """A Java regular expression that matches just ``text``."""
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def delimited_format(name: str, delimiter: str, decode: Callable[[Column], Column], kind: kinds.Kind,
                     accept: Callable[[Column], Column] = lambda fragment: F.lit(True)) -> RecordFormat:
    """A format whose records stand between literal delimiters, within a line or across lines."""
    return RecordFormat(name, literal(delimiter), lambda fragment: fragment, accept, decode, kind, delimiter=delimiter)


def _fastq_accept(lines: Column) -> Column:
    return (F.size(lines) >= 4) & F.get(lines, 3).rlike(fastq.LEGAL_QUALITY)


def _fastq_decode(lines: Column) -> Column:
    return fastq.read_struct(F.get(lines, 0), F.get(lines, 1), F.get(lines, 3), checked=True)


FASTQ = RecordFormat("fastq", fastq.RECORD_SEPARATOR, fastq.fragment_lines, _fastq_accept, _fastq_decode, kinds.READ,
                     decode_blocks=split_records.decode_split_records)
FASTA_CONTIGS = RecordFormat("fasta_contigs", fasta.RECORD_SEPARATOR, fasta.fasta_lines, lambda _: F.lit(True),
                             fasta.fasta_struct, kinds.CONTIG, line_start=">")
FASTA_PROTEINS = RecordFormat("fasta_proteins", fasta.RECORD_SEPARATOR, fasta.fasta_lines, lambda _: F.lit(True),
                              fasta.fasta_struct, kinds.PROTEIN, line_start=">")


def explode_records(corpus: DataFrame, fmt: RecordFormat = FASTQ) -> DataFrame:
    """One row per non-empty fragment: ``file_path, record_id, fragment``.

    ``record_id`` is the zero-based fragment position in the file, counting
    empty fragments, so joining all fragments with the separator gives the
    text back.
    """
    return (
        corpus.select("file_path", F.posexplode(F.split("text", fmt.separator, -1)).alias("pos", "fragment"))
        .where(F.col("fragment") != "")
        .select("file_path", F.col("pos").cast("long").alias("record_id"), "fragment")
    )


def decode_records(fragments: DataFrame, fmt: RecordFormat = FASTQ) -> DataFrame:
    """Typed rows of well-formed fragments in the kind's column order; others are dropped.

    The prepared value is its own column, and rows come out of ``inline``
    over a one-element (or NULL) array, so each fragment is cut into lines
    once and no filter re-evaluates the decoder.
    """
    prepared = fragments.select("file_path", "record_id", fmt.prepare(F.col("fragment")).alias("_p"))
    p = F.col("_p")
    rows = prepared.select("record_id", "file_path", F.inline(F.when(fmt.accept(p), F.array(fmt.decode(p)))))
    return rows.select(*[f.name for f in fmt.kind.schema.fields])


def load_corpus(corpus: DataFrame, fmt: RecordFormat = FASTQ) -> DataFrame:
    """Cut and decode every file of a corpus into the format's kind of table."""
    return decode_records(explode_records(corpus, fmt), fmt)


def load_blocks(blocked: DataFrame, fmt: RecordFormat = FASTQ) -> DataFrame:
    """Decode big files given as blocks of lines; the rows are those of ``load_corpus`` over the whole texts."""
    if fmt.decode_blocks:
        return fmt.decode_blocks(blocked)
    if fmt.line_start is None:
        raise ValueError(f"records of format '{fmt.name}' can only be cut from whole texts")
    return decode_records(split_records.cut_at_line_starts(blocked, fmt.line_start), fmt)


def fastq_malformed(fragments: DataFrame) -> DataFrame:
    """Fragments the FASTQ decoder drops, with ``reason`` and the first 50 characters."""
    lines = fastq.fragment_lines(F.col("fragment"))
    reason = fastq.malformed_reason(F.size(lines) >= 4, F.get(lines, 3))
    return (
        fragments.select("file_path", "record_id", reason.alias("reason"), F.substr("fragment", F.lit(1), F.lit(50)).alias("fragment_prefix"))
        .where(F.col("reason").isNotNull())
    )


def fastq_headers(fragments: DataFrame) -> DataFrame:
    """Read id and description of every fragment's first line."""
    header = F.get(fastq.fragment_lines(F.col("fragment")), 0)
    return fragments.select(
        "file_path", "record_id", fastq.header_id(header).alias("seq_id"), fastq.header_desc(header).alias("desc")
    )


def fastq_quality(fragments: DataFrame) -> DataFrame:
    """Phred+33 scores of line 4 of every fragment that has at least four lines."""
    lines = fastq.fragment_lines(F.col("fragment"))
    return fragments.where(F.size(lines) >= 4).select(
        "file_path", "record_id", fastq.phred33(F.get(lines, 3)).alias("quality_scores")
    )
