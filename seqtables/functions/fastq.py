"""Column expressions that decode FASTQ text.

A FASTQ record is four lines: ``@id[ description]``, bases, ``+``, and one
Phred+33 quality character per base.  Files are cut into record fragments at
``\\n@``; because ``@`` is also a legal quality character, a ``\\n@`` whose
line is followed (after any blank lines) by another ``@`` line, or only by
blank lines up to the end, is a quality line and not a record start.

Everything here is a plain Column expression evaluated in the JVM, so a decode
is a projection that Spark pipelines with the scan that feeds it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Record boundary: "\n@" unless the rest of its line is followed by newlines
# and another "@", or by newlines up to the end of the text.
RECORD_SEPARATOR = r"\n@(?![^\n]*(?:\n+@|\n*\z))"

# A quality line holds only the printable characters "!" (33) to "~" (126).
LEGAL_QUALITY = r"\A[!-~]*\z"

# Phred+33: "!" is score 0.
PHRED_OFFSET = 33


def split_records(text: Column) -> Column:
    """Array of record fragments of a whole FASTQ text, empty ones included."""
    return F.split(text, RECORD_SEPARATOR, -1)


def strip_leading(text: Column, prefix: str) -> Column:
    """Remove one leading ``prefix`` if present."""
    return F.when(text.startswith(prefix), F.substr(text, F.lit(len(prefix) + 1))).otherwise(text)


def fragment_lines(fragment: Column) -> Column:
    """Lines of a fragment after removing one leading '@' and all trailing newlines."""
    body = F.regexp_replace(strip_leading(fragment, "@"), r"\n+\z", "")
    return F.split(body, "\n", -1)


def phred33(quality: Column, checked: bool = False) -> Column:
    """Scores of a quality line; NULL when it holds a character outside '!'..'~'.

    With ``checked`` the caller has already tested the characters.
    """
    chars = F.split(quality, "", -1)
    scores = F.transform(chars, lambda c: (F.ascii(c) - PHRED_OFFSET).cast("tinyint"))
    decoded = F.when(quality == "", F.array().cast("array<tinyint>")).otherwise(scores)
    if checked:
        return decoded
    return F.when(quality.rlike(LEGAL_QUALITY), decoded)


def header_id(header: Column) -> Column:
    """Read id: the header before its first space (tabs do not split)."""
    return F.substring_index(header, " ", 1)


def header_desc(header: Column) -> Column:
    """Description: the header after its first space, '' when there is none."""
    return F.coalesce(F.get(F.split(header, " ", 2), 1), F.lit(""))


def read_struct(header: Column, sequence: Column, quality: Column, checked: bool = False) -> Column:
    """Typed read columns (without provenance) from header, bases and quality lines."""
    return F.struct(
        header_id(header).alias("seq_id"),
        header_desc(header).alias("desc"),
        sequence.alias("sequence"),
        F.length(sequence).cast("long").alias("length"),
        phred33(quality, checked).alias("quality_scores"),
    )


def malformed_reason(line_count_ok: Column, quality: Column) -> Column:
    """Why a fragment cannot be decoded, or NULL when it can."""
    return (
        F.when(~line_count_ok, F.lit("too_few_lines"))
        .when(~quality.rlike(LEGAL_QUALITY), F.lit("bad_quality_char"))
    )
