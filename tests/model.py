"""Plain-Python models of the decoders, written from the format rules.

They work on one text at a time with Python's ``re`` and share no code with
the Spark operators, so tests can compare the two on whole tables.
"""

from __future__ import annotations

import re

SEP = re.compile(r"\n@(?![^\n]*(?:\n+@|\n*\Z))")
LEGAL_QUALITY = re.compile(r"[!-~]*")


def fastq_fragments(text: str):
    """(record_id, fragment) for every non-empty fragment."""
    return [(i, f) for i, f in enumerate(SEP.split(text)) if f != ""]


def fastq_lines_of(fragment: str):
    body = fragment[1:] if fragment.startswith("@") else fragment
    return body.rstrip("\n").split("\n")


def decode_fastq(text: str, path: str):
    rows = []
    for rid, frag in fastq_fragments(text):
        lines = fastq_lines_of(frag)
        if len(lines) < 4 or not LEGAL_QUALITY.fullmatch(lines[3]):
            continue
        header, seq, qual = lines[0], lines[1], lines[3]
        seq_id, _, desc = header.partition(" ")
        rows.append((seq_id, desc, seq, len(seq), [ord(c) - 33 for c in qual], rid, path))
    return rows


def malformed_fastq(text: str, path: str):
    rows = []
    for rid, frag in fastq_fragments(text):
        lines = fastq_lines_of(frag)
        if len(lines) < 4:
            rows.append((path, rid, "too_few_lines", frag[:50]))
        elif not LEGAL_QUALITY.fullmatch(lines[3]):
            rows.append((path, rid, "bad_quality_char", frag[:50]))
    return rows


def record_lines(lines_sorted):
    """(record_id, first_line_number, line_count) from (line_number, line) pairs in order."""
    text = "".join(line + "\n" for _, line in lines_sorted)
    out = []
    line_at = 0
    for rid, frag in enumerate(SEP.split(text)):
        n = frag.count("\n") + 1
        # the last fragment carries the text's final newline, which ends no line
        if rid == len(SEP.split(text)) - 1:
            n -= 1
        if frag != "":
            out.append((rid, lines_sorted[line_at][0], n))
        line_at += n
    return out


NUC = set("ACGTNacgtn")


def valid_sequence(seq, length, letters):
    return seq is not None and length is not None and set(seq) <= letters and len(seq) == length


def valid_read(seq, length, scores):
    return valid_sequence(seq, length, NUC) and scores is not None and len(scores) == length
