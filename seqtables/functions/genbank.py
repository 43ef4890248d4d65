"""Column expressions that read the feature tables of GenBank text.

A file holds records, each ending at a ``//`` line.  A record's feature table
is the lines after ``FEATURES`` up to the next line that does not start with
a space.  A feature starts on a line with five spaces and its key; lines
indented by 21 spaces continue it.  Its location runs from column 22 to its
first qualifier; a qualifier is ``/name=value`` or a bare ``/name`` at column
22, where a quoted value may run over several lines.

All parsing is done with Java regular expressions and higher-order array
functions, so a file is parsed inside the JVM in the task that reads it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RECORD_END = r"(?m)^//[^\n]*(?:\n|\z)"
FEATURE_BLOCK = r"(?ms)^FEATURES[^\n]*\n(.*?)(?=^(?! )|\z)"
FEATURE_START = r"\n(?= {5}\S)"
FEATURE_KEY = r"\A {5}(\S+)"
FEATURE_LOCATION = r"\A {5}\S+[ \t]*([^\n]*(?:\n {21}(?!/)[^\n]*)*)"
QUALIFIER = r"\n {21}/([^=\s]+)(?:=(\"(?:[^\"]++|\"\")*+\"|[^\n]*))?"
# Remote parts of a location name another entry ("ACC.1:10..20"); the
# accession is dropped before taking numbers.
REMOTE_ACCESSION = r"[A-Za-z_][A-Za-z0-9_.]*:"
LOCATION_PART = r"(\d+)(?:(\.\.|\^)(\d+))?"


def feature_texts(text: Column) -> Column:
    """Array of feature texts of every record of a GenBank text, in file order."""
    normal = F.replace(text, F.lit("\r\n"), F.lit("\n"))
    recs = F.split(normal, RECORD_END, -1)
    blocks = F.transform(recs, lambda r: F.regexp_extract(r, FEATURE_BLOCK, 1))
    per_record = F.transform(
        blocks, lambda b: F.filter(F.split(b, FEATURE_START, -1), lambda f: F.trim(f) != "")
    )
    return F.flatten(per_record)


def feature_type(feature: Column) -> Column:
    """Feature key (type) of a feature text, such as CDS or region."""
    return F.regexp_extract(feature, FEATURE_KEY, 1)


def feature_location(feature: Column) -> Column:
    """Location text with all white space removed."""
    return F.regexp_replace(F.regexp_extract(feature, FEATURE_LOCATION, 1), r"\s+", "")


def qualifier_names(feature: Column) -> Column:
    """Qualifier names of a feature text in order, repeats kept."""
    return F.regexp_extract_all(feature, F.lit(QUALIFIER), 1)


def _clean_value(name: Column, raw: Column) -> Column:
    joined = F.when(name == "translation", F.regexp_replace(raw, r"[ \t]*\n[ \t]*", "")).otherwise(
        F.regexp_replace(raw, r"[ \t]*\n[ \t]*", " ")
    )
    quoted = joined.startswith('"') & joined.endswith('"') & (F.length(joined) >= 2)
    inner = F.replace(F.substr(joined, F.lit(2), F.length(joined) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(joined)


def qualifier_raw_values(feature: Column) -> Column:
    """Raw values aligned with :func:`qualifier_names` (quotes and line breaks kept)."""
    return F.regexp_extract_all(feature, F.lit(QUALIFIER), 2)


def clean_values(names: Column, raws: Column) -> Column:
    """Cleaned values ('' for a bare name): lines joined, outer quotes removed, '""' unescaped."""
    return F.zip_with(names, raws, _clean_value)


def qualifier_map(names: Column, values: Column) -> Column:
    """Map of each qualifier name to all its values in order."""
    pairs = F.zip_with(names, values, lambda n, v: F.struct(n.alias("n"), v.alias("v")))
    keys = F.array_distinct(names)
    vals = F.transform(keys, lambda k: F.transform(F.filter(pairs, lambda p: p["n"] == k), lambda p: p["v"]))
    return F.map_from_arrays(keys, vals)


def location_bounds(location: Column) -> Column:
    """Struct of the outer zero-based start and exclusive end of a location.

    ``a..b`` spans (a-1, b), a single base ``a`` spans (a-1, a) and a site
    ``a^b`` spans (a, a); strand, joins, fuzziness and remote accessions are
    ignored.  Both are NULL when the location holds no number.
    """
    plain = F.regexp_replace(F.regexp_replace(location, REMOTE_ACCESSION, ""), r"[<>]", "")
    firsts = F.regexp_extract_all(plain, F.lit(LOCATION_PART), 1)
    ops = F.regexp_extract_all(plain, F.lit(LOCATION_PART), 2)
    lasts = F.regexp_extract_all(plain, F.lit(LOCATION_PART), 3)
    starts = F.zip_with(firsts, ops, lambda a, op: F.when(op == "^", a.cast("long")).otherwise(a.cast("long") - 1))
    ends = F.transform(
        firsts,
        lambda a, i: F.when(F.get(ops, i) == "..", F.get(lasts, i).cast("long")).otherwise(a.cast("long")),
    )
    return F.struct(F.array_min(starts).alias("start"), F.array_max(ends).alias("end"))


def is_sound_location(location: Column) -> Column:
    """Whether a location is in GenBank's notation: spans, bases and sites, however nested.

    Each pass replaces the innermost operators by a mark, so as many passes as
    there are opening brackets always suffice.
    """
    part = rf"(?:{REMOTE_ACCESSION})?[<>]?\d+(?:(?:\.\.|\^)[<>]?\d+)?"
    marked = F.regexp_replace(location, part, "@")
    passes = F.sequence(F.lit(0), F.length(location) - F.length(F.replace(location, F.lit("("), F.lit(""))))
    reduced = F.aggregate(passes, marked, lambda seen, _: F.regexp_replace(seen, r"(?:complement|join|order)\(@(?:,@)*+\)", "@"))
    return F.coalesce((reduced == "@") & ~F.contains(location, F.lit("@")), F.lit(False))


def path_part(path: Column, k: int) -> Column:
    """The k-th '/'-separated segment of a path, counted from the end for negative k."""
    return F.try_element_at(F.split(path, "/", -1), F.lit(k))


def sequence_records(text: Column) -> Column:
    """Array of the records of a GenBank text, each ended by a line ``//``; what follows the last such line is left out."""
    parts = F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), r"(?<![^\n])//(?:\n|\z)", -1)
    return F.slice(parts, F.lit(1), F.size(parts) - 1)


def sequence_struct(record: Column) -> Column:
    """Typed contig columns (without provenance) of one record."""
    version = F.regexp_extract(record, r"(?<![^\n])VERSION[^\S\n]+(\S+)", 1)
    definition = F.regexp_extract(record, r"(?<![^\n])DEFINITION([^\n]*(?:\n [^\n]*)*)", 1)
    after_origin = F.get(F.split(record, r"(?<![^\n])ORIGIN[^\n]*", 2), 1)
    sequence = F.coalesce(F.regexp_replace(after_origin, r"[\d\s]+", ""), F.lit(""))
    return F.struct(
        F.nullif(version, F.lit("")).alias("seq_id"),
        F.trim(F.array_join(F.transform(F.split(definition, "\n"), lambda line: F.trim(line)), " ")).alias("desc"),
        sequence.alias("sequence"), F.length(sequence).cast("long").alias("length"),
    )
