"""Table kinds: a name, a fixed schema and a row rule.

A kind describes one family of sequence tables.  Its rule is a boolean Column,
so validation is an ordinary filter or aggregate that Catalyst can fuse with
the scan and decode that produce the rows.  Rules never yield NULL: a NULL met
anywhere makes the row invalid, so the valid and invalid rows of a table
always partition it.

Built-in kinds:

* contig       nucleotide sequences over ``ACGTN`` in either case
* protein      any ASCII letter, ``*`` and ``_``
* read         contig letters plus one quality score per base
* paired read  the read rule on both mates
* feature      flattened GenBank features (no row rule)

Users make their own with :func:`sequence_kind` (an alphabet and an optional
extra rule) or by constructing :class:`Kind` directly.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seqtables.errors import SchemaMismatchError

# Letters of each built-in alphabet.
NUCLEOTIDE_LETTERS = "ACGTNacgtn"
PROTEIN_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz*_"

_SEQUENCE_FIELDS = [
    T.StructField("seq_id", T.StringType()),
    T.StructField("desc", T.StringType()),
    T.StructField("sequence", T.StringType()),
    T.StructField("length", T.LongType()),
]
_QUALITY = T.ArrayType(T.ByteType())
_PROVENANCE_FIELDS = [
    T.StructField("record_id", T.LongType()),
    T.StructField("file_path", T.StringType()),
]

SEQUENCE_SCHEMA = T.StructType(_SEQUENCE_FIELDS + _PROVENANCE_FIELDS)
READ_SCHEMA = T.StructType(
    _SEQUENCE_FIELDS + [T.StructField("quality_scores", _QUALITY)] + _PROVENANCE_FIELDS
)
PAIRED_READ_SCHEMA = T.StructType(
    _SEQUENCE_FIELDS
    + [
        T.StructField("quality_scores", _QUALITY),
        T.StructField("sequence_2", T.StringType()),
        T.StructField("length_2", T.LongType()),
        T.StructField("quality_scores_2", _QUALITY),
    ]
    + _PROVENANCE_FIELDS
)
FEATURE_SCHEMA = T.StructType(
    [
        T.StructField("dataset_name", T.StringType(), False),
        T.StructField("genome_name", T.StringType(), False),
        T.StructField("file_name", T.StringType(), False),
        T.StructField("feature_type", T.StringType(), False),
        T.StructField(
            "feature_qualifiers",
            T.MapType(T.StringType(), T.ArrayType(T.StringType(), False), False),
            False,
        ),
        T.StructField("feature_start", T.LongType(), False),
        T.StructField("feature_end", T.LongType(), False),
    ]
)


def only_letters(seq: Column, letters: str) -> Column:
    """True when every character of ``seq`` is one of ``letters`` (NULL for NULL input).

    Deleting the allowed letters with ``translate`` and testing for an empty
    remainder is a single linear pass with no regular expression.
    """
    return F.length(F.translate(seq, letters, "")) == 0


def sequence_rule(seq: Column, length: Column, letters: str) -> Column:
    """Letters drawn from the alphabet and a character count equal to ``length``."""
    return only_letters(seq, letters) & (F.length(seq).cast("long") == length)


def scores_match(scores: Column, length: Column) -> Column:
    """One quality score per base; NULL arrays fail."""
    return scores.isNotNull() & (F.size(scores).cast("long") == length)


@dataclass(frozen=True)
class Kind:
    """A named table kind.

    ``schema`` fixes the column names, order and types (``None`` accepts any
    schema).  ``rule`` builds the row rule as a Column over the kind's columns
    (``None`` means every row is valid).
    """

    name: str
    schema: T.StructType | None
    rule_builder: Callable[[], Column] | None = None

    def rule(self) -> Column:
        """Row rule that is never NULL."""
        if self.rule_builder is None:
            return F.lit(True)
        return F.coalesce(self.rule_builder(), F.lit(False))


def sequence_kind(
    name: str,
    letters: str,
    schema: T.StructType = SEQUENCE_SCHEMA,
    extra: Callable[[], Column] | None = None,
) -> Kind:
    """Kind whose rule is: sequence over ``letters``, its length equal to ``length``,
    and the optional ``extra`` rule."""

    def build() -> Column:
        rule = sequence_rule(F.col("sequence"), F.col("length"), letters)
        return rule & extra() if extra is not None else rule

    return Kind(name, schema, build)


def _read_extra() -> Column:
    return scores_match(F.col("quality_scores"), F.col("length"))


def _second_mate() -> Column:
    return _read_extra() & sequence_rule(
        F.col("sequence_2"), F.col("length_2"), NUCLEOTIDE_LETTERS
    ) & scores_match(F.col("quality_scores_2"), F.col("length_2"))


CONTIG = sequence_kind("contig", NUCLEOTIDE_LETTERS)
PROTEIN = sequence_kind("protein", PROTEIN_LETTERS)
READ = sequence_kind("read", NUCLEOTIDE_LETTERS, READ_SCHEMA, _read_extra)
PAIRED_READ = sequence_kind("paired_read", NUCLEOTIDE_LETTERS, PAIRED_READ_SCHEMA, _second_mate)
FEATURE = Kind("feature", FEATURE_SCHEMA)

BUILT_IN_KINDS = {k.name: k for k in (CONTIG, PROTEIN, READ, PAIRED_READ, FEATURE)}


def _shape(dt: T.DataType):
    """Type without nullability or metadata, for comparison."""
    if isinstance(dt, T.StructType):
        return ("struct", tuple((f.name, _shape(f.dataType)) for f in dt.fields))
    if isinstance(dt, T.ArrayType):
        return ("array", _shape(dt.elementType))
    if isinstance(dt, T.MapType):
        return ("map", _shape(dt.keyType), _shape(dt.valueType))
    return dt.simpleString()


def schema_matches(actual: T.StructType, expected: T.StructType | None) -> bool:
    """Names, order and types equal; nullability and field metadata are ignored."""
    if expected is None:
        return True
    return _shape(actual) == _shape(expected)


def conform(df: DataFrame, kind: Kind) -> DataFrame:
    """Accept ``df`` as ``kind`` or raise :class:`SchemaMismatchError`."""
    if not schema_matches(df.schema, kind.schema):
        raise SchemaMismatchError(
            f"columns do not match kind '{kind.name}': got {df.schema.simpleString()}, "
            f"expected {kind.schema.simpleString()}"
        )
    return df
