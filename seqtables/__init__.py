"""seqtables: sequencing and gene-cluster annotation data as Spark DataFrames.

The package turns FASTQ, FASTA and GenBank text into typed tables, checks
them against sequence kinds (contig, protein, read, paired read), stores them
as Parquet tagged with their kind, and summarises them.  Every operator takes
and returns DataFrames built from Spark's own sources and column expressions,
so it composes with ordinary DataFrame and SQL code and runs wherever Spark
runs.

Sub-packages:

* ``functions``  column expressions (decoders, validity rules, sequence maths)
* ``sources``    readers for files, bundles, split big files and listings
* ``operators``  DataFrame-to-DataFrame operators
* ``plans``      end-to-end jobs over a folder of input tables
* ``streaming``  incremental ingestion with Structured Streaming
"""

from seqtables.errors import (
    KindMismatchError,
    MissingKindTagError,
    SchemaMismatchError,
    StageMismatchError,
)
from seqtables.kinds import (
    CONTIG,
    FEATURE,
    PAIRED_READ,
    PROTEIN,
    READ,
    Kind,
    conform,
    schema_matches,
    sequence_kind,
)

__all__ = [
    "CONTIG",
    "FEATURE",
    "PAIRED_READ",
    "PROTEIN",
    "READ",
    "Kind",
    "KindMismatchError",
    "MissingKindTagError",
    "SchemaMismatchError",
    "StageMismatchError",
    "conform",
    "schema_matches",
    "sequence_kind",
]
