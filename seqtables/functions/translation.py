"""Column expressions that translate nucleotide sequences into proteins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The standard genetic code: amino acids of all codons, each base in the order T, C, A, G; "*" is a stop.
BASES = "TCAG"
AMINO_ACIDS = "FFLLSSSSYY**CC*WLLLLPPPPHHQQRRRRIIIMTTTTNNKKSSRRVVVVAAAADDEEGGGG"


def translate_codons(bases: Column) -> Column:
    """One letter per whole codon of an upper-case sequence; ``X`` for a codon that holds N."""
    # A codon is a number of three digits to base 4: its place in the table.
    codons = F.regexp_extract_all(F.translate(bases, BASES, "0123"), F.lit("..."), F.lit(0))
    letter = lambda c: F.substring(F.lit(AMINO_ACIDS), F.conv(c, 4, 10).cast("int") + 1, F.lit(1))
    return F.array_join(F.transform(codons, lambda c: F.when(c.contains("N"), "X").otherwise(letter(c))), "")


def open_frames(protein: Column, least: int) -> Column:
    """Array of ``at, protein``: from the first M after a stop to the next stop, of at least ``least`` letters.

    ``protein`` is a whole translated frame; ``at`` counts its letters before
    the M.  What follows the last stop is no open frame.
    """
    # Closed parts only: one regular expression, as the whole frame is costly to derive twice.
    closed = F.regexp_extract_all(protein, F.lit(r"[^*]*+\*"), F.lit(0))
    none = F.array().cast("array<struct<at:int,protein:string>>")

    def add(seen: Column, ended: Column) -> Column:
        part = F.rtrim(ended, F.lit("*"))
        skipped = F.instr(part, "M") - 1
        found = F.struct((seen["at"] + skipped).alias("at"), F.substr(part, skipped + 1).alias("protein"))
        long_enough = (skipped >= 0) & (F.length(part) - skipped >= least)
        return F.struct((seen["at"] + F.length(part) + 1).alias("at"),
                        F.when(long_enough, F.concat(seen["found"], F.array(found))).otherwise(seen["found"]).alias("found"))

    return F.aggregate(closed, F.struct(F.lit(0).alias("at"), none.alias("found")), add, lambda seen: seen["found"])
