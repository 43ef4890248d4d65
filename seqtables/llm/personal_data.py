"""Personal data in texts, and the terms that give it away.

Patterns find e-mail and IP addresses, card and phone numbers.  Information
theory then finds what else discloses them: from all documents, how much more
often than by chance a term shares a document with a certain protected entity, in bits,
and how often the entity is there when the term is.  Terms above both thresholds are
reported wherever they occur, also where the entity itself is missing.

All steps are column expressions and aggregations.  Terms and entities are
paired only if their own counts allow both thresholds, which a fixed-size table
of slots tells without a join; exact joins on the small tables decide.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqtables.llm.columns import blank_spans, bound, count_kind, joined_spans, matches, replace_spans, span_texts, spans
from seqtables.plans.tables import read_table
from seqtables.session import materialize

# Possessive groups and the look-behind keep very long runs of such characters linear; the matches stay the same.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++")
IP = r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?+[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")

# Letters with their combining marks, which vowels are in many scripts.
LETTER = r"[\p{L}\p{M}]"
TERM = rf"{LETTER}+"
LEAST_DOCUMENTS = 5
LEAST_SHARE = 0.5
LEAST_BITS = 6.0
# Bytes of a table of slots, whatever the number of its keys.
SLOTS = 1 << 20


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    part = lambda p: F.coalesce(F.ltrim(p, F.lit("0")).try_cast("decimal(38,0)") > 255, F.length(p) > 38)
    return ~F.exists(F.split(value, r"\."), lambda p: (F.ltrim(p, F.lit("0")) != "") & part(p))


def _passes_luhn(digits: Column) -> Column:
    """Whether the last digit is the check digit that the others ask for."""
    value = lambda c, i: (c.cast("int") * (1 + i % 2))
    total = F.aggregate(
        F.transform(F.regexp_extract_all(F.reverse(digits), F.lit("[0-9]"), F.lit(0)), value),
        F.lit(0), lambda seen, v: seen + v % 10 + F.floor(v / 10).cast("int"),
    )
    return total % 10 == 0


def pattern_spans(text: Column) -> Column:
    """Spans of e-mail addresses, IP addresses, card numbers and phone numbers."""
    is_card = lambda m: F.length(_digits(m)).between(12, 19) & _passes_luhn(_digits(m))
    is_phone = lambda m: F.length(_digits(m)).between(9, 15)
    return F.concat(
        spans(matches(text, EMAIL), "email", 0, lambda m: F.lit(True)),
        spans(matches(text, IP), "ip", 1, _is_ip),
        spans(matches(text, CARD), "card", 2, is_card),
        spans(matches(text, PHONE), "phone", 3, is_phone),
    )


def _terms(text: Column) -> Column:
    """The distinct terms of a text, in lower case."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0)))


def _entities(text: Column, found: Column) -> Column:
    """The distinct protected entities of a text, as hashes."""
    return F.array_distinct(F.transform(span_texts(text, found), lambda s: F.xxhash64(s["kind"], s["value"])))


def _terms_beside(text: Column, found: Column) -> Column:
    """The terms of a text that stand outside its protected entities; none if it has no entity."""
    return F.when(F.size(found) > 0, F.array_intersect(_terms(text), _terms(blank_spans(text, found))))


def _slot(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(SLOTS)).cast("int")


def _slot_values(keys: DataFrame, pick: Callable[[str], Column] = F.max) -> Callable[[Column], Column]:
    """A lookup of ``keys(key, value)``: one byte per slot, collected as at most ``SLOTS`` rows.

    Of keys that share a slot, ``pick`` chooses the value; a slot without a key has 0.
    """
    slots = bytearray(SLOTS)
    for row in keys.groupBy(_slot(F.col("key")).alias("slot")).agg(pick("value").alias("value")).toLocalIterator():
        slots[row.slot] = row.value
    table = F.lit(slots)
    return lambda key: F.substring(table, _slot(key) + 1, F.lit(1))


def _in_slots(keys: DataFrame) -> Callable[[Column], Column]:
    """A test whether a key may be in the only column of ``keys``."""
    value = _slot_values(keys.toDF("key").withColumn("value", F.lit(1)))
    return lambda key: value(key) == F.lit(bytearray(b"\x01"))


def disclosing_terms(known: DataFrame, docs: DataFrame) -> DataFrame:
    """``term, bits``: the terms that reveal an entity.

    ``known`` holds the ``entities`` of each document and the ``terms`` beside
    them.  With n documents in all, of which n(t) hold the term, n(e) the
    entity and n(t, e) both, the disclosure is the pointwise mutual
    information log2(n n(t, e) / (n(t) n(e))).

    As n(t, e) is at most n(t) and n(e), neither may exceed n / 2^LEAST_BITS,
    nor n(t) exceed n(e) / LEAST_SHARE.  What does is left out before pairs are made.
    """
    n, rows = docs.count(), F.count(F.lit(1))
    most = n / 2**LEAST_BITS
    entities = materialize(known.select(F.explode("entities").alias("entity")).groupBy("entity").agg(
        rows.alias("n_entity")).where(F.col("n_entity").between(LEAST_DOCUMENTS, most)))
    # Powers of two that n(t) reaches and that n(e) / LEAST_SHARE stays below, from 1 on.
    power = lambda count: F.floor(F.log2(count)).cast("int")
    above = _slot_values(entities.select(F.col("entity").alias("key"), (power(F.col("n_entity") / LEAST_SHARE) + 1).alias("value")))
    # Slot tables are long literals: each stands once in a plan, and in one without joins.
    there = lambda keys, value: F.filter(
        F.transform(keys, lambda k: F.named_struct(F.lit("key"), k, F.lit("value"), value(k))),
        lambda k: k["value"] != F.lit(bytearray(b"\x00")))
    holding = materialize(known.select(bound(there("entities", above), lambda own: F.struct(
        own.alias("entities"), F.when(F.size(own) > 0, F.col("terms")).alias("terms"))).alias("own"))).select("own.*")

    beside = materialize(holding.select(F.explode("terms").alias("term")).groupBy("term").agg(
        rows.alias("n_beside")).where(F.col("n_beside") >= LEAST_DOCUMENTS))
    held = _in_slots(beside.select("term"))
    counted = materialize(docs.select(F.explode(F.filter(_terms(F.col("text")), held)).alias("term")).groupBy("term").agg(
        rows.alias("n_term")).where(F.col("n_term") <= most))
    terms = counted.join(beside, "term").where(F.col("n_beside") >= LEAST_SHARE * F.col("n_term")).select("term", "n_term")
    reached = _slot_values(terms.select(F.col("term").alias("key"), (power(F.col("n_term")) + 1).alias("value")), F.min)

    rare = holding.select(F.explode("entities").alias("of"), there("terms", reached).alias("terms"))
    pairs = rare.select(F.col("of.key").alias("entity"), F.explode(
        F.filter("terms", lambda t: t["value"] <= F.col("of.value"))).alias("held"))
    both = materialize(pairs.groupBy("entity", F.col("held.key").alias("term")).agg(rows.alias("both")).where(
        F.col("both") >= LEAST_DOCUMENTS))
    bits = F.log2(F.lit(n) * F.col("both") / (F.col("n_term") * F.col("n_entity")))
    return both.join(terms, "term").join(entities, "entity").where(
        F.col("both") >= LEAST_SHARE * F.col("n_term")
    ).groupBy("term").agg(F.max(bits).alias("bits")).where(F.col("bits") >= LEAST_BITS)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per document ``doc_id``, its spans by ``pattern`` and those of disclosing ``terms`` (kind ``term``).

    ``docs`` needs ``doc_id`` and ``text``.  Null and empty texts have no
    spans.  Rows that repeat a ``doc_id`` are kept and share their terms.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    text, found = F.col("text"), F.col("pattern")
    known = materialize(docs.withColumn("pattern", pattern_spans(text)).select(
        "doc_id", "pattern", _entities(text, found).alias("entities"), _terms_beside(text, found).alias("terms")))
    revealing = materialize(disclosing_terms(known, docs))

    held = _in_slots(revealing.select("term"))
    any_of = lambda terms: F.concat(F.lit(rf"(?iu)(?<!{LETTER})(?:"), F.array_join(terms, "|"), F.lit(rf")(?!{LETTER})"))
    located = materialize(docs.select("doc_id", bound(F.filter(_terms(text), held), lambda own: F.when(
        F.size(own) > 0, matches(text, any_of(own)))).alias("at"))).select("doc_id", F.explode("at").alias("at"))
    span = F.struct(F.col("at.start").alias("start"), F.lit(4).alias("rank"), F.col("at.end").alias("end"), F.lit("term").alias("kind"))
    terms = located.withColumn("term", F.lower("at.value")).join(revealing.select("term"), "term").groupBy("doc_id").agg(
        F.collect_set(span).alias("terms"))
    return known.select("doc_id", "pattern").join(terms, "doc_id", "left").withColumn(
        "terms", F.coalesce("terms", F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind in brackets; columns and other values stay."""
    found = find_personal_data(docs).dropDuplicates(["doc_id"])
    masked = docs.join(found.select("doc_id", F.concat("pattern", "terms").alias("personal_spans")), "doc_id", "left")
    return masked.withColumn("text", replace_spans(
        F.col("text"), F.col("personal_spans"), lambda s: F.concat(F.lit("["), s["kind"], F.lit("]"))
    )).select(*docs.columns)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: personal data by kind, a checksum of their spans, and all spans with those of disclosing terms."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    known = F.col("pattern")
    return found.select(
        "doc_id",
        *[count_kind(known, kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(joined_spans(known), 256).alias("base_sha256"),
        joined_spans(F.concat(known, "terms")).alias("spans"),
    )
