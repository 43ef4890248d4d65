"""Column expressions that several operators share: bound values and text spans.

A span is a struct ``start, rank, end, kind`` in characters, ``end``
exclusive; arrays of spans sort by start, then by the rank of their kind.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Array items handled together, so that a match costs about as much in a text of very many as in one of few.
CHUNK = 256


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _chunks(items: Column) -> Column:
    """``items`` in arrays of at most ``CHUNK``."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(CHUNK))
    return F.transform(starts, lambda at: F.slice(items, at, F.lit(CHUNK)))


def _running(values: Column, start: Column, add: Callable[[Column, Column], Column]) -> Column:
    """``start`` and what it becomes as each of the integers ``values`` is added: one more entry than ``values``."""
    more = lambda seen, v: F.concat(seen, F.array(add(F.element_at(seen, -1), v)))
    return F.aggregate(values, F.array(start), more)


def running(values: Column, add: Callable[[Column, Column], Column]) -> Column:
    """For each of the integers ``values``, all those before it joined by ``add``, from 0 on.

    Growing an array copies it, so chunks grow their own and learn from a
    small array of chunk results where to start.
    """

    def joined(chunks: Column) -> Column:
        results = F.transform(chunks, lambda c: F.aggregate(c, F.lit(0), lambda seen, v: add(seen, v)))
        return F.flatten(F.zip_with(chunks, F.slice(_running(results, F.lit(0), add), F.lit(1), F.size(chunks)),
                                    lambda c, start: F.slice(_running(c, start, add), F.lit(1), F.size(c))))

    return bound(bound(values, _chunks), joined)


def matches(text: Column, pattern: str | Column) -> Column:
    """All matches of a regular expression, leftmost first: an array of ``start, end, value``.

    Positions count characters.  They follow from the lengths of the matches
    and of the pieces between them, so they cost nothing where none match.
    """
    regex = F.lit(pattern)  # a column stays one

    def located(gaps: Column, found: Column) -> Column:
        lengths = F.zip_with(found, F.slice(gaps, F.lit(1), F.size(found)), lambda v, gap: F.length(v) + F.length(gap))

        def span(value: Column, i: Column, before: Column) -> Column:
            start = F.get(before, i) + F.length(F.get(gaps, i))
            return F.struct(start.alias("start"), (start + F.length(value)).alias("end"), value.alias("value"))

        return bound(running(lengths, lambda a, b: a + b), lambda before: F.transform(
            found, lambda value, i: span(value, i, before)))

    return F.when(F.rlike(text, regex), bound(
        F.regexp_extract_all(text, regex, F.lit(0)),
        lambda found: bound(F.split(text, regex, -1), lambda gaps: located(gaps, found)),
    ))


def spans(found: Column, kind: str, rank: int, valid: Callable[[Column], Column]) -> Column:
    """The matches whose value is ``valid``, as spans of a kind; an empty array for null."""
    kept = F.filter(found, lambda m: valid(m["value"]))
    made = F.transform(kept, lambda m: F.struct(
        m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind")))
    return F.coalesce(made, F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>"))


def joined_spans(found: Column) -> Column:
    """Spans in order, written as ``kind:start:end`` and joined by commas."""
    return F.array_join(F.transform(F.sort_array(found), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(found: Column, kind: str) -> Column:
    """Spans of one kind."""
    return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long")


def blank_spans(text: Column, found: Column) -> Column:
    """``text`` with a space for every character of a span, so that all others keep their places."""
    return _rebuilt(text, found, lambda s, covered: F.repeat(F.lit(" "), s["end"] - F.greatest(covered, s["start"])))


def replace_spans(text: Column, found: Column, mark: Callable[[Column], Column]) -> Column:
    """``text`` with every span replaced by ``mark(span)``; of overlapping spans the first one's mark stands."""
    return _rebuilt(text, found, lambda s, covered: F.when(s["start"] >= covered, mark(s)).otherwise(""))


def _rebuilt(text: Column, found: Column, instead: Callable[[Column, Column], Column]) -> Column:
    """``text`` with each span, in order, replaced by ``instead(span, end of the spans before)``.

    Reaching a place in a long text means walking there, so each chunk of
    spans cuts its own stretch out of the text first and works on that.
    """

    def rebuilt(chunk: Column) -> Column:
        first = F.get(chunk, F.lit(0))["covered"]
        until = F.array_max(F.transform(chunk, lambda x: F.greatest(x["covered"], x["span"]["end"])))

        def part(stretch: Column, x: Column) -> Column:
            gap = F.greatest(x["span"]["start"] - x["covered"], F.lit(0))
            return F.concat(F.substring(stretch, x["covered"] - first + 1, gap), instead(x["span"], x["covered"]))

        return bound(F.substring(text, first + 1, until - first), lambda stretch: F.array_join(
            F.transform(chunk, lambda x: part(stretch, x)), ""))

    def joined(ordered: Column) -> Column:
        covered = running(F.transform(ordered, lambda s: s["end"]), F.greatest)
        placed = F.zip_with(ordered, covered, lambda s, c: F.struct(s.alias("span"), c.alias("covered")))
        rest = F.substring(text, F.array_max(F.transform(ordered, lambda s: s["end"])) + 1, F.length(text))
        return F.concat(F.array_join(F.transform(bound(placed, _chunks), rebuilt), ""), rest)

    return F.when(F.size(found) > 0, bound(F.sort_array(found), joined)).otherwise(text)


def span_texts(text: Column, found: Column) -> Column:
    """What each span of ``found``, in order of their starts, covers of ``text``: structs of ``kind`` and ``value``."""

    def values(chunk: Column) -> Column:
        first = F.get(chunk, F.lit(0))["start"]
        length = F.array_max(F.transform(chunk, lambda s: s["end"])) - first
        return bound(F.substring(text, first + 1, length), lambda stretch: F.transform(chunk, lambda s: F.struct(
            s["kind"].alias("kind"), F.substring(stretch, s["start"] - first + 1, s["end"] - s["start"]).alias("value"))))

    return F.when(F.size(found) > 0, F.flatten(F.transform(bound(F.sort_array(found), _chunks), values))).otherwise(
        F.array().cast("array<struct<kind:string,value:string>>"))
