"""Places of pattern matches in a text, as array columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Lengths are added up in chunks: appending to an array copies it, so one long array would take time with its square.
CHUNK = 512
#: Characters kept of the text on either side of a match.
BESIDE = 60
_MATCH = "array<struct<start:int,end:int,match:string,group:string,before:string,after:string>>"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running_totals(numbers: Column) -> Column:
    """Sums of an integer array up to and with each element."""

    def add(done: Column, x: Column) -> Column:
        return F.array_append(done, (F.coalesce(F.get(done, F.size(done) - 1), F.lit(0)) + x).cast("int"))

    def totals(xs: Column) -> Column:
        return F.aggregate(xs, F.array().cast("array<int>"), add)

    firsts = F.when(F.size(numbers) > 0, F.sequence(F.lit(1), F.size(numbers), F.lit(CHUNK))).otherwise(F.array().cast("array<int>"))
    chunks = F.transform(firsts, lambda first: totals(F.slice(numbers, first, F.lit(CHUNK))))

    def joined(chunks: Column) -> Column:
        ends = totals(F.transform(chunks, lambda c: F.element_at(c, -1)))
        return F.flatten(F.zip_with(chunks, ends, lambda c, end: F.transform(c, lambda x: x + end - F.element_at(c, -1))))

    return bound(chunks, joined)


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """All matches as (start, end, match, group, before, after), leftmost first and without overlaps.

    Places are in code points, the end exclusive. `before` and `after` are the nearest
    `BESIDE` characters up to the neighbouring match. The pieces between matches and the
    matches themselves add up to the places. A null text has no matches.
    """
    pieces, whole = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    groups = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    parts = F.arrays_zip(
        F.slice(pieces, F.lit(1), F.size(whole)).alias("before"), whole.alias("match"), groups.alias("group"), F.slice(pieces, F.lit(2), F.size(whole)).alias("after")
    )

    def place(part: Column, end: Column) -> Column:
        return F.struct(
            (end - F.length(part["match"])).alias("start"), end.alias("end"), part["match"].alias("match"), part["group"].alias("group"),
            F.right(part["before"], F.lit(BESIDE)).alias("before"), F.left(part["after"], F.lit(BESIDE)).alias("after"),
        )

    def placed(parts: Column) -> Column:
        lengths = F.transform(parts, lambda p: F.length(p["before"]) + F.length(p["match"]))
        return F.zip_with(parts, bound(lengths, running_totals), place)

    return F.when(text.rlike(pattern), bound(parts, placed)).otherwise(F.array().cast(_MATCH))
