"""Column functions for delimited records, numbers, dates and labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.columns import ColumnOrName, to_col
from quarry.functions.text import escape_literal

# A plain decimal: optional sign, digits with an optional dot part, no exponent.
PLAIN_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"
# A decimal that may have an exponent, as programs write very large and very small numbers.
NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
# A plain integer: optional sign and digits.
PLAIN_INTEGER = r"^[+-]?\d+\z"
# A date written YYYY-MM-DD.
ISO_DATE = r"^\d{4}-\d{2}-\d{2}\z"


def split_fields(col: ColumnOrName, sep: str) -> Column:
    """Split on a literal separator; empty fields, trailing ones included, count."""
    return F.split(to_col(col), escape_literal(sep), -1)


def field_at(col: ColumnOrName, sep: str, index: int) -> Column:
    """0-based field of a split on a literal separator; NULL when it is missing."""
    return F.get(split_fields(col, sep), index)


def split_quoted(col: ColumnOrName, sep: str = ";") -> Column:
    """Split on a separator that is not inside double quotes.

    A field wrapped in double quotes loses them and `""` inside it becomes `"`.
    Lines without any quote take the plain split.
    """
    c = to_col(col)
    s = escape_literal(sep)
    outside_quotes = s + r'(?=(?:[^"]*"[^"]*")*[^"]*$)'
    parts = F.when(F.instr(c, '"') == 0, F.split(c, s, -1)).otherwise(F.split(c, outside_quotes, -1))

    def unquote(f: Column) -> Column:
        inner = f.substr(F.lit(2), F.length(f) - 2)
        return F.when(f.rlike(r'^"(?:[^"]|"")*"$'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)

    return F.transform(parts, unquote)


def parse_decimal(col: ColumnOrName, pattern: str = PLAIN_DECIMAL) -> Column:
    """A plain dot decimal, or other number of the given pattern, as a finite double; NULL for anything else."""
    c = to_col(col)
    value = c.try_cast("double")
    ok = c.rlike(pattern) & ~F.isnan(value) & (F.abs(value) < float("inf"))
    return F.when(ok, value)


def parse_long(col: ColumnOrName) -> Column:
    """A plain integer that fits in 64 bits; NULL for anything else."""
    c = to_col(col)
    return F.when(c.rlike(PLAIN_INTEGER), c.try_cast("bigint"))


def parse_iso_date(col: ColumnOrName) -> Column:
    """A real calendar date written YYYY-MM-DD; NULL for anything else."""
    c = to_col(col)
    return F.when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def parse_as(col: ColumnOrName, kind: str = "double") -> Column:
    """Text as a value of a Spark type; NULL for text that is malformed or out of range.

    Numbers are plain decimals or integers, dates YYYY-MM-DD.
    """
    if kind in ("tinyint", "smallint", "int", "integer", "bigint", "long"):
        return parse_long(col).try_cast(kind)
    if kind in ("double", "float") or kind.startswith("decimal"):
        return parse_decimal(col).try_cast(kind)
    if kind == "date":
        return parse_iso_date(col)
    if kind in ("string", "boolean", "timestamp", "timestamp_ntz"):
        return to_col(col).try_cast(kind)
    raise ValueError(f"no text form is defined for type {kind}")


def year_of(col: ColumnOrName) -> Column:
    """Calendar year of a date or a wall-clock timestamp; NULL for text that is neither."""
    return F.year(to_col(col).try_cast("date")).cast("int")


def hour_of(col: ColumnOrName) -> Column:
    """Hour of a wall-clock time as written, without time-zone conversion; NULL for text that is no time."""
    return F.hour(to_col(col).try_cast("timestamp_ntz")).cast("int")


def utc_date_of_epoch(col: ColumnOrName) -> Column:
    """UTC calendar date of epoch seconds, independent of the session zone."""
    return F.date_from_unix_date(F.floor(to_col(col) / 86400).cast("int"))


def safe_divide(a: ColumnOrName, b: ColumnOrName, default: object = 0) -> Column:
    """a / b, or `default` when b is zero."""
    a, b = to_col(a), to_col(b)
    return F.when(b == 0, F.lit(default)).otherwise(F.try_divide(a, b))


def band(
    col: ColumnOrName,
    edges: Sequence[float],
    labels: Sequence[str],
    other: str | None = None,
) -> Column:
    """Right-closed bins: [e0, e1], (e1, e2], ... labelled in order.

    Values outside [e0, e_last] and NULL get `other`.
    """
    if len(labels) != len(edges) - 1:
        raise ValueError("need one label per pair of consecutive edges")
    c = to_col(col)
    expr = F.when((c >= edges[0]) & (c <= edges[1]), F.lit(labels[0]))
    for lo, hi, label in zip(edges[1:-1], edges[2:], labels[1:]):
        expr = expr.when((c > lo) & (c <= hi), F.lit(label))
    return expr.otherwise(F.lit(other))


def format_record(cols: Sequence[ColumnOrName], sep: str = "\t", null: str = "") -> Column:
    """Join fields into one output line; NULL fields print as `null` text."""
    return F.concat_ws(sep, *[F.coalesce(to_col(c).cast("string"), F.lit(null)) for c in cols])
