"""Small helpers shared by the column functions."""

from __future__ import annotations

from typing import Union

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Union[Column, str]


def to_col(col: ColumnOrName) -> Column:
    """Accept a column or a column name."""
    return F.col(col) if isinstance(col, str) else col


def ntz(text: str) -> Column:
    """A TIMESTAMP_NTZ literal; wall-clock time, unaffected by the session zone."""
    return F.lit(text).cast("timestamp_ntz")


_EPOCH_NTZ = "1970-01-01 00:00:00"


def ntz_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole seconds from one TIMESTAMP_NTZ to another, truncated toward zero.

    NTZ subtraction is wall-clock arithmetic in every session zone, unlike
    `timestamp_diff`, which reads NTZ values as local times.
    """
    return (to_col(end) - to_col(start)).cast("bigint")


def ntz_micros(col: ColumnOrName) -> Column:
    """Microseconds of a TIMESTAMP_NTZ since 1970-01-01 00:00, read as UTC."""
    return ((to_col(col) - ntz(_EPOCH_NTZ)).cast("decimal(24,6)") * 1000000).cast("bigint")


def time_slot(ts: str, seconds: int) -> Column:
    """Start of the slot of so many seconds that holds a TIMESTAMP_NTZ, in microseconds since 1970."""
    return ntz_micros(ts) - F.pmod(ntz_micros(ts), F.lit(seconds * 1_000_000))


def ntz_to_instant(col: ColumnOrName) -> Column:
    """Read a wall-clock TIMESTAMP_NTZ as a UTC instant (TIMESTAMP).

    Exact and independent of the session zone; streaming watermarks and
    windows need a TIMESTAMP column.
    """
    return F.timestamp_micros(ntz_micros(col))


def instant_to_ntz(col: ColumnOrName) -> Column:
    """Inverse of `ntz_to_instant`: the UTC wall-clock time of an instant."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(to_col(col)), ntz(_EPOCH_NTZ))


def with_columns_once(df, columns: dict):
    """Add columns computed exactly once per row, even when later filters use them.

    Spark pushes a filter below the projection that defines its columns and
    inlines their expressions, so an expensive parse referenced by a filter
    and by the output runs twice. Columns produced by a generator are not
    inlined: a one-element `inline` makes them a boundary.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))
