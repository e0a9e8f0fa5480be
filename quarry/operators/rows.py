"""Row-level DataFrame operators: filters, validation and extraction."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quarry.functions.fields import parse_as
from quarry.functions.text import is_blank, tokenize


def drop_header_lines(df: DataFrame, col: str, prefix: str) -> DataFrame:
    """Drop every line that starts like the header, wherever it occurs."""
    return df.filter(~F.col(col).startswith(prefix))


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL required field, or a blank one for strings."""
    types = dict(df.dtypes)
    keep = F.lit(True)
    for c in cols:
        keep = keep & (~is_blank(c) if types[c] == "string" else F.col(c).isNotNull())
    return df.filter(keep)


def validate_rows(df: DataFrame, fields: Mapping[str, str], on_error: str = "drop") -> DataFrame:
    """Convert text fields to the given types; drop or fail on rows that do not convert.

    `fields` maps a column to a type. A NULL or blank field is missing, not
    malformed, and stays NULL. With `on_error="fail"` a malformed value raises.
    """
    if on_error not in ("drop", "fail"):
        raise ValueError("on_error must be 'drop' or 'fail'")
    types = dict(df.dtypes)
    bad = F.lit(False)
    parsed = {}
    for c, kind in fields.items():
        value = parse_as(F.col(c), kind)
        given = ~is_blank(c) if types[c] == "string" else F.col(c).isNotNull()
        malformed = given & value.isNull()
        bad = bad | malformed
        if on_error == "fail":
            value = F.when(malformed, F.raise_error(F.concat(F.lit(f"malformed {c}: "), F.col(c)))).otherwise(value)
        parsed[c] = F.when(given, value).alias(c)
    kept = df if on_error == "fail" else df.filter(~bad)
    return kept.select(*[parsed.get(c, F.col(c)) for c in df.columns])


def extract_matches(df: DataFrame, col: str, pattern: str, group: int = 1, name: str = "match") -> DataFrame:
    """The first capture group of `pattern` per row; rows that do not match are dropped."""
    return df.filter(F.col(col).rlike(pattern)).select(F.regexp_extract(col, pattern, group).cast(StringType()).alias(name))


def explode_tokens(df: DataFrame, col: str, name: str = "word") -> DataFrame:
    """One row per token occurrence of `col`, keeping the other columns."""
    others = [c for c in df.columns if c != col]
    return df.select(*others, F.explode(tokenize(col)).alias(name))
