"""Writers for text, delimited records, ranked results and tables.

Every sink fails when its output path exists unless `mode="overwrite"`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.fields import format_record
from quarry.sources.readers import EXACT_CSV, PARTIAL_CSV

SAVE_MODES = ("error", "errorifexists", "overwrite", "append", "ignore")


def _mode(mode: str) -> str:
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}; use one of {SAVE_MODES}")
    return mode


def write_lines(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write a single string column as text, one line per row."""
    if len(df.columns) != 1:
        raise ValueError("write_lines takes exactly one column")
    df.select(F.col(df.columns[0]).cast("string").alias("value")).write.mode(_mode(mode)).text(path)


def write_csv(df: DataFrame, path: str, mode: str = "error", sep: str = " ", header: bool = False) -> None:
    """Delimited output; values holding the separator, quotes or edge spaces are quoted."""
    (
        df.write.mode(_mode(mode))
        .options(sep=sep, header=str(header).lower(), **EXACT_CSV)
        .csv(path)
    )


def write_partials(df: DataFrame, path: str, mode: str = "error", partition_by: Sequence[str] = ()) -> None:
    """Tab-separated partial results for a later merge; `read_partials` reads them back exactly."""
    writer = df.write.mode(_mode(mode)).options(**PARTIAL_CSV)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def write_records(df: DataFrame, path: str, mode: str = "error", sep: str = "\t") -> None:
    """Unquoted fields joined by `sep`, one line per row, no trailing separator."""
    write_lines(df.select(format_record(df.columns, sep).alias("value")), path, mode)


def write_ranked(df: DataFrame, path: str, order: Sequence[str], mode: str = "error", sep: str = " ", quoted: bool = True) -> None:
    """Write a small ranked result as exactly one file, rows in `order`.

    All rows pass through one task, so this is for bounded results such as a
    top-k report.
    """
    one = df.repartition(1).sortWithinPartitions(*order)
    if quoted:
        write_csv(one, path, mode, sep)
    else:
        write_records(one, path, mode, sep)


def write_table(df: DataFrame, path: str, mode: str = "error", partition_by: Sequence[str] = ()) -> None:
    """Write a Parquet table, optionally partitioned by columns."""
    writer = df.write.mode(_mode(mode))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
