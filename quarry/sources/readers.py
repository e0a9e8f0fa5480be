"""Readers: tables, text lines, delimited files and partial outputs.

Every reader takes paths (folders, files or globs, local or on an object
store) and returns one lazy DataFrame; a glob of files is one scan, the union
of its files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quarry.functions.fields import parse_as, split_fields, split_quoted
from quarry.operators.sequence import running_offsets

# Schemas of the partial outputs one job writes for another to merge.
COUNT_PARTIAL_SCHEMA = "key string, n bigint"
MEAN_PARTIAL_SCHEMA = "key string, mean double, n bigint"

# Options shared by the delimited writers and readers so values round-trip
# exactly: quoting on demand, doubled quotes, white space kept.
EXACT_CSV = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# Partials also keep NULL and the empty string apart: NULL is written as \N,
# and an empty string as "".
PARTIAL_CSV = {**EXACT_CSV, "sep": "\t", "header": "false", "nullValue": "\\N"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table `name` stored as `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_many(spark: SparkSession, paths: str | list[str], reader=None) -> DataFrame:
    """Read several paths or globs as one table with one scan (a UNION ALL of the files).

    `reader(spark, paths)` defaults to `read_lines`.
    """
    return (reader or read_lines)(spark, paths)


def read_lines(spark: SparkSession, path: str | list[str], with_file: bool = False) -> DataFrame:
    """One row per text line (`value`), optionally with the file it came from.

    Only `\\n` ends a line; a carriage return is part of the text.
    """
    df = spark.read.text(path, lineSep="\n")
    if with_file:
        df = df.select(_file_path().alias("file_name"), "value")
    return df


def _file_path() -> Column:
    """The path of a row's file as it is written in the store; Spark gives it URL-encoded."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def read_numbered_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """(file_name, line_no, value) with 1-based line numbers per file.

    Folders are read with all folders below them. Files are split across tasks as usual; lines are numbered inside each
    split (its rows arrive in file order) and each split's offset is the
    number of lines in the earlier splits of its file. Only `\n` ends a line,
    so a carriage return before it is kept, as a line reader returns it.
    """
    raw = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        _file_path().alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
        "value",
    )
    in_split = Window.partitionBy("file_name", "_block").orderBy("_seq")
    t = raw.withColumn("_i", F.row_number().over(in_split))
    splits = t.groupBy("file_name", "_block").agg(F.count(F.lit(1)).alias("_n"))
    # One row per split; a file's splits are few (its size over the split size).
    splits = running_offsets(splits, "file_name", "_block", "_n", "_before", bucket=1 << 40)
    t = t.join(splits.select("file_name", "_block", "_before"), ["file_name", "_block"])
    return t.select("file_name", (F.col("_before") + F.col("_i")).cast("int").alias("line_no"), "value")


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str | None = None,
    sep: str = ",",
    header: bool = True,
    titles: dict[str, str] | None = None,
) -> DataFrame:
    """Delimited files with a header line per file, honouring double quotes.

    With a schema, each column is found by its title in the header, where case,
    spaces and underscores don't matter; `titles` gives another title for a column. A
    missing column is an error, and other columns are skipped. All files of one call
    must share one header; a file with another one is an error (`read_titled_fields` takes any). Without a header, columns follow the schema's order.
    Without a schema, types are inferred in an extra pass over the data.
    """
    reader = spark.read.options(header=str(header).lower(), sep=sep, **EXACT_CSV)
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    if not header:
        return reader.schema(schema).csv(path)

    def plain(title: str) -> str:
        return title.replace("_", "").replace(" ", "").lower()

    fields = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    header_of_first = StructType([StructField(title, StringType()) for title in reader.csv(path).columns])
    raw = reader.option("enforceSchema", "false").schema(header_of_first).csv(path)
    found = {plain(title): title for title in raw.columns}
    titled = {f.name: found.get(plain(f.name)) or found.get(plain((titles or {}).get(f.name, f.name))) for f in fields}
    if missing := [name for name, title in titled.items() if not title]:
        raise ValueError(f"no column for {', '.join(missing)} among {', '.join(raw.columns)}")
    return raw.select(*(raw[f"`{titled[f.name]}`"].try_cast(f.dataType).alias(f.name) for f in fields))


#: Headers of so many files are copied to every task; more are joined by file name.
MOST_COPIED_HEADERS = 100_000


def read_titled_fields(spark: SparkSession, path: str | list[str], titles: list[str], sep: str = ",", optional: Sequence[str] = ()) -> DataFrame:
    """(file_name, value, *titles, *optional) of headed files whose columns may stand in another order in each file.

    Every field is text, found by its title in the header of its own file; a missing one
    is NULL. A file without one of the titles raises an error that names both; one without
    an `optional` title has NULL there. Lines that
    equal their file's header, and empty ones, are skipped. Fields may be quoted, but
    hold no line breaks.
    """
    text = F.regexp_replace("value", r"\r\z", "").alias("value")
    lines = spark.read.text(path, lineSep="\n").select(_file_path().alias("file_name"), text, F.col("_metadata.file_block_start").alias("start"))
    first = lines.filter("start = 0").withColumn("nth", F.monotonically_increasing_id())
    headers = first.groupBy("file_name").agg(F.min_by("value", "nth").alias("header"))
    found = F.transform(split_quoted("header", sep), F.trim)

    def place(title: str) -> Column:
        at = F.array_position(found, title)
        missing = F.raise_error(F.concat(F.lit(f"no column {title} in "), F.col("file_name")))
        return F.when(at > 0, at - 1).otherwise(missing.cast("bigint")).cast("int")

    places = [*map(place, titles), *((F.nullif(F.array_position(found, t), F.lit(0)) - 1).cast("int") for t in optional)]
    headers = headers.select("file_name", "header", F.array(*places).alias("places"))
    if headers.count() <= MOST_COPIED_HEADERS:
        headers = F.broadcast(headers)
    rows = lines.join(headers, "file_name").filter((F.col("value") != F.col("header")) & (F.col("value") != ""))
    rows = rows.select("file_name", "value", "places", split_quoted("value", sep).alias("fields"))
    return rows.select("file_name", "value", *(F.get("fields", F.get("places", i)).alias(title) for i, title in enumerate([*titles, *optional])))


def read_positional(spark: SparkSession, path: str | list[str], sep: str, fields: dict[str, tuple[int, str]]) -> DataFrame:
    """Split lines on a literal separator, without quote handling, and pick typed fields.

    `fields` maps an output name to (0-based position, Spark type). A missing
    field or one that does not convert is NULL.
    """
    parts = split_fields(F.regexp_replace("value", r"\r\z", ""), sep)
    cols = [parse_as(F.get(parts, pos), typ).alias(name) for name, (pos, typ) in fields.items()]
    return read_lines(spark, path).select(*cols)


def skip_first_line(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Text lines of each file without its first line, whatever that line holds.

    The CSV reader drops the header once per file even when a file is split
    into several tasks; a separator that never occurs keeps each line whole.
    Blank lines are skipped as well.
    """
    return spark.read.csv(path, schema="value string", header=True, sep="\u0000", quote="", escape="")


def read_partials(spark: SparkSession, path: str | list[str], schema: str = COUNT_PARTIAL_SCHEMA) -> DataFrame:
    """Tab-separated partial outputs of earlier runs, with no header (see `write_partials`)."""
    return spark.read.options(mode="FAILFAST", emptyValue="", **PARTIAL_CSV).schema(schema).csv(path)
