"""Find any piece of text in a large archive without reading all of it.

The index lists, for every three characters in a row, the blocks of lines that hold them.
A search reads the lists of its own characters, then only the blocks that are on all of
them, and compares the text there. The archive keeps the lines in order of their blocks,
so Parquet skips what lies between.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.readers import read_table
from quarry.workspace import cut_lineage, scratch_path

GRAM = 3
#: A block holds the lines whose ids differ in their last 12 bits only.
BLOCK_BITS = 12
#: Stretches of the archive that one search reads at most; blocks close to each other share one.
STRETCHES = 64
SEARCHES = ("c++", "C#", "snake_for", "l'été", "mail.example", "version 2.0")


@cache
def _folding() -> tuple[str, str]:
    """The characters that have another case, and what each becomes under simple case folding."""

    def folded(c: str) -> str:
        upper = c.upper() if len(c.upper()) == 1 else c
        return upper.lower() if len(upper.lower()) == 1 else upper

    # The dotless i has no other case; surrogates are no characters.
    found = [(c, folded(c)) for c in map(chr, range(0x20000)) if c != "ı" and not "\ud800" <= c <= "\udfff"]
    changed = [(c, f) for c, f in found if c != f]
    return "".join(c for c, _ in changed), "".join(f for _, f in changed)


def fold_case(text: Column) -> Column:
    """Simple Unicode case folding: each character stays one character, whatever stands next to it."""
    return F.translate(text, *_folding())


def _fold(text: str) -> str:
    return text.translate(str.maketrans(*_folding()))


def _block(line_id: str = "line_id") -> Column:
    return F.shiftright(line_id, BLOCK_BITS)


def write_text_index(lines: DataFrame, path: str) -> None:
    """Store `lines` (line_id, file_name, line_no, value) as an archive with its index under `path`.

    The last characters of a line also count as a shorter entry, so searches of one or two
    characters are found by the beginning of entries.
    """
    kept = lines.select("line_id", "file_name", "line_no", "value").filter("value is not null")
    kept = kept.repartitionByRange("line_id").sortWithinPartitions("line_id")
    kept.write.option("parquet.page.row.count.limit", 1 << BLOCK_BITS).parquet(f"{path}/lines")
    letters = lines.sparkSession.read.parquet(f"{path}/lines").select(_block().alias("block"), F.split(fold_case(F.col("value")), "").alias("letters"))
    following = lambda i, n: F.coalesce(F.get("letters", i + n), F.lit(""))
    grams = F.transform("letters", lambda c, i: F.concat(c, *(following(i, n) for n in range(1, GRAM))))
    entries = letters.select("block", F.explode(F.array_distinct(grams)).alias("gram")).filter("gram <> ''").distinct()
    entries.repartitionByRange("gram", "block").sortWithinPartitions("gram", "block").write.parquet(f"{path}/grams")


def candidate_blocks(index: DataFrame, search: str) -> DataFrame:
    """(search, block) of the blocks that hold every three characters of `search`; its text may still be in none."""
    text = _fold(search)
    if len(text) < GRAM:
        blocks = index.filter(F.startswith("gram", F.lit(text))).select("block").distinct()
    else:
        wanted = sorted({text[i : i + GRAM] for i in range(len(text) - GRAM + 1)})
        blocks = index.filter(F.col("gram").isin(wanted)).groupBy("block").agg(F.count("gram").alias("n")).filter(F.col("n") == len(wanted))
    return blocks.select(F.lit(search).alias("search"), "block")


def _stretches(blocks: DataFrame) -> Column:
    """A condition on line_id that holds for all of the `blocks` and that Parquet can skip by."""
    least, most = blocks.agg(F.min("block"), F.max("block")).first()
    if least is None:
        return F.lit(False)
    width = (most - least) // STRETCHES + 1
    ends = blocks.groupBy(F.floor((F.col("block") - least) / width)).agg(F.min("block").alias("first"), F.max("block").alias("last")).collect()
    return reduce(Column.__or__, [F.col("line_id").between(e.first << BLOCK_BITS, (e.last + 1 << BLOCK_BITS) - 1) for e in ends])


def search_text(spark: SparkSession, path: str, searches: Sequence[str] = SEARCHES) -> DataFrame:
    """(search, line_id, file_name, line_no): the lines of the archive under `path` that contain each text.

    Texts are compared character by character, ignoring case; nothing in them has a special meaning.
    """
    if not searches or "" in searches:
        raise ValueError("searches must be texts of at least one character")
    index = spark.read.parquet(f"{path}/grams")
    blocks = cut_lineage(reduce(DataFrame.union, [candidate_blocks(index, s) for s in dict.fromkeys(searches)]))
    lines = spark.read.parquet(f"{path}/lines").filter(_stretches(blocks)).withColumn("block", _block())
    folded = F.create_map(*(F.lit(x) for s in dict.fromkeys(searches) for x in (s, _fold(s))))
    found = lines.join(blocks, "block").filter(F.contains(fold_case(F.col("value")), folded[F.col("search")]))
    return found.select("search", "line_id", "file_name", "line_no")


def run_text_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the text lines of a folder, then answer the default searches from the saved index."""
    path = scratch_path(spark, "text-index")
    write_text_index(read_table(spark, data_dir, "text_lines"), path)
    return search_text(spark, path)
