"""Group the spelling variants of a corpus: words one typing slip away from a more frequent word.

Two words are near if one inserted, deleted or replaced character turns one into
the other; then their common beginning and common end together reach the length of
the longer word but for one character. Words are compared in tiles. The slip lies in
one of four parts of the longer word, and all characters outside that part agree, so
a tile holds the words that agree in three parts of four. Inside a tile, blocks of
words are laid out as padded matrices of code points and compared all at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.workspace import cut_lineage

#: Words compared at once with each other or with as many of another block.
BLOCK = 1024
PARTS = 4
_TASK_ROWS = 1 << 16
_CELLS = 1 << 22
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def word_counts(docs: DataFrame, shortest: int = 5) -> DataFrame:
    """(word, n): occurrences of each word of at least `shortest` Latin letters; only A to Z are lower-cased."""
    runs = F.regexp_extract_all("text", F.lit(rf"[A-Za-zÀ-ÿ]{{{shortest},}}"), F.lit(0))
    as_written = docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    return as_written.groupBy(F.translate("word", _CAPITALS, _CAPITALS.lower()).alias("word")).agg(F.sum("n").alias("n"))


def _tiled(words: DataFrame) -> DataFrame:
    """Each word (word, n) in every tile where it may meet a near one: (tile, longer, part, across, block, word, n).

    `longer` is the length of the longer word of a pair, and `part` the place of the slip.
    A tile of many words is cut into blocks, and every two blocks meet in a tile of their own.
    """
    slots = F.explode(F.sequence(F.lit(0), F.lit(2 * PARTS - 1))).alias("slot")
    rows = words.select("word", "n", slots).select(
        "word", "n", (F.length("word") + F.floor(F.col("slot") / PARTS)).cast("int").alias("longer"), (F.col("slot") % PARTS).alias("part")
    )
    before = F.expr(f"left(word, part * longer div {PARTS})")
    after = F.expr(f"right(word, longer - (part + 1) * longer div {PARTS})")
    rows = rows.withColumn("tile", F.xxhash64("longer", "part", before, after))
    same = Window.partitionBy("tile")
    rows = rows.select("*", F.count("*").over(same).alias("size"), F.row_number().over(same.orderBy("word", "longer", "part")).alias("place"))
    rows = rows.filter("size > 1").withColumn("block", F.floor((F.col("place") - 1) / BLOCK))
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("size") - 1) / BLOCK))).alias("other")
    tile = F.xxhash64("tile", F.least("block", "other"), F.greatest("block", "other"))
    return rows.select("*", others).select(tile.alias("tile"), "longer", "part", (F.col("block") != F.col("other")).alias("across"), "block", "word", "n")


def _matrix(words: list[str], width: int) -> np.ndarray:
    """One row of code points for each word, filled up with zeros."""
    return np.array(words, dtype=f"U{width}").view(np.uint32).reshape(len(words), width)


def _shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common beginning of each row; no two rows are equal."""
    return np.argmin(a == b, axis=1)


def _pairs(tiles: np.ndarray, longer: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows of one tile, in slices of a bounded number of letters; rows are sorted by `longer` and tile."""
    ends = np.searchsorted(tiles, tiles, "right") if len(tiles) else np.zeros(0, np.int64)
    later = ends - np.arange(len(tiles)) - 1
    cells = np.cumsum(later * longer)
    first = 0
    while first < len(tiles):
        last = max(first + 1, int(np.searchsorted(cells, (cells[first - 1] if first else 0) + _CELLS, "right")))
        own = later[first:last]
        left = np.repeat(np.arange(first, last), own)
        yield left, left + 1 + np.arange(len(left)) - np.repeat(np.cumsum(own) - own, own)
        first = last


def _near_in_tiles(rows: pa.Table) -> pa.Table:
    """The near pairs (word, n, near, near_n) of some tiles, each in both directions."""
    rows = rows.sort_by([("longer", "ascending"), ("tile", "ascending"), ("part", "ascending")])
    words = np.array(rows.column("word").to_pylist(), dtype=object)
    longer, part, tile, block, across, n = (rows.column(c).to_numpy() for c in ("longer", "part", "tile", "block", "across", "n"))
    new = np.ones(len(words), bool)
    new[1:] = (longer[1:] != longer[:-1]) | (tile[1:] != tile[:-1]) | (part[1:] != part[:-1])
    sizes = np.array([len(w) for w in words], np.int64)
    low, high = part * longer // PARTS, (part + 1) * longer // PARTS
    found = [np.zeros((2, 0), np.int64)]
    for a, b in _pairs(np.cumsum(new), longer):
        meet = (np.maximum(sizes[a], sizes[b]) == longer[a]) & (~across[a] | (block[a] != block[b]))
        a, b = a[meet], b[meet]
        if not len(a):
            continue
        used, at = np.unique(np.concatenate([a, b]), return_inverse=True)
        left, right = at[: len(a)], at[len(a) :]
        width = int(longer[a].max())
        ahead, back = _matrix(list(words[used]), width), _matrix([w[::-1] for w in words[used]], width)
        start, end = _shared(ahead[left], ahead[right]), _shared(back[left], back[right])
        # A pair may meet in several tiles; the one with the first differing character counts.
        slip = np.minimum(start, longer[a] - 1)
        near = (start + end >= longer[a] - 1) & (slip >= low[a]) & (slip < high[a])
        found.append(np.stack([a[near], b[near]]))
    a, b = np.concatenate(found, axis=1)
    a, b = np.concatenate([a, b]), np.concatenate([b, a])
    return pa.table({"word": pa.array(words[a], pa.string()), "n": pa.array(n[a]), "near": pa.array(words[b], pa.string()), "near_n": pa.array(n[b])})


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for every two words of `words` (word, n) that are one slip apart, in both directions.

    Words are distinct and not null. A word without a near one is missing.
    """
    tasks = 1 + 2 * PARTS * words.count() // _TASK_ROWS
    tiles = _tiled(words).withColumn("task", F.pmod("tile", F.lit(tasks)))
    return tiles.groupBy("task").applyInArrow(_near_in_tiles, "word string, n long, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) by following `forms` (word, form) to the last; each round doubles the steps taken."""
    roots = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = cut_lineage(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = further.drop("moved")
        if further.filter("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, shortest: int = 5, least: int = 3, ratio: int = 2) -> DataFrame:
    """One row per word of the texts in `docs` (text): (word, form, root, n, n_near, form_n).

    Words are runs of Latin letters of at least `shortest` characters that occur `least`
    times or more; only A to Z are lower-cased. `n_near` counts the words one slip away.
    The most frequent of them (the first in code-point order among equals) is the word's
    `form` if it is at least `ratio` times as frequent, 2 or more; otherwise `form` and
    `form_n` are null. `root` is the last word reached by following forms, or the word
    itself. Every row of a repeated text counts; null and empty texts hold no words.
    Other columns are ignored.
    """
    if ratio < 2:
        raise ValueError("a form must be at least twice as frequent as its variant")
    words = cut_lineage(word_counts(docs, shortest).filter(F.col("n") >= least))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    known = words.join(near, "word", "left")
    frequent = -F.col("best.order") >= ratio * F.col("n")
    known = cut_lineage(known.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("best.near")).alias("form"), F.when(frequent, -F.col("best.order")).alias("form_n")))
    roots = _roots(known.filter("form is not null"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
