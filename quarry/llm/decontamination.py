"""Find benchmark passages in a corpus, also where some of their words were replaced.

Words are compared in windows under fixed masks that ignore some positions, so a
replaced word only spoils the windows in which it counts. Window hashes of the
benchmark are joined with those of the corpus. Each hit gives a diagonal, on which
words are the same distance apart in both texts. All words on it are then compared,
and the best stretch is measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.columns import with_columns_once

#: Positions that count in a window of `SPAN` words.
MASKS = ((0, 1, 2, 4, 7), (0, 2, 3, 6, 7), (0, 1, 4, 5, 7))
SPAN = 8
#: Largest number of benchmark windows that is copied to every executor; beyond, both sides are shuffled.
BROADCAST_WINDOWS = 2_000_000


def _words(text: str) -> Column:
    """Hashes of the lower-case runs of letters and digits."""
    return F.transform(F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != ""), lambda w: F.xxhash64(w))


def _windows(rows: DataFrame, *keep: str) -> DataFrame:
    """One row per window and mask: the columns `keep`, n_words, mask, at (its first word) and window (its hash)."""
    rows = with_columns_once(rows.select(*keep, "text"), {"words": _words("text")}).filter(F.size("words") >= SPAN)
    starts = F.sequence(F.lit(0), F.size("words") - SPAN)

    def hashed(nth: int) -> Column:
        return F.transform(starts, lambda i: F.xxhash64(F.lit(nth), *(F.get("words", i + o) for o in MASKS[nth])))

    hashes = [hashed(nth) for nth in range(len(MASKS))]
    rows = rows.select(*keep, F.size("words").alias("n_words"), F.posexplode(F.concat(*hashes)).alias("nth", "window"))
    per_mask = F.col("n_words") - (SPAN - 1)
    return rows.select(*keep, "n_words", F.floor(F.col("nth") / per_mask).cast("int").alias("mask"), (F.col("nth") % per_mask).alias("at"), "window")


def _with_best_stretch(lines: DataFrame, least_words: Column, min_agreement: float) -> DataFrame:
    """Add `best`, the (n_equal, n_words, order) of the stretch with the most equal words; `equal` has their places, `order` is minus its first.

    A stretch agrees enough if the level, which rises with each equal word and falls
    with each place, is no lower at its end than at its start. So only equal words with a
    level below all earlier ones can start the longest stretch to a given end.
    """
    word = "struct<nth:int,at:int,level:double>"
    levels = F.transform("equal", lambda at, nth: F.struct(nth.alias("nth"), at.alias("at"), (nth - min_agreement * at).alias("level")).cast(word))

    def lower(done: Column, w: Column) -> Column:
        return F.when((F.size(done) == 0) | (w["level"] < F.element_at(done, -1)["level"]), F.array_append(done, w)).otherwise(done)

    def longest(end: Column) -> Column:
        start = F.get(F.filter("starts", lambda w: w["level"] <= end["level"] + (1 - min_agreement + 1e-9)), F.lit(0))
        return F.struct((end["nth"] - start["nth"] + 1).alias("n_equal"), (end["at"] - start["at"] + 1).alias("n_words"), (-start["at"]).alias("order"))

    lines = with_columns_once(lines, {"levels": levels})
    lines = with_columns_once(lines, {"starts": F.aggregate("levels", F.array().cast(f"array<{word}>"), lower)})
    best = F.array_max(F.filter(F.transform("levels", longest), lambda s: s["n_words"] >= least_words))
    return with_columns_once(lines, {"best": best}).drop("levels", "starts")


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, min_item: float = 0.5, min_agreement: float = 0.8) -> DataFrame:
    """(doc_id, item_id, first_word, n_words, n_equal, item_words) for each benchmark item found in a document.

    `docs` has (doc_id, text), `benchmark` (item_id, text). An overlap is a stretch of
    words on one diagonal that begins and ends with an equal word. It counts if it
    spans at least `min_item` of the item's words and at least `min_agreement` of its own
    words are equal. The overlap with the most equal words is returned for each document
    and item. Letter case and punctuation don't matter. Texts of fewer than `SPAN`
    words, empty and null ones included, never match. Rows that repeat a doc_id or an
    item_id give one overlap, the best. Other columns are ignored.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("doc"))
    passages = benchmark.select("item_id", "text", F.xxhash64("text").alias("item")).distinct()
    windows = _windows(passages, "item").withColumnsRenamed({"n_words": "item_words", "at": "item_at"}).drop("mask").distinct()
    passages = with_columns_once(passages, {"passage": _words("text")}).select("item_id", "item", "passage")
    if windows.count() <= BROADCAST_WINDOWS:
        windows, passages = F.broadcast(windows), F.broadcast(passages)
    hits = _windows(texts, "doc").join(windows, "window").select("doc", "item", "item_words", (F.col("at") - F.col("item_at")).alias("shift"))
    lines = hits.groupBy("doc").agg(F.collect_set(F.struct("item", "item_words", "shift")).alias("lines"))
    lines = with_columns_once(texts.join(lines, "doc"), {"words": _words("text")}).select("doc_id", "words", F.explode("lines").alias("line"))
    beside = F.transform(F.sequence(F.lit(0), F.col("line.item_words") - 1), lambda i: F.get("words", i + F.col("line.shift")))
    lines = lines.select("doc_id", "line.*", beside.alias("beside")).join(passages, "item")
    equal = F.filter(F.sequence(F.lit(0), F.col("item_words") - 1), lambda i: F.get("passage", i) == F.get("beside", i))
    lines = with_columns_once(lines.select("doc_id", "item_id", "item_words", "shift", "passage", "beside"), {"equal": equal})
    lines = lines.filter(F.size("equal") >= min_agreement * min_item * F.col("item_words") - 1e-9)
    found = _with_best_stretch(lines.drop("passage", "beside"), min_item * F.col("item_words"), min_agreement)
    found = found.filter("best is not null").select("doc_id", "item_id", "item_words", "best.n_equal", "best.n_words", (F.col("best.order") - F.col("shift")).alias("order"))
    best = F.max(F.struct("n_equal", "n_words", "order", "item_words")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", (-F.col("best.order")).cast("int").alias("first_word"), "best.n_words", "best.n_equal", "best.item_words"
    )
