"""Find texts that are copies of each other but for a few edited words.

Every text gets several order min-hash sketches: the few smallest hashes among
its word shingles, kept in the order of the text. Repeated shingles count as
different ones. One replaced word spoils most shingles of a short text, so short
texts are sketched by single words.

The texts that share a sketch are put in an order in which near copies mostly stand
side by side. Each is compared with the next one, and with the text that has most
sketches in common with others, often the original of many copies. So the number of
comparisons grows with the number of texts. Texts with too few words in common are
passed over; a banded alignment of all words decides about the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.components import components, joined_components
from quarry.llm.words import Words, mix, runs, slices, split_at_white_space, split_words
from quarry.workspace import cut_lineage


class Sketching(NamedTuple):
    """How texts of `least` to `most` words are sketched: words per shingle, shingles per sketch and sketches per text."""

    least: int
    most: int
    shingle: int
    size: int
    sketches: int


#: The ranges overlap by a fifth, so two similar texts always have one in common.
SKETCHINGS = (Sketching(1, 60, 1, 4, 64), Sketching(48, 1 << 62, 3, 3, 100))
_WORDS = split_at_white_space()
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)
#: Words sampled from each text by smallest hash. Texts that are similar enough share two thirds of them on average.
SAMPLE_WORDS = 48
LEAST_SHARED = 0.4
#: Words aligned at once where two texts keep in step.
BLOCK_WORDS = 64


def _shingles(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word shingles, and where each text's begin; a shorter text is one shingle."""
    counts, hashes = words.counts, words.hashes
    padded = np.where(counts > 0, np.maximum(counts, length), 0)
    first = np.cumsum(padded) - padded
    place = np.arange(int(padded.sum())) - np.repeat(first, padded)
    own = np.repeat(words.bounds[:-1], padded) + place
    hashes = np.where(place < np.repeat(counts, padded), hashes[np.minimum(own, max(len(hashes) - 1, 0))], 0) if len(hashes) else hashes
    sizes = np.where(padded > 0, padded - length + 1, 0)
    starts = place <= np.repeat(padded - length, padded)
    return runs(hashes, length)[np.flatnonzero(starts)], np.concatenate([[0], np.cumsum(sizes)])


def _labelled(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Tell the first, second, ... occurrence of a shingle in its text apart."""
    text = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    keys = shingles ^ mix(text + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    new = np.ones(len(keys), bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    at = np.arange(len(keys))
    nth = np.empty(len(keys), np.uint64)
    nth[order] = at - np.maximum.accumulate(np.where(new, at, 0))
    return mix(shingles + nth * np.uint64(0xA0761D6478BD642F))


def _of_texts(words: Words, chosen: np.ndarray) -> Words:
    """The words of some of the texts."""
    kept = np.repeat(chosen, words.counts)
    bounds = np.concatenate([[0], np.cumsum(words.counts[chosen])])
    return replace(words, hashes=words.hashes[kept], starts=words.starts[kept], ends=words.ends[kept], bounds=bounds)


def order_sketches(words: Words, shingle: int, size: int, sketches: int) -> np.ndarray:
    """One row of sketch hashes for each text; every text has words."""
    shingles, bounds = _shingles(words, shingle)
    labelled = np.append(_labelled(shingles, bounds), np.uint64(0))
    firsts = bounds[:-1]
    out = np.empty((len(firsts), sketches), np.uint64)
    if not len(firsts):
        return out
    low = np.uint64((1 << len(shingles).bit_length()) - 1)
    at = np.arange(len(shingles), dtype=np.uint64)
    ranks = np.empty(len(shingles), np.uint64)
    for j in range(sketches):
        seed = mix(np.array([j + 1], np.uint64))
        np.bitwise_xor(labelled[:-1], seed, out=ranks)
        ranks *= np.uint64(0xE7037ED1A0B428DB)
        ranks &= ~low
        ranks |= at
        chosen = np.empty((size, len(firsts)), np.int64)
        for k in range(size):
            least = np.minimum.reduceat(ranks, firsts)
            chosen[k] = np.where(least == _NONE, len(shingles), least & low)
            ranks[chosen[k][least != _NONE]] = _NONE
        chosen.sort(axis=0)
        sketch = np.full(len(firsts), seed[0])
        for k in range(size):
            sketch = mix(sketch * np.uint64(0x9E3779B97F4A7C15) + labelled[chosen[k]])
        out[:, j] = sketch
    return out


def _sketch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", 1 << 19):
            words = split_words(part.column("text"), _WORDS)
            nodes = part.column("node").to_numpy(zero_copy_only=False)
            for how in SKETCHINGS:
                chosen = (words.counts >= how.least) & (words.counts <= how.most)
                sketches = order_sketches(_of_texts(words, chosen), how.shingle, how.size, how.sketches)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(nodes[chosen], how.sketches)), pa.array(sketches.reshape(-1).view(np.int64))], ["node", "sketch"]
                )


def _word_letters(words: Words) -> pa.Array:
    """Each text as a string with one character per word, drawn from the million characters beyond the basic plane."""
    code = (words.hashes % np.uint64(0x100000)).astype(np.uint32) + 0x10000
    letters = np.stack([0xF0 | code >> 18, 0x80 | code >> 12 & 63, 0x80 | code >> 6 & 63, 0x80 | code & 63], axis=1).astype(np.uint8)
    return pa.Array.from_buffers(pa.string(), len(words.counts), [None, pa.py_buffer((4 * words.bounds).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(letters))])


def _smallest_words(words: Words) -> pa.Array:
    """For each text, the `SAMPLE_WORDS` smallest hashes of its words; repeated words count as different ones."""
    hashes = (_labelled(words.hashes, words.bounds) >> np.uint64(32)).astype(np.uint32).view(np.int32)
    text = np.repeat(np.arange(len(words.counts)), words.counts)
    ordered = hashes[np.lexsort((hashes, text))]
    kept = np.arange(len(ordered)) - np.repeat(words.bounds[:-1], words.counts) < SAMPLE_WORDS
    cuts = np.concatenate([[0], np.cumsum(np.minimum(words.counts, SAMPLE_WORDS))])
    return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(ordered[kept]))


def _sample_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            words = split_words(part.column("text"), _WORDS)
            yield pa.RecordBatch.from_arrays([part.column("node"), pa.array(words.counts, pa.int32()), _smallest_words(words)], ["node", "n_words", "sample"])


def _letter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            yield pa.RecordBatch.from_arrays([part.column("node"), _word_letters(split_words(part.column("text"), _WORDS))], ["node", "letters"])


def _similar(a: Column, b: Column, threshold: float) -> Column:
    """Whether the edit distance is at most `1 - threshold` of the longer text.

    The distances of the texts' first, second, ... `BLOCK_WORDS` words add up to no less
    than that of the texts, and settle most pairs. For the others, a narrow band of the
    alignment is tried before the full one.
    """
    longer, shorter = F.greatest(F.length(a), F.length(b)), F.least(F.length(a), F.length(b))
    most = F.floor(longer * (1 - threshold) + 1e-9).cast("int")
    block = lambda text, at: F.substring(text, at, F.lit(BLOCK_WORDS))
    by_block = F.aggregate(F.sequence(F.lit(1), longer, F.lit(BLOCK_WORDS)), F.lit(0), lambda n, at: n + F.levenshtein(block(a, at), block(b, at)))
    near = [F.call_function("levenshtein", a, b, (most / part).cast("int")) >= 0 for part in (16, 1)]
    return (longer - shorter <= most) & ((by_block <= most) | near[0] | near[1])


def _verified(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The `pairs` (a, b) whose `texts` (node, text) are similar enough."""
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    letters = cut_lineage(texts.join(nodes, "node", "left_semi").dropDuplicates(["node"]).mapInArrow(_letter_rows, "node long, letters string"))
    left, right = (letters.select(F.col("node").alias(n), F.col("letters").alias(f"letters_{n}")) for n in "ab")
    return pairs.join(left, "a").join(right, "b").filter(_similar(F.col("letters_a"), F.col("letters_b"), threshold)).select(*pairs.columns)


def _shared_sketches(texts: DataFrame) -> DataFrame:
    """(sketch, node) of all sketches that several different texts have."""
    sketches = texts.mapInArrow(_sketch_rows, "node long, sketch long")
    whole = Window.partitionBy("sketch")
    ends = sketches.select("*", F.min("node").over(whole).alias("first"), F.max("node").over(whole).alias("last"))
    return ends.filter("first <> last").select("sketch", "node").distinct()


def _candidates(shared: DataFrame, samples: DataFrame, threshold: float, others: list[str]) -> DataFrame:
    """Pairs (a, b) to compare among `shared` (sketch, node, weight, n_words, smallest): each text with the `others` of a sketch, "heaviest" or "next".

    The heavier text comes first, so that the pairs of the centre of a large group are
    spread by their second text.
    """
    rows = shared.withColumn("own", F.struct("weight", "node", "n_words"))
    whole = Window.partitionBy("sketch")
    rows = rows.select("own", F.max("own").over(whole).alias("heaviest"), F.lag("own").over(whole.orderBy("smallest", "n_words", "node")).alias("next"))
    pairs = rows.select("own", F.explode(F.array(*others)).alias("other")).filter("own.node <> other.node")
    pairs = pairs.select(F.greatest("own", "other").alias("a"), F.least("own", "other").alias("b"))
    longer, shorter = F.greatest("a.n_words", "b.n_words"), F.least("a.n_words", "b.n_words")
    pairs = pairs.filter(shorter >= threshold * longer - 1e-9).select(F.col("a.node").alias("a"), F.col("b.node").alias("b"), shorter.alias("n_words")).distinct()
    left, right = (samples.select(F.col("node").alias(n), F.col("sample").alias(f"sample_{n}")) for n in "ab")
    common = F.size(F.array_intersect("sample_a", "sample_b"))
    return pairs.join(left, "a").join(right, "b").filter(common >= LEAST_SHARED * F.least("n_words", F.lit(SAMPLE_WORDS))).select("a", "b")


def _classes(shared: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """(node, root) of all `texts` (node, text) with a near copy, from their `shared` sketches (sketch, node).

    The first pass compares texts with the heaviest of each sketch only, which joins most
    copies. Classes found in one pass go on as their heaviest text in each sketch. From the
    second pass on, a sketch is done when it holds one class or saw no texts join.
    """
    samples = texts.mapInArrow(_sample_rows, "node long, n_words int, sample array<int>").dropDuplicates(["node"])
    samples = cut_lineage(samples.join(shared.select("node").distinct(), "node", "left_semi"))
    # The smallest sampled word under another order in each sketch; similar texts mostly have the same.
    smallest = F.array_min(F.transform("sample", lambda w: F.hash(w, "sketch"))).alias("smallest")
    sized = shared.select("*", F.count("*").over(Window.partitionBy("sketch")).alias("size"))
    weights = sized.groupBy("node").agg(F.sum("size").alias("weight"))
    open_rows = cut_lineage(shared.join(weights, "node").join(samples, "node").select("sketch", "node", "weight", "n_words", smallest))
    classes, others = None, ["heaviest"]
    while True:
        pairs = cut_lineage(_candidates(open_rows, samples, threshold, others))
        found = cut_lineage(_verified(pairs, texts, threshold))
        if classes is not None and found.isEmpty():
            return classes
        going_on = F.lit(classes is None) | (F.col("classes") < F.col("texts"))
        classes, others = cut_lineage(components(found) if classes is None else joined_components(classes, found)), ["heaviest", "next"]
        named = open_rows.join(classes, "node", "left").withColumn("class", F.coalesce("root", "node")).drop("root")
        by_class = Window.partitionBy("sketch", "class").orderBy(F.desc("weight"), F.desc("node"))
        in_sketch = Window.partitionBy("sketch")
        ranked = named.withColumn("nth", F.row_number().over(by_class))
        ranked = ranked.select("*", F.count("*").over(in_sketch).alias("texts"), F.count_if(F.col("nth") == 1).over(in_sketch).alias("classes"))
        open_rows = cut_lineage(ranked.filter((F.col("nth") == 1) & (F.col("classes") > 1) & going_on).select(open_rows.columns))


def near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One row per row of `docs` (doc_id, text): (doc_id, class_id, class_rows, text_hash, is_first).

    Two texts are near-duplicates when at least `threshold` of the longer one's
    words stay in place in the best alignment. Classes join all texts that such
    links connect; `class_id` is the smallest doc_id in the class. Equal texts are
    one node with its copies, so a group of copies costs one comparison. Texts without
    words, empty ones included, match only equal texts. A null text is a class of
    its own per doc_id. `is_first` marks the rows of the text to keep, those with the
    smallest (doc_id, text_hash) of a class. Other columns are ignored.
    """
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("node"))
    texts = rows.filter("text is not null").select("node", "text")
    shared = cut_lineage(_shared_sketches(texts))
    classes = _classes(shared, texts, threshold)
    named = rows.select("doc_id", "node", F.when(F.col("text").isNull(), F.xxhash64(F.lit("null"), "doc_id")).alias("alone"))
    named = named.join(classes, "node", "left").select("doc_id", F.col("node").alias("text_hash"), F.coalesce("alone", "root", "node").alias("root"))
    first = named.groupBy("root").agg(F.min(F.struct("doc_id", "text_hash")).alias("first"), F.count("*").alias("class_rows"))
    return named.join(first, "root").select(
        "doc_id", F.col("first.doc_id").alias("class_id"), "class_rows", "text_hash", (F.struct("doc_id", "text_hash") == F.col("first")).alias("is_first")
    )


def without_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The rows of `docs` with one text of each class of near-duplicates; repeated rows of that text go too."""
    keys = [F.col("doc_id").isNull().alias("__none"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("__id")]
    first = near_duplicates(docs, threshold).filter("is_first").select(*keys, F.col("text_hash").alias("__hash")).distinct()
    kept = docs.select("*", *keys, F.xxhash64("text").alias("__hash")).join(first, ["__none", "__id", "__hash"], "left_semi")
    return kept.dropDuplicates(["__none", "__id", "__hash"]).select(*docs.columns)
