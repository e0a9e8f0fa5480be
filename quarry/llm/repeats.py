"""Remove passages that occur more than once anywhere in a corpus.

A passage is a window of consecutive words. Every word position starts a suffix
of its text, and two windows are equal when their suffixes share a head of
`window` words. Heads are compared as 64-bit fingerprints: the leading bits
split all heads of the corpus into groups that fit one task, and equal
fingerprints inside a group are the repeated heads. Each text chunk then gets
back one bit per distinct head, so no passage text is shuffled.

A passage shared by very many texts is sent once per chunk, not once per text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import Words, runs, split_at_white_space, split_words

CHUNK_BYTES = 8 << 20
GROUP_HEADS = 4 << 20
_WORDS = split_at_white_space()


def _heads(texts: pa.Array, window: int) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words of all texts, where a whole window starts, and its fingerprint."""
    words = split_words(texts, _WORDS)
    prints = runs(words.hashes, window)
    ends = np.repeat(words.bounds[1:], words.counts)[: len(prints)]
    starts = np.flatnonzero(np.arange(len(prints)) + window <= ends)
    return words, starts, prints[starts]


def _group_cuts(heads: np.ndarray, groups: int) -> np.ndarray:
    """Where each group begins in sorted fingerprints; groups are equal ranges of the leading 32 bits."""
    lows = (np.arange(groups + 1, dtype=np.uint64) << np.uint64(32)) // np.uint64(groups)
    return np.searchsorted(heads >> np.uint64(32), lows)


def _chunk_heads(chunk: pa.Table, window: int, groups: int) -> pa.Table:
    _, _, prints = _heads(chunk.column("text").combine_chunks(), window)
    heads, counts = np.unique(prints, return_counts=True)
    cuts = _group_cuts(heads, groups)
    filled = np.flatnonzero(np.diff(cuts))
    return pa.table(
        {
            "head_group": pa.array(filled, pa.int64()),
            "chunk": pa.array(np.full(len(filled), chunk.column("chunk")[0].as_py()), pa.int64()),
            "heads": pa.array([heads[cuts[g] : cuts[g + 1]].tobytes() for g in filled], pa.binary()),
            "again": pa.array([np.packbits(counts[cuts[g] : cuts[g + 1]] > 1).tobytes() for g in filled], pa.binary()),
        }
    )


def _repeated_heads(group: pa.Table) -> pa.Table:
    """Mark each chunk's heads that repeat inside the chunk or occur in another one."""
    parts = [np.frombuffer(x.as_py(), np.uint64) for x in group.column("heads")]
    again = np.concatenate([np.unpackbits(np.frombuffer(x.as_py(), np.uint8), count=len(p)) for x, p in zip(group.column("again"), parts)]).astype(bool)
    heads = np.concatenate(parts)
    order = np.argsort(heads)
    same = heads[order][1:] == heads[order][:-1]
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    cuts = np.cumsum([0, *map(len, parts)])
    marks = [np.packbits(again[a:b]).tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
    return pa.table({"chunk": group.column("chunk"), "head_group": group.column("head_group"), "n": pa.array(np.diff(cuts), pa.int64()), "repeated": pa.array(marks, pa.binary())})


def _kept_texts(chunk: pa.Table, marks: pa.Table, window: int) -> pa.Table:
    words, starts, prints = _heads(chunk.column("text").combine_chunks(), window)
    covered = np.zeros(len(words.hashes) + 1, np.int64)
    if len(prints):
        _, place = np.unique(prints, return_inverse=True)
        marks = marks.sort_by("head_group")
        repeated = np.concatenate([np.unpackbits(np.frombuffer(x.as_py(), np.uint8), count=n.as_py()) for x, n in zip(marks.column("repeated"), marks.column("n"))])
        hits = starts[repeated[place].astype(bool)]
        covered[hits] += 1
        np.subtract.at(covered, hits + window, 1)
    kept = np.cumsum(covered[:-1]) == 0
    sums = np.concatenate([[0], np.cumsum(kept)])
    n_kept = sums[words.bounds[1:]] - sums[words.bounds[:-1]]
    texts = []
    for text, first, last, n in zip(chunk.column("text"), words.bounds[:-1], words.bounds[1:], n_kept):
        own = (text.as_py() or "").encode().split() if n else []
        texts.append(b" ".join(own if n == last - first else [own[i] for i in np.flatnonzero(kept[first:last])]))
    return pa.table({"doc_id": chunk.column("doc_id"), "n_words": pa.array(words.counts, pa.int64()), "n_removed": pa.array(words.counts - n_kept, pa.int64()), "kept": pa.array(texts, pa.binary()).cast(pa.string())})


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """One row per row of `docs` (doc_id, text): (doc_id, n_words, n_removed, kept).

    Words are separated by ASCII white space and compared unchanged. A word goes
    when it lies in a window of `window` words that also starts anywhere else, in
    the same text or another; every occurrence goes. `kept` holds the other words,
    joined by single spaces. A null, empty or blank text has no words and an empty
    `kept`. Repeated rows and ids are separate texts, which remove each other if
    they are long enough. Other columns are ignored.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks, groups = 1 + size // CHUNK_BYTES, 1 + size // (6 * GROUP_HEADS)
    texts = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)).alias("chunk")).repartition("chunk")
    heads = texts.groupBy("chunk").applyInArrow(lambda chunk: _chunk_heads(chunk, window, groups), "head_group long, chunk long, heads binary, again binary")
    marks = heads.groupBy("head_group").applyInArrow(_repeated_heads, "chunk long, head_group long, n long, repeated binary")
    return texts.groupBy("chunk").cogroup(marks.groupBy("chunk")).applyInArrow(
        lambda chunk, own: _kept_texts(chunk, own, window), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_removed long, kept string"
    )
