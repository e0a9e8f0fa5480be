"""Find stretches where a text repeats itself, and collapse each to its first period.

A run of period q equals itself shifted by q words. On that diagonal at least three
periods of words agree, so word groups (k-grams) as long as the period, or up to
twice that, are sure to lie in the overlap. They are the seeds: each k-gram is
paired with its next occurrence in the same text, and the distance between the two
is the lag of a diagonal. Along one lag, seeds extend a stretch up to the furthest
word they cover; a seed within reach of the stretch under way starts no new one.

Periods are searched in ranges that double, with k-grams that double too. A k-gram
that occurs only once in its text can't be part of a longer repeat, so few words of
ordinary text remain after the first ranges.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quarry.llm.words import Words, mix, slices, split_at_white_space, split_words

_WORDS = split_at_white_space()
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _stretches(at: np.ndarray, lag: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, period) of the stretches that seeds of `k` words at `at`, repeated `lag` words later, cover."""
    order = np.lexsort((at, lag))
    at, lag = at[order], lag[order]
    covered = at + k
    new = np.ones(len(at), bool)
    new[1:] = (lag[1:] != lag[:-1]) | (at[1:] > covered[:-1])
    first, last = np.flatnonzero(new), np.flatnonzero(np.append(new[1:], len(at) > 0))
    return at[first], covered[last] - at[first] + lag[first], lag[first]


def periodic_runs(words: Words, copies: int = 4, least: int = 6) -> np.ndarray:
    """All runs of the texts as rows (start, length, period), with starts counted over all words.

    A run has its smallest period, can't be extended, and is at least `copies` periods
    and `least` words long. `copies` is 3 or more, so that every run holds seeds.
    """
    text = np.repeat(np.arange(len(words.counts), dtype=np.uint64), words.counts)
    grams = mix(words.hashes + mix(text + np.uint64(1)))
    room = np.repeat(words.bounds[1:], words.counts) - np.arange(len(grams))
    active = np.arange(len(grams))
    found = [np.zeros((0, 3), np.int64)]
    k = 1
    while len(active):
        order = active[np.argsort(grams[active], kind="stable")]
        again = grams[order[1:]] == grams[order[:-1]]
        at, lag = order[:-1][again], (order[1:] - order[:-1])[again]
        fits = (lag <= k) & (2 * lag > k)
        starts, lengths, periods = _stretches(at[fits], lag[fits], k)
        long = lengths >= np.maximum(least, copies * periods)
        found.append(np.stack([starts[long], lengths[long], periods[long]], axis=1))
        repeated = np.zeros(len(order), bool)
        repeated[1:] |= again
        repeated[:-1] |= again
        active = np.sort(order[repeated])
        active = active[room[active] >= 2 * k]
        grams[:-k] = mix(grams[:-k] * _BASE + grams[k:])
        k *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _kept_words(texts: pa.ChunkedArray, words: Words, runs: np.ndarray) -> Iterator[bytes]:
    """Each text without the words that only repeat a run's first period."""
    change = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.subtract.at(change, runs[:, 0] + runs[:, 1], 1)
    kept = np.cumsum(change[:-1]) == 0
    for text, first, last in zip(texts, words.bounds[:-1], words.bounds[1:]):
        own = (text.as_py() or "").encode().split()
        yield b" ".join(own if kept[first:last].all() else compress(own, kept[first:last]))


def _collapsed(batches: Iterator[pa.RecordBatch], copies: int, least: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            texts = part.column("text")
            words = split_words(texts, _WORDS)
            runs = periodic_runs(words, copies, least)
            kept = pa.array(_kept_words(texts, words, runs), pa.binary()).cast(pa.string())
            cuts = np.searchsorted(runs[:, 0], words.bounds)
            own = runs[:, 0] - np.repeat(words.bounds[:-1], np.diff(cuts))
            spans = pa.StructArray.from_arrays([pa.array(own), pa.array(runs[:, 1]), pa.array(runs[:, 2])], ["start", "length", "period"])
            lists = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), spans)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(words.counts, pa.int64()), lists, kept], ["doc_id", "n_words", "runs", "kept"])


def collapse_periodic_runs(docs: DataFrame, copies: int = 4, least: int = 6) -> DataFrame:
    """One row per row of `docs` (doc_id, text): (doc_id, n_words, runs, kept).

    Words are separated by ASCII white space, compared unchanged and numbered from 0.
    `runs` holds (start, length, period) of every stretch of at least `copies` periods
    and `least` words that repeats with that smallest period and can't be extended,
    ordered by start and period. `kept` joins by single spaces all words but those
    that some run holds after its first period. Each text is judged on its own, so
    repeated rows and ids give equal results. A null, empty or blank text has no words,
    no runs and an empty `kept`. Other columns are ignored.
    """
    if copies < 3:
        raise ValueError("a run needs at least three copies of its period")
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {doc_id}, n_words long, runs array<struct<start:long,length:long,period:long>>, kept string"
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _collapsed(batches, copies, least), schema)
