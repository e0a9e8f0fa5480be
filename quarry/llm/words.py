"""Words of whole Arrow text columns as 64-bit hashes.

Texts are handled as one byte buffer with array arithmetic, about a megabyte at
a time, so neither many short texts nor one very long text needs a Python loop
over words or more memory than a few numbers per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_WHITE_SPACE = b" \t\n\v\f\r"


@dataclass
class Words:
    """`hashes[bounds[i]:bounds[i + 1]]` are the words of text `i`; they start and end at these bytes of `data`."""

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


@dataclass(frozen=True)
class Alphabet:
    """Which bytes belong to words, and the value of each byte in a word's hash."""

    inside: np.ndarray
    values: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _alphabet(inside: np.ndarray, folded: bool) -> Alphabet:
    values = mix(mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE)))
    if folded:
        values[65:91] = values[97:123]
    return Alphabet(inside, values)


def split_at_white_space() -> Alphabet:
    """Words are runs of anything but ASCII white space."""
    inside = np.ones(256, bool)
    inside[list(_WHITE_SPACE)] = False
    return _alphabet(inside, folded=False)


def letters_only() -> Alphabet:
    """Words are runs of letters: ASCII letters in either case, and all characters beyond ASCII."""
    inside = np.zeros(256, bool)
    inside[65:91] = inside[97:123] = inside[128:] = True
    return _alphabet(inside, folded=True)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(_BASE, _BLOCK), _powers(pow(_BASE, -1, 1 << 64), _BLOCK)


def _bytes_and_bounds(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def split_words(texts: pa.Array, alphabet: Alphabet) -> Words:
    """Find and hash all words of a string column; a null text has none."""
    data, cuts = _bytes_and_bounds(texts)
    found: list[tuple[np.ndarray, ...]] = []
    low = 0
    while low < len(data):
        high = min(len(data), low + _BLOCK)
        while high < len(data):
            gaps = np.flatnonzero(~alphabet.inside[data[low:high]])
            if len(gaps):
                high = low + int(gaps[-1]) + 1
                break
            high = min(len(data), high + _BLOCK)
        block = data[low:high]
        inside = alphabet.inside[block]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        edges = cuts[np.searchsorted(cuts, low, "right") : np.searchsorted(cuts, high, "left")] - low
        first[edges] |= inside[edges]
        last[edges - 1] |= inside[edges - 1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        up, down = _POWERS if len(block) <= _BLOCK else (_powers(_BASE, len(block)), _powers(pow(_BASE, -1, 1 << 64), len(block)))
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(alphabet.values[block] * up[: len(block)], out=sums[1:])
        found.append((mix((sums[ends] - sums[starts]) * down[starts]), starts + low, ends + low))
        low = high
    if found:
        hashes, starts, ends = (np.concatenate(x) for x in zip(*found))
    else:
        hashes, starts, ends = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return Words(data, hashes, starts, ends, np.searchsorted(starts, cuts))


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the `length` words from each position on, by doubling; the last `length - 1` positions have none."""
    done, size = hashes, 1
    while size < length:
        step = min(size, length - size)
        done = mix(done[:-step] * np.uint64(_BASE) + done[step:])
        size += step
    return done


def beginnings(words: Words, alphabet: Alphabet, lengths: range) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length in bytes: which words are longer than that, and the hashes of their beginnings."""
    sizes = words.ends - words.starts
    chosen = np.flatnonzero(sizes > lengths.start)
    sums = np.full(len(chosen), len(lengths), np.uint64)
    for n in range(1, lengths.stop):
        longer = sizes[chosen] > max(n, lengths.start)
        chosen, sums = chosen[longer], sums[longer]
        sums = sums * np.uint64(_BASE) + alphabet.values[words.data[words.starts[chosen] + n - 1]]
        if n in lengths:
            yield chosen, mix(sums + np.uint64(n))


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into pieces of at most so many bytes of text, or one row."""
    _, cuts = _bytes_and_bounds(batch.column(column))
    first = 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(cuts, cuts[first] + most_bytes, "right")) - 1)
        yield batch.slice(first, last - first)
        first = last
