"""Cut and pack tokenized documents into full training sequences of balanced attention cost."""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from quarry.llm.words import slices

#: Token that closes every document.
END_ID = 2
#: Tokens that one task packs at a time.
GROUP_TOKENS = 4 << 20
_MOST_CACHED = 1_000_000


class _Parts(dict):
    """Token ids of each part of a word, made once, as the bytes of 32-bit numbers."""

    #: Byte-level vocabularies write a printable Latin-1 byte as itself and the others, in order, from U+0100 on.
    _printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    _letters = dict(zip(_printable, _printable)) | {b: 256 + i for i, b in enumerate(sorted({*range(256)} - {*_printable}))}

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenize = tokenizer.model.tokenize

    def __missing__(self, part: str) -> bytes:
        letters = part if part.isascii() else part.encode().decode("latin-1").translate(self._letters)
        value = self[part] = array("I", [t.id for t in self.tokenize(letters)]).tobytes()
        return value


class WordTokenizer:
    """Ids of texts from a word-level BPE file, the same as `Tokenizer.encode(..., add_special_tokens=False)`.

    That vocabulary ignores case, drops white space and never joins words, so each
    distinct word of a batch is encoded once and its ids are copied to all its places.
    Words with characters beyond Latin script go through the tokenizer as they are.
    """

    _unusual = "[^!-~À-įı-ſ]"
    _split = re.compile(r"\n|'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ſ]+|[0-9]|[^\na-z0-9ß-öø-ſ]+").findall
    _gap = np.uint32(0xFFFFFFFF)

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.parts = _Parts(self.tokenizer)

    def _words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids of these distinct words, and where each word's ids begin and end."""
        if len(self.parts) > _MOST_CACHED:
            self.parts.clear()
        self.parts["\n"] = self._gap.tobytes()
        unusual = pc.match_substring_regex(words, self._unusual)
        usual = words.filter(pc.invert(unusual))
        lines = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(usual)], pa.int32()), usual), "\n")[0].as_py()
        others = [np.array([*self.tokenizer.encode(w, add_special_tokens=False).ids, self._gap], np.uint32) for w in words.filter(unusual).to_pylist()]
        ids = b"".join(map(self.parts.__getitem__, self._split(lines.lower() + "\n" * bool(len(usual)))))
        flat = np.concatenate([np.frombuffer(ids, np.uint32), *others])
        gaps = np.flatnonzero(flat == self._gap)
        order = np.argsort(unusual.to_numpy(zero_copy_only=False), kind="stable")
        first, last = np.empty_like(gaps), np.empty_like(gaps)
        last[order] = gaps
        first[order[1:]] = gaps[:-1] + 1
        first[order[:1]] = 0
        return flat, first, last

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's ids begin; a null text has none."""
        split = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
        places = split.flatten().dictionary_encode()
        flat, first, last = self._words(places.dictionary)
        index = places.indices.to_numpy(zero_copy_only=False)
        lengths = (last - first)[index]
        ends = np.cumsum(lengths)
        out = flat[np.repeat(first[index] - (ends - lengths), lengths) + np.arange(int(lengths.sum()))]
        words = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))])
        return out, np.concatenate([[0], ends])[words]


def pack(lengths: np.ndarray, capacity: int, linear: float = 1.0, quadratic: float = 1.0) -> tuple[np.ndarray, ...]:
    """Pack documents of these token counts: (document, start, length, sequence, offset) of each piece.

    A piece of n tokens costs `linear * n + quadratic * n * n / capacity`. Documents are
    first cut at full sequences. The rest, longest first, go to the cheapest sequence
    with room for them; what fits nowhere is cut to fill the sequences with most room.
    At most one sequence is not full.
    """
    full = lengths // capacity
    whole = np.repeat(np.arange(len(lengths)), full)
    nth = np.arange(len(whole)) - np.repeat(np.cumsum(full) - full, full)
    pieces = [(int(d), int(k) * capacity, capacity, s, 0) for s, (d, k) in enumerate(zip(whole, nth))]
    rest = lengths - full * capacity
    total = int(rest.sum())
    bins = -(-total // capacity)
    room = np.full(bins, capacity, np.int64)
    if bins:
        room[-1] -= bins * capacity - total
    size = room.copy()
    cost = np.zeros(bins)

    def put(doc: int, start: int, n: int, at: int) -> None:
        pieces.append((doc, start, n, len(whole) + at, int(size[at] - room[at])))
        room[at] -= n
        cost[at] += linear * n + quadratic * n * n / capacity

    for doc in np.argsort(-rest, kind="stable"):
        start, left = int(full[doc]) * capacity, int(rest[doc])
        while left:
            costs = np.where(room >= left, cost, np.inf)
            at = int(np.argmin(costs))
            if np.isinf(costs[at]):
                at = int(np.argmax(room))
            n = min(left, int(room[at]))
            put(int(doc), start, n, at)
            start, left = start + n, left - n
    return tuple(np.array(x, np.int64) for x in zip(*pieces)) if pieces else (np.zeros(0, np.int64),) * 5


def _packed(ids: list, texts: list[np.ndarray], id_type: pa.DataType, capacity: int, first_sequence: int) -> tuple[pa.RecordBatch, int]:
    lengths = np.array([len(t) for t in texts], np.int64)
    doc, start, n, sequence, offset = pack(lengths, capacity)
    tokens = [texts[d][a : a + k] for d, a, k in zip(doc, start, n)]
    batch = pa.RecordBatch.from_arrays(
        [
            pa.array([ids[d] for d in doc], id_type), pa.array(start), pa.array(n), pa.array(lengths[doc]),
            pa.array(sequence + first_sequence), pa.array(offset),
            pa.array([zlib.crc32(t.astype("<u4").tobytes()) for t in tokens], pa.int64()),
            pa.array([t.astype("<u4").tobytes() for t in tokens], pa.binary()),
        ],
        ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids_crc32", "ids"],
    )
    return batch, int(sequence.max()) + 1 if len(sequence) else 0


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """Tokenize `docs` (doc_id, text) and pack all tokens into sequences of `capacity` tokens.

    One row per piece: doc_id, start (tokens of the document before it), length,
    doc_tokens, sequence_id, offset (in the sequence), ids_crc32 and ids (both over
    little-endian unsigned 32-bit ids). Every document ends with `END_ID`; a null or
    empty text is that one token. Rows with equal ids or texts are separate documents.
    Other columns are ignored.

    Each task packs its own documents, some millions of tokens at a time, so nothing
    is shuffled and memory does not grow with the input. A group leaves at most one
    sequence that is not full. The number of a task's input split is the upper part of
    its sequence ids, so a repeated task gives the same ids.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(tokenizer_path)
        sequence = TaskContext.get().partitionId() << 40
        ids: list = []
        texts: list[np.ndarray] = []
        n = 0
        end = np.array([END_ID], np.uint16 if tokenizer.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32)
        for batch in batches:
            for part in slices(batch, "text", 2 << 20):
                tokens, bounds = tokenizer.encode(part.column("text"))
                tokens = tokens.astype(end.dtype)
                for doc_id, a, b in zip(part.column("doc_id").to_pylist(), bounds[:-1], bounds[1:]):
                    ids.append(doc_id)
                    texts.append(np.concatenate([tokens[a:b], end]))
                    n += int(b - a) + 1
                    if n >= group_tokens:
                        out, used = _packed(ids, texts, part.schema.field("doc_id").type, capacity, sequence)
                        yield out
                        sequence, ids, texts, n = sequence + used, [], [], 0
        if texts:
            yield _packed(ids, texts, part.schema.field("doc_id").type, capacity, sequence)[0]

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, start long, length long, doc_tokens long, sequence_id long, offset long, ids_crc32 long, ids binary"
    return docs.select("doc_id", "text").mapInArrow(packed, schema)
