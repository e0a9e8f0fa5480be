"""Score texts by how well dictionaries of good and of bad text compress them."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.logistic import Logistic, fit_logistic

#: Texts are compressed in blocks, so that a long text can't replace the dictionary by its own beginning.
BLOCK_BYTES = 4096
DICTIONARY_BYTES = 1 << 16
LEVEL = 3
#: Largest number of labelled blocks per label for a dictionary, and of labelled texts for the calibration.
SAMPLE_BLOCKS = 3000
SAMPLE_TEXTS = 6000


def _blocks(text: str | None) -> list[bytes]:
    data = (text or "").encode()
    return [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]


def _dictionary(blocks: list[bytes]) -> bytes:
    """A trained dictionary; too few blocks to train on are used as they are."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[-DICTIONARY_BYTES:]


def compression_features(texts: pa.Array, dictionaries: tuple[bytes, bytes]) -> np.ndarray:
    """For each text: the difference of both compressed sizes over their sum, and their mean over the text's size."""
    bad, good = (
        zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False, write_dict_id=False) for d in dictionaries
    )
    out = np.zeros((len(texts), 3))
    for i, text in enumerate(texts):
        blocks = _blocks(text.as_py())
        if blocks:
            b, g, n = (sum(len(x) for x in kind) for kind in (map(bad.compress, blocks), map(good.compress, blocks), blocks))
            out[i] = (b - g) / (b + g), (b + g) / (2 * n), np.log((b + g) / (2 * n))
    return out


def _labelled(docs: DataFrame, labels: DataFrame, dictionary: bool) -> DataFrame:
    """Texts of a bounded, evenly spread choice of labelled ids; one half is for the dictionaries, the other for the calibration."""
    order = F.xxhash64("doc_id")
    half = labels.filter("label is not null").dropDuplicates(["doc_id"]).filter((F.pmod(order, F.lit(2)) == 0) == F.lit(dictionary))
    if not dictionary:
        return docs.select("doc_id", "text").join(F.broadcast(half.orderBy(order).limit(SAMPLE_TEXTS)), "doc_id")
    ids = half.filter("label = 0").orderBy(order).limit(SAMPLE_BLOCKS).union(half.filter("label = 1").orderBy(order).limit(SAMPLE_BLOCKS))
    return docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id")


def _labelled_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(label, block) for text, label in zip(batch.column("text"), batch.column("label").to_pylist()) for block in _blocks(text.as_py())]
        yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in found], pa.int32()), pa.array([x for _, x in found], pa.binary())], ["label", "block"])


def _features(batches: Iterator[pa.RecordBatch], dictionaries: tuple[bytes, bytes]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(compression_features(batch.column("text"), dictionaries).tolist(), pa.list_(pa.float64()))], ["label", "features"])


def _scores(batches: Iterator[pa.RecordBatch], dictionaries: tuple[bytes, bytes], model: Logistic, returned: list[str], name: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = model(compression_features(batch.column("text"), dictionaries))
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in returned), pa.array(scores)], [*returned, name])


def score_quality(docs: DataFrame, labels: DataFrame, returned: list[str], name: str = "quality_score") -> DataFrame:
    """The `returned` columns of every row of `docs` (doc_id, text, ...) with a score called `name`, from 0 to 1: how likely the text is good.

    `labels` has (doc_id, label), 1 for good and 0 for bad; null labels are ignored and
    of a repeated id one label counts. `returned` must not hold `name`. Learning reads at most `SAMPLE_BLOCKS` blocks
    per label and `SAMPLE_TEXTS` texts; scoring reads every text to its end. Null and empty
    texts all get the same score. With labels of one kind only, both dictionaries are
    equal or empty and the score is that of the labels; without any it is 0.5.
    """
    labels = labels.select("doc_id", F.col("label").cast("int").alias("label"))
    blocks = _labelled(docs, labels, dictionary=True).select("text", "label").mapInArrow(_labelled_blocks, "label int, block binary")
    chosen = [blocks.filter(F.col("label") == label).orderBy(F.xxhash64("block")).limit(SAMPLE_BLOCKS).toArrow().column("block").to_pylist() for label in (0, 1)]
    dictionaries = (_dictionary(chosen[0]), _dictionary(chosen[1]))
    known = _labelled(docs, labels, dictionary=False).select("text", "label").mapInArrow(partial(_features, dictionaries=dictionaries), "label int, features array<double>")
    known = known.orderBy(F.xxhash64("features", "label")).limit(SAMPLE_TEXTS).toArrow()
    features = np.array(known.column("features").to_pylist(), float).reshape(-1, 3)
    model = fit_logistic(features, known.column("label").to_numpy().astype(float), penalty=0.01)
    rows = docs.select(*dict.fromkeys([*returned, "text"]))
    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in returned)
    return rows.mapInArrow(partial(_scores, dictionaries=dictionaries, model=model, returned=returned, name=name), f"{schema}, `{name}` double")
