"""Exact search for the vectors with the largest inner products.

Vectors are keyed by their nearest pivot and their distance to it. A query only
visits the rings around a pivot that can hold a better vector than it already
has, by the triangle inequality.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.workspace import cut_lineage

PIVOTS = 64
PIVOT_SAMPLE = 20_000
RINGS = 16
BLOCK_ROWS = 4096


def quantized(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """(vec_id, v) with each component as floor(scale * x); vectors that are null, empty or not all finite are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return vectors.filter(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & finite).select("vec_id", whole.alias("v"))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def _lifted(v: np.ndarray, longest: float) -> np.ndarray:
    """One more component makes all vectors equally long, so that the nearest one has the largest inner product."""
    return np.column_stack([v, np.sqrt(np.maximum(longest - (v.astype(float) ** 2).sum(axis=1), 0))])


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T, 0))


def _pivots(sample: np.ndarray, n: int) -> np.ndarray:
    """Means of the sample's vectors around `n` spread-out starts."""
    starts = [0]
    nearest = _distances(sample, sample[:1])[:, 0]
    while len(starts) < min(n, len(sample)):
        starts.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, _distances(sample, sample[starts[-1:]])[:, 0])
    pivots = sample[starts]
    for _ in range(5):
        own = _distances(sample, pivots).argmin(axis=1)
        pivots = np.array([sample[own == k].mean(axis=0) if (own == k).any() else pivots[k] for k in range(len(pivots))])
    return pivots


def _best(block: pd.DataFrame, k: int) -> pd.DataFrame:
    order = block.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return order[order.groupby("query_id").cumcount() < k]


def _search(queries: pa.Table, block: pa.Table, k: int) -> pa.Table:
    """The `k` best rows of one block for each query that visits it, the query's own row apart."""
    found = []
    ids, rows = block.column("vec_id").to_numpy(), _matrix(block.column("v")) if block.num_rows else None
    for first in range(0, queries.num_rows if block.num_rows else 0, 512):
        part = queries.slice(first, 512)
        query_ids = part.column("query_id").to_numpy()
        scores = _matrix(part.column("q")) @ rows.T
        own = query_ids[:, None] == ids
        scores[own] = np.iinfo(np.int64).min
        kth = np.partition(scores, -k, axis=1)[:, -k][:, None] if len(ids) > k else scores.min(axis=1)[:, None]
        q, c = np.nonzero((scores >= kth) & ~own)
        found.append(_best(pd.DataFrame({"query_id": query_ids[q], "vec_id": ids[c], "score": scores[q, c]}), k))
    out = pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
    return pa.Table.from_pandas(out, preserve_index=False)


def _top(found: DataFrame, k: int) -> DataFrame:
    """The `k` best rows per query with their rank; ties go to the smaller vec_id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def top_inner_products(candidates: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): the `k` candidates (vec_id, v) with the largest inner product for each query.

    Vectors are arrays of whole numbers of one length. A query never finds the row
    with its own id. Ties go to the smaller vec_id. With fewer than `k` candidates
    all are returned; with none, the query has no row. Pivots are fitted on at most
    `PIVOT_SAMPLE` vectors; every vector is indexed, and the result is exact whatever
    the pivots. Large rings, of equal vectors for instance, are cut into blocks of about
    `BLOCK_ROWS` vectors.
    """
    spark = candidates.sparkSession
    schema = "query_id long, vec_id long, score long"
    norm = F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    longest = float(candidates.select("v").union(queries.select("v")).agg(F.max(norm)).first()[0] or 0)
    if longest >= 2**62:
        raise ValueError("vectors are so long that their inner products exceed 64 bits; use a smaller scale")
    sample = candidates.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOT_SAMPLE).select("v").toArrow()
    if not sample.num_rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    lifted = _lifted(_matrix(sample.column("v")), longest)
    pivots = _pivots(lifted, PIVOTS)
    width = max(float(_distances(lifted, pivots).min(axis=1).max()) / RINGS, 1.0)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                away = _distances(_lifted(_matrix(batch.column("v")), longest), pivots)
                pivot = away.argmin(axis=1)
                ring = away[np.arange(len(away)), pivot] // width
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(pivot, pa.int32()), pa.array(ring, pa.int32())], ["vec_id", "v", "pivot", "ring"])

    index = candidates.select("vec_id", "v").mapInArrow(keyed, "vec_id long, v array<long>, pivot int, ring int")
    sizes = index.groupBy("pivot", "ring").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    sizes = cut_lineage(sizes)
    blocks = index.join(F.broadcast(sizes), ["pivot", "ring"]).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    blocks = cut_lineage(blocks.select("pivot", "ring", "block", "vec_id", "v"))
    keys = ["pivot", "ring", "block"]

    def distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The distance of each query to each pivot."""
        for batch in batches:
            if batch.num_rows:
                q = _matrix(batch.column("q"))
                away = _distances(np.column_stack([q.astype(float), np.zeros(len(q))]), pivots)
                yield pa.RecordBatch.from_arrays([batch.column("query_id"), pa.array(away.tolist())], ["query_id", "away"])

    def visit(rings: DataFrame) -> DataFrame:
        """Search the blocks of these (query_id, pivot, ring)."""
        wanted = rings.join(F.broadcast(sizes), ["pivot", "ring"]).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        wanted = wanted.join(asked, "query_id").select(*keys, "query_id", "q")
        own = blocks.select(*(F.col(c).alias(c) for c in blocks.columns))
        return wanted.groupBy(keys).cogroup(own.groupBy(keys)).applyInArrow(lambda a, b: _search(a, b, k), schema)

    asked = queries.select(F.col("vec_id").alias("query_id"), F.col("v").alias("q")).dropDuplicates(["query_id"])
    reach = cut_lineage(asked.mapInArrow(distances, "query_id long, away array<double>").select("query_id", F.posexplode("away").alias("pivot", "away")))
    # Distance from the query to the nearest point that a ring can hold.
    gap = F.greatest(F.col("ring") * width - F.col("away"), F.col("away") - (F.col("ring") + 1) * width, F.lit(0.0))
    rings = reach.join(F.broadcast(sizes), "pivot").select("query_id", "pivot", "ring", gap.alias("gap"), "blocks")
    nearest = rings.groupBy("query_id").agg(F.min_by(F.struct("pivot", "ring"), F.struct("gap", "pivot", "ring")).alias("r")).select("query_id", "r.*")
    first = cut_lineage(visit(nearest))
    length = F.aggregate("q", F.lit(0).cast("long"), lambda s, x: s + x * x)
    # The k-th best score so far, as a distance; a hair more, for rounding.
    bound = _top(first, k).filter(F.col("rank") == k).select("query_id", F.col("score").alias("kth"))
    bound = asked.join(bound, "query_id", "left").select(
        "query_id", F.when(F.col("kth").isNotNull(), F.sqrt(F.greatest(longest + length - 2 * F.col("kth"), F.lit(0.0)))).alias("far")
    )
    rest = rings.join(bound, "query_id").filter(F.col("far").isNull() | (F.col("gap") <= F.col("far") * (1 + 1e-9) + 1e-3))
    found = first.union(visit(rest.join(nearest, ["query_id", "pivot", "ring"], "left_anti").select("query_id", "pivot", "ring")))
    return _top(found, k).select("query_id", "rank", "vec_id", "score")
