"""PageRank by power iteration over an edge DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.workspace import cut_lineage


def pagerank(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    weight: str = "weight",
    damping: float = 0.85,
    tol: float = 1e-10,
    max_iter: int = 300,
    check_every: int = 5,
) -> DataFrame:
    """(node, rank) with ranks summing to 1.

    Rank flows along edges in proportion to their weight; the rank of nodes
    without out-edges is spread evenly over all nodes; `1 - damping` is spread
    evenly as teleportation. Iterates until the L1 change between two
    iterations is below `tol`, and raises if `max_iter` don't suffice. Each iteration is one join of the transition
    table with the current ranks and one aggregation by destination; each
    iteration's ranks are checkpointed into the shared checkpoint folder,
    which keeps the plan short and survives lost executors.
    """
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"), F.col(weight).cast("double").alias("w"))
    e = e.filter(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("w") > 0))
    # Transitions and nodes both come from the edges, which may be costly to derive.
    e = cut_lineage(e.groupBy("src", "dst").agg(F.sum("w").alias("w")))
    out_w = e.groupBy("src").agg(F.sum("w").alias("out_w"))
    trans = cut_lineage(e.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")))

    nodes = e.select(F.col("src").alias("node")).union(e.select(F.col("dst").alias("node"))).distinct()
    nodes = nodes.join(out_w.select(F.col("src").alias("node"), F.lit(False).alias("has_out")), "node", "left")
    nodes = cut_lineage(nodes.select("node", F.col("has_out").isNull().alias("dangling")))
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("rank"))

    ranks = nodes.withColumn("rank", F.lit(1.0 / n))
    for i in range(1, max_iter + 1):
        dangling_mass = ranks.filter("dangling").agg(F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
        contrib = trans.join(ranks.select(F.col("node").alias("src"), "rank"), "src").groupBy("dst").agg(
            F.sum(F.col("p") * F.col("rank")).alias("c")
        )
        base = (1.0 - damping) / n
        new = nodes.join(contrib.withColumnRenamed("dst", "node"), "node", "left").select(
            "node", "dangling",
            (F.lit(base) + damping * (F.coalesce(F.col("c"), F.lit(0.0)) + dangling_mass / n)).alias("rank"),
        )
        new = cut_lineage(new)
        if i % check_every == 0 or i == max_iter:
            diff = new.alias("a").join(ranks.alias("b"), "node").agg(
                F.sum(F.abs(F.col("a.rank") - F.col("b.rank")))
            ).first()[0]
            ranks = new
            if diff is not None and diff < tol:
                break
            if i == max_iter:
                raise RuntimeError(f"ranks still move by {diff} after {max_iter} iterations; allow more, or a larger tol")
        else:
            ranks = new
    return ranks.select(F.col("node"), F.col("rank"))
