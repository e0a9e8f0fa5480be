"""Deal rows into shards in a shuffled order that is computed, not sorted.

Rows are numbered over the whole table, and a Feistel permutation turns the
number into a position. Shard and slot follow from the position by division, so
the shuffle can be repeated, or one row's place found, without moving data.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 4096
ROUNDS = 6
_WALKS = 16


def numbered(rows: DataFrame, name: str = "row_number") -> DataFrame:
    """Number all rows from 0 without gaps, the same way however the table is laid out.

    Equal rows are counted first, so that one row repeated very often is one row
    here, and get consecutive numbers. A hash of the row picks one of `BUCKETS`
    buckets; rows are ordered inside their bucket, after all rows of the buckets
    before it.
    """
    columns = rows.columns
    distinct = rows.groupBy(columns).agg(F.count("*").alias("__copies"))
    hashed = distinct.withColumn("__hash", F.xxhash64(*columns)).withColumn("__bucket", F.pmod("__hash", F.lit(BUCKETS)))
    before = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = hashed.groupBy("__bucket").agg(F.sum("__copies").alias("__size"))
    offsets = sizes.select("__bucket", F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__before"))
    inside = Window.partitionBy("__bucket").orderBy("__hash", *columns).rowsBetween(Window.unboundedPreceding, 0)
    last = hashed.withColumn("__last", F.sum("__copies").over(inside)).join(F.broadcast(offsets), "__bucket")
    first = F.col("__before") + F.col("__last") - F.col("__copies")
    return last.select(*columns, F.explode(F.sequence(first, first + F.col("__copies") - 1)).alias(name))


def _permuted(number: Column, rows: int, seed: int) -> Column:
    """One pass of the Feistel network over a grid of `high` by `low` cells that just holds all rows."""
    low = max(1, math.isqrt(max(rows - 1, 0)) + 1)
    high = max(1, -(-rows // low))
    a, b = F.floor(number / low).cast("long"), F.pmod(number, F.lit(low))
    for turn in range(ROUNDS):
        if turn % 2:
            b = F.pmod(b + F.pmod(F.xxhash64(a, F.lit(seed), F.lit(turn)), F.lit(low)), F.lit(low))
        else:
            a = F.pmod(a + F.pmod(F.xxhash64(b, F.lit(seed), F.lit(turn)), F.lit(high)), F.lit(high))
    return a * low + b


def shuffled_position(number: Column, rows: int, seed: int = 0) -> Column:
    """Where row `number` of `rows` lands; every position from 0 to `rows - 1` is taken once.

    The grid has fewer spare cells than the square root of `rows`. A row that lands
    on one walks on along its cycle until it is back among the rows. Up to 225 rows
    have no cycle longer than the walks taken here; beyond, a longer one has odds
    below 1 in rows^7, and raises an error that asks for another seed.
    """
    once = _permuted(number, rows, seed)
    walked = F.aggregate(F.sequence(F.lit(1), F.lit(_WALKS)), once, lambda at, _: F.when(at < rows, at).otherwise(_permuted(at, rows, seed)))
    checked = F.when(walked < rows, walked).otherwise(F.raise_error(F.lit("a cycle of the permutation is too long; choose another seed")).cast("long"))
    return F.when(once < rows, once).otherwise(checked)


def assign_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Every row with its `shard` (from 0) and `slot` (from 0 in its shard, without gaps).

    Shard sizes differ by one row at most. Keep `rows` narrow, for instance an id and
    a size: they are shuffled. Any column may be null; equal rows get places of their
    own; an empty table stays empty. Columns named shard or slot are replaced.
    """
    rows = rows.drop("shard", "slot")
    position = shuffled_position(F.col("__number"), rows.count(), seed)
    placed = numbered(rows, "__number").withColumn("__position", position)
    return placed.select(*rows.columns, F.pmod("__position", F.lit(shards)).cast("int").alias("shard"), F.floor(F.col("__position") / shards).cast("long").alias("slot"))
