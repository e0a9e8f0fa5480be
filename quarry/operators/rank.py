"""Sorting, global top-k and top-k per group.

A global top-k is `orderBy(...).limit(k)`, which Spark runs as
TakeOrderedAndProject: every task keeps its own k best rows and one task
merges them, so no full sort happens. A per-group top-k filters
`row_number() <= k`, which Spark turns into a partial WindowGroupLimit before
the shuffle, so a hot group sends at most k rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OrderSpec = Sequence[Column | str]


def _order(order: OrderSpec) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def sort_by_key(df: DataFrame, key: str) -> DataFrame:
    """Global ascending sort on a key."""
    return df.orderBy(F.col(key).asc())


def sort_by_measure(df: DataFrame, measure: str, key: str, ascending: bool = True) -> DataFrame:
    """Global sort on a measure, ties by ascending key."""
    m = F.col(measure).asc() if ascending else F.col(measure).desc()
    return df.orderBy(m, F.col(key).asc())


def top_k(df: DataFrame, order: OrderSpec, k: int, rank: str | None = "rank") -> DataFrame:
    """The first k rows in `order`; ties at the cut-off are not extended.

    With `rank`, a 1-based rank column leads the output; it is numbered after
    the limit, over at most k rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spec = _order(order)
    best = df.orderBy(*spec).limit(k)
    if rank is None:
        return best
    ranked = best.withColumn(rank, F.row_number().over(Window.orderBy(*spec)).cast("int"))
    return ranked.select(rank, *df.columns)


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: OrderSpec, k: int, rank: str = "rank"
) -> DataFrame:
    """The first k rows of each group in `order`, with a 1-based rank column."""
    if k < 1:
        raise ValueError("k must be at least 1")
    w = Window.partitionBy(*group).orderBy(*_order(order))
    return df.withColumn(rank, F.row_number().over(w).cast("int")).filter(F.col(rank) <= k)
