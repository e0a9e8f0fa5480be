"""Sessions and successions per key that stay parallel when one key is hot.

A plain window partitioned by the key sends all rows of a key to one task, and
one crawler can hold a large share of a log. Time is therefore cut into slots as
long as the gap that ends a session. Two rows of a slot always belong to one
session, so only one summary row per key and slot has to be put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.columns import time_slot


def _within(gap_seconds: int, earlier: Column, later: Column) -> Column:
    return later <= F.timestamp_add("SECOND", F.lit(gap_seconds), earlier)


def session_starts(spans: DataFrame, key: str, gap_seconds: int) -> DataFrame:
    """(key, slot, session_start) for every slot in which a key has rows.

    `spans` has (key, slot, first, last): the earliest and latest time of some of the
    key's rows in a slot of `gap_seconds`. A session goes on as long as the key is
    never idle for more than `gap_seconds`. A window partition holds one row per slot.
    """
    slots = spans.groupBy(key, "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy(key).orderBy("slot")
    goes_on = _within(gap_seconds, F.lag("last").over(in_order), F.col("first"))
    slots = slots.withColumn("start", F.when(~F.coalesce(goes_on, F.lit(False)), F.col("first")))
    return slots.select(key, "slot", F.last("start", ignorenulls=True).over(in_order).alias("session_start"))


def successions(rows: DataFrame, key: str, ts: str, tiebreak: str, value: str, gap_seconds: int) -> DataFrame:
    """(before, after): `value` of each row and of the next one of its key, unless more than `gap_seconds` lie between.

    Rows of a key follow each other by `ts`, then `tiebreak`. Rows of one moment are
    linked first. Only the first and last row of each moment take part in linking the
    moments of a slot, and only those of each slot in linking the slots of the key, so
    the largest group is what one key does at one moment. Rows without a key or time are left out.
    """
    rows = rows.dropna(subset=[key, ts]).select(
        key, ts, tiebreak, value, time_slot(ts, gap_seconds).alias("slot"), F.lit(True).alias("opens"), F.lit(True).alias("closes")
    )
    found = []
    for group in ([key, "slot", ts], [key, "slot"], [key]):
        in_order = Window.partitionBy(*group).orderBy(ts, tiebreak)
        previous = F.lag(F.struct(F.col(ts).alias("ts"), F.col(value).alias("value"), "closes")).over(in_order)
        rows = rows.select("*", previous.alias("previous"), F.lead(ts).over(in_order).isNull().alias("final"))
        linked = F.col("previous.closes") & F.col("opens") & _within(gap_seconds, F.col("previous.ts"), F.col(ts))
        found.append(rows.filter(linked).select(F.col("previous.value").alias("before"), F.col(value).alias("after")))
        edges = rows.filter(F.col("previous").isNull() | F.col("final"))
        rows = edges.select(key, ts, tiebreak, value, "slot", F.col("previous").isNull().alias("opens"), F.col("final").alias("closes"))
    return found[0].union(found[1]).union(found[2])
