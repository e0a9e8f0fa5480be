"""A traffic report that stays right while the log arrives delivery by delivery.

Each delivery adds its own summary, kept per day and delivery, and then rewrites only
the days that its lines belong to. Applying a delivery again replaces what it wrote
before, so deliveries may come in any order and more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.weblog import distinct_requests

_SUMMARY = "server string, client string, n bigint, errors bigint, total_bytes bigint, day date, delivery string"
_REPORT = "server string, n bigint, errors bigint, clients bigint, total_bytes bigint, day date"
_SUMS = ("n", "errors", "total_bytes")


def _summed(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in _SUMS))


def daily_traffic(summaries: DataFrame) -> DataFrame:
    """(day, server, n, errors, clients, total_bytes) per server, and with a NULL server for the whole site."""
    per_client = _summed(summaries, "day", "server", "client")
    site = _summed(per_client, "day", "client").withColumn("server", F.lit(None).cast("string"))
    counted = F.count(F.lit(1)).alias("clients")
    both = per_client.select("day", "server", *_SUMS).union(site.select("day", "server", *_SUMS))
    return both.groupBy("day", "server").agg(*(F.sum(c).alias(c) for c in _SUMS), counted)


def apply_delivery(logs: DataFrame, delivery: str, root: str) -> None:
    """Add one delivery of collected log lines to the report under the folder `root`.

    Copies of a line must be in one delivery, as they are if deliveries are cut by the
    time a line was first received.
    """
    spark = logs.sparkSession
    requests = distinct_requests(logs, "ts", "server", "client", "status", "bytes")
    failed = F.count(F.when(F.col("status") >= 400, 1)).alias("errors")
    summary = requests.groupBy(F.to_date("ts").alias("day"), "server", "client").agg(
        F.count(F.lit(1)).alias("n"), failed, F.coalesce(F.sum("bytes"), F.lit(0)).alias("total_bytes")
    )
    _replace_parts(summary.withColumn("delivery", F.lit(delivery)), f"{root}/summaries", "day", "delivery")
    summaries = spark.read.schema(_SUMMARY).parquet(f"{root}/summaries")
    # One row per day that the delivery has lines of.
    days = [r.day for r in summaries.filter(F.col("delivery") == delivery).select("day").distinct().collect()]
    _replace_parts(daily_traffic(summaries.filter(F.col("day").isin(days))), f"{root}/report", "day")


def _replace_parts(rows: DataFrame, path: str, *parts: str) -> None:
    """Write the partitions that `rows` has, in place of earlier ones of the same values."""
    rows.hint("rebalance", *parts).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path)


def traffic_report(spark: SparkSession, root: str) -> DataFrame:
    """The report as of the last delivery."""
    return spark.read.schema(_REPORT).parquet(f"{root}/report").select("day", "server", "n", "errors", "clients", "total_bytes")
