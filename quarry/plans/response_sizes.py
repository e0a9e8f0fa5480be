"""Response sizes of the trailing week, renewed from one small summary per server and day.

Each delivery of log lines adds summaries of the days its lines belong to, so late lines
correct earlier days and no line is read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.weblog import distinct_requests
from quarry.sources.merged import MergedTable

#: Size of a quantile sketch. Ranks are off by about 0.3 % of the rows; fewer rows than this are kept exactly.
SKETCH_SIZE = 1024
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _merged(summaries: DataFrame) -> DataFrame:
    sketch = F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch")
    return summaries.groupBy("server", "day").agg(F.sum("n").alias("n"), sketch)


def size_table(spark: SparkSession, root: str) -> MergedTable:
    """The stored (server, day, n, sketch); batches are `size_summaries` of new log lines."""
    return MergedTable(spark, root, _merged)


def size_summaries(logs: DataFrame) -> DataFrame:
    """(server, day, n, sketch) of the response sizes in a delivery of log lines.

    Copies of a line must be in one delivery, as they are if deliveries are cut by the
    time a line was first received.
    """
    sizes = distinct_requests(logs, "ts", "server", "bytes").filter("bytes is not null")
    sketch = F.kll_sketch_agg_bigint("bytes", SKETCH_SIZE).alias("sketch")
    return sizes.groupBy("server", F.to_date("ts").alias("day")).agg(F.count(F.lit(1)).alias("n"), sketch)


def trailing_week_sizes(summaries: DataFrame) -> DataFrame:
    """(server, day, n, p50, p90, p99) over the seven days that end with each day on which a server answered."""
    week = F.explode(F.sequence("day", F.date_add("day", 6))).alias("day")
    parts = summaries.select("server", week, "n", "sketch").join(summaries.select("server", "day"), ["server", "day"], "left_semi")
    sizes = [F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()]
    return _merged(parts).select("server", "day", "n", *sizes)
