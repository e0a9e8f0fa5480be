"""Filter page captures by block lists as they stood when each page was fetched.

List updates become intervals in which an entry was active. A capture looks up the
addresses that cover its URL: its host, the parent domains, and its path prefixes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.columns import with_columns_once


def _address(url: Column) -> Column:
    """In lower case, without scheme, user and a leading `www.`."""
    return F.regexp_replace(F.lower(F.trim(url)), r"^([a-z][a-z0-9+.-]*://)?([^/?#@]*@)?(www\.)?", "")


def active_intervals(updates: DataFrame) -> DataFrame:
    """(entry, since, until) from dated updates (entry, blocked, at); `until` is excluded, and null while still active.

    Of several updates of an entry at one time, blocking wins. Updates that change
    nothing are skipped. Entries are compared as addresses: capitals, scheme, a leading
    `www.` and closing slashes don't matter. Rows with a null or an empty entry are ignored.
    """
    updates = updates.withColumn("entry", F.regexp_replace(_address(F.col("entry")), "/+$", "")).filter("entry <> ''")
    states = updates.dropna(subset=["entry", "blocked", "at"]).groupBy("entry", "at").agg(F.max("blocked").alias("blocked"))
    by_time = Window.partitionBy("entry").orderBy("at")
    changes = states.withColumn("before", F.coalesce(F.lag("blocked").over(by_time), F.lit(False))).filter("blocked <> before")
    return changes.withColumn("until", F.lead("at").over(by_time)).filter("blocked").select("entry", F.col("at").alias("since"), "until")


def covering_addresses(url: Column) -> Column:
    """The host with its parent domains, and the host with every prefix of the path, in lower case.

    A bare ending such as `com`, which very many hosts share, is no parent domain.
    Scheme, user, port, query, fragment and a leading `www.` are left out.
    """
    address = _address(url)
    host = F.regexp_extract(address, r"^[^/:?#]*", 0)
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    steps = F.filter(F.split(F.regexp_extract(address, r"^[^/?#]*/([^?#]*)", 1), "/"), lambda s: s != "")
    paths = F.transform(F.when(F.size(steps) > 0, F.sequence(F.lit(1), F.size(steps))).otherwise(F.array().cast("array<int>")), lambda i: F.concat_ws("/", host, F.slice(steps, 1, i)))
    return F.array_distinct(F.concat(domains, paths))


def _months(since: Column, until: Column) -> Column:
    first, last = F.trunc(since.cast("date"), "month"), F.trunc(until.cast("date"), "month")
    return F.sequence(first, F.greatest(first, last), F.expr("interval 1 month"))


def blocked_captures(captures: DataFrame, updates: DataFrame) -> DataFrame:
    """`captures` (url, fetched_at, ...) with blocked, entry and since: the most specific entry active at fetch time.

    An entry blocks from its date on, up to but without the date of its removal. URLs
    and intervals meet per address and month, so an entry that changes often, or a
    host with very many captures, is spread over the months. Equal captures are looked
    up once. A null or empty URL, or a null time, is not blocked. Columns of captures
    named like the new ones are replaced.
    """
    captures = captures.drop("blocked", "entry", "since")
    lookups = captures.select("url", "fetched_at").dropna().distinct()
    lookups = with_columns_once(lookups, {"addresses": covering_addresses(F.col("url"))})
    lookups = lookups.select("url", "fetched_at", F.explode("addresses").alias("entry"), F.trunc(F.col("fetched_at").cast("date"), "month").alias("month"))
    newest = F.broadcast(captures.agg(F.max("fetched_at").alias("newest")))
    active = active_intervals(updates).join(newest).filter(F.col("since") <= F.col("newest"))
    active = active.select("entry", "since", "until", F.explode(_months(F.col("since"), F.least("until", "newest"))).alias("month"))
    hits = lookups.join(active, ["entry", "month"]).filter((F.col("fetched_at") >= F.col("since")) & (F.col("until").isNull() | (F.col("fetched_at") < F.col("until"))))
    best = hits.groupBy("url", "fetched_at").agg(F.max(F.struct(F.length("entry").alias("size"), "entry", "since")).alias("hit"))
    found = captures.join(best, ["url", "fetched_at"], "left")
    return found.select(*captures.columns, F.col("hit").isNotNull().alias("blocked"), "hit.entry", "hit.since")
