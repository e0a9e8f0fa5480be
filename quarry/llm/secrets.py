"""Find credentials in texts, and tell leaked ones from widely copied examples.

Patterns propose candidates. Each candidate's hash is then counted over the whole
corpus: a value that many owners have is an example from some manual, while one
that only a few owners have looks live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.columns import with_columns_once
from quarry.llm.spans import matches
from quarry.workspace import cut_lineage

#: Kinds in the order in which spans at one place are listed, with pattern, value group and least length of the value.
PATTERNS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
    # Any other long run with a digit, a capital and a small letter; reported only if it looks live.
    "random": (r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]{0,64}[0-9])(?=[A-Z0-9_-]{0,64}[a-z])(?=[a-z0-9_-]{0,64}[A-Z])[A-Za-z0-9_-]{24,}", 0, 24),
}
BASE = ("assign", "access", "hex")
_SPAN = "struct<start:int,kind:int,end:int,value:bigint>"


def _spans(text: Column, kind: int, pattern: str, group: int, least: int) -> Column:
    """All matches of a pattern as (start, kind, end, value hash), with places in code points."""
    long = F.filter(matches(text, pattern, group), lambda m: F.length(m["group"]) >= least)
    return F.transform(long, lambda m: F.struct(m["start"], F.lit(kind).alias("kind"), m["end"], F.xxhash64(m["group"]).alias("value"))).cast(f"array<{_SPAN}>")


def listed(spans: Column | str) -> Column:
    """kind:start:end of each span, joined by commas."""
    kinds = F.array(*map(F.lit, PATTERNS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, owner: str = "owner", repository: str | None = None, example_owners: int = 5) -> DataFrame:
    """One row per row of `docs` (doc_id, text and the named columns): (doc_id, text_hash, base, spans, live).

    All three are arrays of (start, kind, end, value) ordered by start and kind, with
    `kind` an index into `PATTERNS` and places in code points, the end exclusive.
    `base` holds every match of the kinds in `BASE`; `live` those candidates of any
    kind whose value fewer than `example_owners` owners have; `spans` both together.
    Where documents name their repository, a value in at least twice as many
    repositories is an example too, so copies under one owner are recognised. A live
    span of the last kind that overlaps a base span is left out. A null or empty text has
    no spans; documents without an owner count as one owner, and so do those without a
    repository. Rows with equal ids are separate. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    named = lambda column: F.coalesce(F.col(column).cast("string"), F.lit("")) if column else F.lit("")
    rows = docs.select("doc_id", named(owner).alias("owner"), named(repository).alias("repository"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    found = {f"of_{kind}": _spans(F.col("text"), i, *how) for i, (kind, how) in enumerate(PATTERNS.items())}
    rows = cut_lineage(with_columns_once(rows, found).select("doc_id", "owner", "repository", "text_hash", F.concat(*found).alias("all")))
    values = rows.select("owner", "repository", "text_hash", F.explode("all").alias("span"))
    places = values.select(F.col("span.value").alias("value"), "owner", "repository").distinct().groupBy("value")
    spread = places.agg(F.count_distinct("owner").alias("owners"), F.count_distinct("repository").alias("repositories"))
    spans = values.select("text_hash", "span", F.col("span.value").alias("value")).distinct().join(spread, "value")
    private = (F.col("owners") < example_owners) & (F.col("repositories") < 2 * example_owners)
    live = spans.filter(private).groupBy("text_hash").agg(F.collect_list("span").alias("live"))
    base = F.array_sort(F.filter("all", lambda s: s["kind"] < len(BASE)))
    rows = rows.join(live, "text_hash", "left").select("doc_id", "text_hash", base.alias("base"), F.coalesce("live", F.array().cast(f"array<{_SPAN}>")).alias("live"))
    own = F.filter("live", lambda s: (s["kind"] < len(BASE)) | ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    return rows.select("doc_id", "text_hash", "base", F.array_sort(F.array_union("base", own)).alias("spans"), F.array_sort(own).alias("live"))


def masked(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """The text with each span, in order and without overlaps, replaced by `mask`."""

    def add(done: Column, span: Column) -> Column:
        ahead = F.substring(text, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        new = F.concat(done["text"], ahead, F.when(span["start"] >= done["at"], F.lit(mask)).otherwise(F.lit("")))
        return F.struct(new.alias("text"), F.greatest(done["at"], span["end"]).alias("at"))

    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    return F.aggregate(spans, start, add, lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))


def mask_secrets(docs: DataFrame, owner: str = "owner", repository: str | None = None, example_owners: int = 5) -> DataFrame:
    """`docs` (doc_id, text, the named columns, ...) with every live secret in a text masked; all other texts stay as they are."""
    live = find_secrets(docs, owner, repository, example_owners).filter(F.size("live") > 0).select(F.col("text_hash").alias("__hash"), F.col("live").alias("__live")).dropDuplicates(["__hash"])
    found = docs.withColumn("__hash", F.xxhash64(F.coalesce("text", F.lit("")))).join(live, "__hash", "left")
    text = F.when(F.col("__live").isNotNull(), masked(F.col("text"), F.col("__live"))).otherwise(F.col("text"))
    return found.withColumn("text", text).select(*docs.columns)
