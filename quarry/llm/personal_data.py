"""Find personal data in texts, also identifiers that have no known form.

Patterns of known forms give the seeds. The words around seeds are lexical patterns:
where nearly everything that such words surround is known personal data, the rest is
too. Those new identifiers, met elsewhere, prove further word patterns, until nothing
new is found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.columns import with_columns_once
from quarry.llm.spans import matches
from quarry.workspace import cut_lineage

_OCTET = r"0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_ADDRESS = r"[A-Za-z0-9._%+-]"
#: Known forms in the order in which spans are listed. What no repetition could give back is matched possessively;
#: an address starts where the last match ended or no letter of an address stands before, so that long runs are read once.
PATTERNS = {
    "email": rf"(?:\G|(?<!{_ADDRESS})){_ADDRESS}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    # Any other number, plate or code; reported only where the words around it say so.
    "context": r"(?<![\p{L}\p{N}])[A-Za-z]{0,4}+-?+[0-9](?:[-./]?[A-Za-z0-9])*+",
}
KNOWN = ("email", "ip", "card", "phone")
#: Fewest digits of an identifier without a known form.
LEAST_DIGITS = 5
_SPAN = "array<struct<kind:int,start:int,end:int>>"
_MENTION = "array<struct<kind:int,start:int,end:int,value:bigint,ahead:bigint,around:bigint>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    digits = _digits(value)
    return {
        "email": F.lit(True),
        "ip": value.rlike(rf"^{_OCTET}(\.{_OCTET}){{3}}$"),
        "card": F.length(digits).between(13, 19) & F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(9, 15),
        "context": F.length(digits) >= LEAST_DIGITS,
    }[kind]


def _mentions(kind: str) -> Column:
    """All valid matches of a kind with the hashes of their value and of the words around it.

    `ahead` stands for a label such as `id:` before the value, or else the last two
    words before it; `around` for the word on each side. Missing words make it null.
    """
    before = lambda m: F.lower(m["before"])
    label = lambda m: F.regexp_extract(before(m), r"(\p{L}+)\s*[:=#]\s*\W?$", 1)
    two = lambda m: F.regexp_extract(before(m), r"\p{L}+\P{L}+\p{L}+\P{L}*$", 0)
    sides = lambda m: (F.regexp_extract(before(m), r"(\p{L}+)\P{L}*$", 1), F.regexp_extract(F.lower(m["after"]), r"^\P{L}*(\p{L}+)", 1))

    def mention(m: Column) -> Column:
        left, right = sides(m)
        ahead = F.when(label(m) != "", F.xxhash64(F.lit(":"), label(m))).when(two(m) != "", F.xxhash64(F.regexp_replace(two(m), r"\P{L}+", " ")))
        around = F.when((left != "") & (right != ""), F.xxhash64(left, F.lit("_"), right))
        return F.struct(F.lit(list(PATTERNS).index(kind)).alias("kind"), m["start"], m["end"], F.xxhash64(m["match"]).alias("value"), ahead.alias("ahead"), around.alias("around"))

    found = F.filter(matches(F.col("text"), PATTERNS[kind]), lambda m: _valid(kind, m["match"]))
    return F.transform(found, mention).cast(_MENTION)


def _outside_known(mentions: DataFrame) -> DataFrame:
    """`mentions` (text_hash, mention) without those of no known form that overlap one of a known form."""
    m = F.col("mention")
    known = m["kind"] < len(KNOWN)
    by_place = Window.partitionBy("text_hash").orderBy(m["start"], m["kind"])
    before = F.max(F.when(known, m["end"])).over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    after = F.min(F.when(known, m["start"])).over(by_place.rowsBetween(1, Window.unboundedFollowing))
    placed = mentions.select("*", known.alias("known"), before.alias("before"), after.alias("after"))
    free = F.coalesce(F.col("before") <= m["start"], F.lit(True)) & F.coalesce(F.col("after") >= m["end"], F.lit(True))
    return placed.filter(F.col("known") | free).select("text_hash", "mention", "known")


def _proven(mentions: DataFrame, least_values: int, least_share: float) -> DataFrame:
    """(value) that word patterns prove, from `mentions` (text_hash, mention, known).

    A pattern is trusted if it surrounds at least `least_values` known values and they
    are at least `least_share` of all its values. What it surrounds becomes known.
    """
    patterns = F.explode(F.array("mention.ahead", "mention.around")).alias("pattern")
    edges = mentions.select(F.col("mention.value").alias("value"), patterns, "known").filter("pattern is not null")
    edges = edges.groupBy("pattern", "value").agg(F.max("known").alias("known"))
    useful = edges.groupBy("pattern").agg(F.min("known").alias("settled")).filter("not settled").select("pattern")
    edges = cut_lineage(edges.join(useful, "pattern", "left_semi"))
    proven = None
    while True:
        scores = edges.groupBy("pattern").agg(F.count_if("known").alias("known_values"), F.count("*").alias("values"))
        trusted = scores.filter((F.col("known_values") >= least_values) & (F.col("known_values") < F.col("values")) & (F.col("known_values") >= least_share * F.col("values")))
        new = cut_lineage(edges.filter("not known").join(trusted.select("pattern"), "pattern", "left_semi").select("value").distinct())
        proven = new if proven is None else proven.union(new)
        if new.isEmpty():
            return proven.distinct()
        edges = edges.join(new.withColumn("new", F.lit(True)), "value", "left")
        edges = cut_lineage(edges.select("pattern", "value", (F.col("known") | F.col("new").isNotNull()).alias("known")))


def listed(spans: Column | str) -> Column:
    """kind:start:end of each span, joined by commas."""
    kinds = F.array(*map(F.lit, PATTERNS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame, least_values: int = 3, least_share: float = 0.8) -> DataFrame:
    """One row per row of `docs` (doc_id, text): (doc_id, text_hash, base, spans).

    Both are arrays of (kind, start, end) in that order, with `kind` an index into
    `PATTERNS` and places in code points, the end exclusive. `base` holds all matches of
    the kinds in `KNOWN`; `spans` also the identifiers that word patterns prove, which
    never overlap those. A pattern needs `least_values` different known values, and
    `least_share` of all its values must be known; equal texts count once. A null or
    empty text has no spans. Rows with equal ids are separate. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), text.alias("text"))
    found = with_columns_once(rows, {f"of_{kind}": _mentions(kind) for kind in PATTERNS})
    rows = cut_lineage(found.select("doc_id", "text_hash", F.concat(*(f"of_{kind}" for kind in PATTERNS)).alias("mentions")))
    mentions = rows.select("text_hash", F.explode("mentions").alias("mention")).distinct()
    mentions = cut_lineage(_outside_known(mentions))
    proven = _proven(mentions, least_values, least_share)
    own = mentions.filter("not known").withColumn("value", F.col("mention.value")).join(proven, "value", "left_semi")
    more = own.groupBy("text_hash").agg(F.array_sort(F.collect_list(F.struct("mention.kind", "mention.start", "mention.end"))).cast(_SPAN).alias("more"))
    base = F.filter("mentions", lambda m: m["kind"] < len(KNOWN))
    base = F.transform(base, lambda m: F.struct(m["kind"], m["start"], m["end"])).cast(_SPAN)
    rows = rows.select("doc_id", "text_hash", base.alias("base")).join(more, "text_hash", "left")
    return rows.select("doc_id", "text_hash", "base", F.concat("base", F.coalesce("more", F.array().cast(_SPAN))).alias("spans"))
