"""Column functions for web-server access-log lines.

A log line is Common Log Format

    client ident user [dd/Mon/yyyy:HH:mm:ss +hhmm] "request" status bytes

optionally followed by ` "referrer" "agent"` (combined format) and trailing
white space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.columns import ColumnOrName, to_col

# English month abbreviations, in calendar order.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# (?s): a quoted request, referrer or agent may hold any character, line
# terminators such as CR or U+0085 included.
LOG_LINE = (
    r"(?s)^(\S+) (\S+) (\S+) "
    r"\[(\d{2})/(" + "|".join(MONTHS) + r")/(\d{4}):(\d{2}):(\d{2}):(\d{2}) ([+-])(\d{2})(\d{2})\] "
    r'"(.*?)" (\d{3}) (\d+|-)'
    r'(?:( )"(.*?)" "(.*?)")?'
    r"\s*$"
)
LOG_FIELDS = [
    "client", "ident", "user", "day", "mon", "year", "hh", "mi", "ss",
    "sign", "off_h", "off_m", "request", "status", "bytes", "combined", "referrer", "agent",
]
# A request made of METHOD, target and PROTOCOL.
REQUEST = r"^[A-Z]+ \S+ [A-Z]+/[0-9.]+$"
# First quoted request anywhere in a line: METHOD path[?query] PROTOCOL.
QUOTED_REQUEST = r'"[A-Z]+ [^?\s]*(?:\?[^ ]*)? [A-Z]+/[0-9.]+"'

# Marker and separator used to lay the captured fields of a line out in one
# regex replacement; a line that does not match stays unchanged and lacks the marker.
_MARK = "\u0002log\u0002"
_SEP = "\u0001"


def _dash_to_null(c: Column) -> Column:
    return F.when(c != "-", c)


def with_parsed_log_line(df: DataFrame, col: str = "value", flag: str = "parsed") -> DataFrame:
    """Add the typed fields of a log line, and `flag` telling whether it parses.

    ts is the written time minus its offset (UTC). method, target and protocol
    are NULL unless the request is `METHOD target PROTOCOL`. path is the target
    before the first `?`, query the text after it. `-` and absent fields are
    NULL. Fields are NULL where the line does not parse.

    One regex replacement per line lays all captured fields out behind a
    separator and the fields are read from its result; a line whose captured
    text holds the separator falls back to one regex per field.
    """
    line = F.col(col)
    layout = _MARK + _SEP + _SEP.join(f"${i}" for i in range(1, len(LOG_FIELDS) + 1))
    parts = F.split(F.regexp_replace(line, LOG_LINE, layout), _SEP, -1)
    # A generator's output is a column of its own: later filters stay above
    # it instead of being inlined into the scan with the regex repeated.
    staged = df.select("*", F.explode(F.array(parts)).alias("_parts"))
    fast = (F.size("_parts") == len(LOG_FIELDS) + 1) & (F.get(F.col("_parts"), 0) == _MARK)
    staged = staged.withColumn("_fast", fast).withColumn(
        "_match", F.col("_fast") | line.rlike(LOG_LINE)
    )
    staged = staged.select(
        "*",
        *[
            F.when(F.col("_fast"), F.get(F.col("_parts"), i + 1))
            .when(F.col("_match"), F.regexp_extract(line, LOG_LINE, i + 1))
            .alias(f"_g_{name}")
            for i, name in enumerate(LOG_FIELDS)
        ],
    ).drop("_parts", "_fast")
    g = {name: F.col(f"_g_{name}") for name in LOG_FIELDS}

    # Numeric fields are digits by the pattern where present and NULL elsewhere,
    # so plain casts cannot fail.
    num = {k: g[k].cast("int") for k in ["day", "year", "hh", "mi", "ss", "off_h", "off_m", "status"]}
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), g["mon"]).cast("int")
    written = F.try_make_timestamp_ntz(num["year"], month, num["day"], num["hh"], num["mi"], num["ss"])
    offset_min = num["off_h"] * 60 + num["off_m"]
    signed = F.when(g["sign"] == "-", -offset_min).otherwise(offset_min)
    ok = F.col("_match") & written.isNotNull() & (num["ss"] < 60) & (num["off_m"] < 60)
    checked = F.struct(
        F.coalesce(ok, F.lit(False)).alias("ok"),
        F.timestamp_add("MINUTE", -signed, written).alias("ts"),
        F.when(g["request"].rlike(REQUEST), F.split(g["request"], " ", -1)).alias("req"),
        num["status"].alias("status"),
    )
    # A second generator keeps the validity test, computed once, from being
    # pushed into the scan by a later filter on the flag.
    staged = staged.select("*", F.inline(F.array(checked))).withColumnRenamed("ok", flag)
    staged = staged.withColumnRenamed("ts", "_ts").withColumnRenamed("req", "_req").withColumnRenamed("status", "_status")

    def keep(c: Column) -> Column:
        return F.when(F.col(flag), c)

    target = F.get(F.col("_req"), 1)
    combined = g["combined"] == " "
    fields = {
        "client": g["client"],
        "remote_user": _dash_to_null(g["user"]),
        "ts": F.col("_ts"),
        "method": F.get(F.col("_req"), 0),
        "target": target,
        "path": F.substring_index(target, "?", 1),
        "query": F.when(F.instr(target, "?") > 0, F.substr(target, F.instr(target, "?") + 1)),
        "protocol": F.get(F.col("_req"), 2),
        "status": F.col("_status"),
        "bytes": g["bytes"].try_cast("bigint"),
        "referrer": F.when(combined, _dash_to_null(g["referrer"])),
        "agent": F.when(combined, _dash_to_null(g["agent"])),
    }
    out = staged.select(*df.columns, flag, *[keep(c).alias(n) for n, c in fields.items()])
    return out


def request_url(col: ColumnOrName) -> Column:
    """Path of the first quoted `METHOD path[?query] PROTOCOL`, query cut off.

    NULL for a line without such a request. No decoding or normalisation.
    """
    found = F.regexp_substr(to_col(col), F.lit(QUOTED_REQUEST))
    target = F.substring_index(F.substring_index(found, " ", 2), " ", -1)
    return F.substring_index(target, "?", 1)


def raw_target(col: ColumnOrName) -> Column:
    """The 7th single-space-separated field (index 6) as it stands; NULL if fewer."""
    c = to_col(col)
    spaces = F.length(c) - F.length(F.replace(c, F.lit(" "), F.lit("")))
    return F.when(spaces >= 6, F.substring_index(F.substring_index(c, " ", 7), " ", -1))


def url_host(col: ColumnOrName) -> Column:
    """Host of a URL: after the first `://`, up to `/`, `?`, `#`, `:` or the end.

    Lowercased in ASCII only. NULL when the text has no `://`.
    """
    c = to_col(col)
    host = F.regexp_extract(c, r"://([^/?#:]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.when(F.instr(c, "://") > 0, lower)


def url_path(col: ColumnOrName) -> Column:
    """Text after the host of a URL up to `?` or the end; `/` when empty."""
    c = to_col(col)
    after = F.regexp_extract(c, r"://[^/?#:]*([^?]*)", 1)
    return F.when(F.instr(c, "://") > 0, F.when(after == "", F.lit("/")).otherwise(after))
