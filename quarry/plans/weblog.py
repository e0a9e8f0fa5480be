"""Jobs over web-server access logs.

Input is a table of collected log lines (`log_id`, `server`, `received_at`,
`value`). A collector may re-send a line: the copy repeats its `log_id` and
every other column. Jobs that count *requests* parse lines, drop lines that
do not parse and count each `log_id` once; the raw-target and URL rankings
count every collected line, as a line counter over files would.

The `run_*` functions take a folder holding `access_log.parquet`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.columns import ntz_seconds_between, time_slot, with_columns_once
from quarry.functions.weblog import raw_target, request_url, url_host, url_path, with_parsed_log_line
from quarry.operators.aggregate import merge_counts
from quarry.operators.graph import pagerank
from quarry.operators.rank import top_k, top_k_per_group
from quarry.operators.sessions import session_starts, successions
from quarry.sources.readers import read_table
from quarry.workspace import cut_lineage

PARSED_COLUMNS = [
    "log_id", "server", "received_at", "client", "remote_user", "ts", "method", "target", "path",
    "query", "protocol", "status", "bytes", "referrer", "agent",
]
SESSION_GAP_SECONDS = 30 * 60
# Host whose referrers are links inside the site.
SITE_HOST = "www.shop.example"


def _logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_log")


# --- parsing and deduplication ----------------------------------------------------------


def split_access_log(logs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parsed, rejected): typed request records and the lines that do not parse.

    Every input row lands in exactly one of the two; re-sent copies are kept.
    """
    with_fields = with_parsed_log_line(logs.select("log_id", "server", "received_at", "value"))
    parsed = with_fields.filter("parsed").select(*PARSED_COLUMNS)
    rejected = with_fields.filter(~F.col("parsed")).select("log_id", "server", "received_at", "value")
    return parsed, rejected


def parse_access_log(logs: DataFrame) -> DataFrame:
    """Typed request records of the lines that parse, one per input row."""
    return split_access_log(logs)[0]


def dedupe_access_log(logs: DataFrame) -> DataFrame:
    """One row per `log_id`; copies are identical, so any one is kept.

    Unparseable lines stay; the job is idempotent.
    """
    return logs.dropDuplicates(["log_id"]).select("log_id", "server", "received_at", "value")


def distinct_requests(logs: DataFrame, *columns: str) -> DataFrame:
    """These columns of the parsed requests and their `log_id`, one row per `log_id`.

    Copies of a line are equal, so dropping equal rows is enough; it needs no sort.
    """
    return parse_access_log(logs).select("log_id", *columns).distinct()


def run_parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_access_log(_logs(spark, data_dir))


def run_dedupe_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_access_log(_logs(spark, data_dir))


# --- raw targets and URLs -------------------------------------------------------------


def request_target_counts(logs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(target, n) over the 7th space-separated field; every collected line counts.

    `by` adds grouping columns, e.g. to count each server's lines separately.
    """
    t = logs.select(*by, raw_target("value").alias("target")).filter(F.col("target").isNotNull())
    return t.groupBy(*by, "target").agg(F.count(F.lit(1)).alias("n"))


def top_request_targets(logs: DataFrame, k: int = 20) -> DataFrame:
    """The k largest rows of the target counts, ties to the smaller target."""
    return top_targets_of_counts(request_target_counts(logs), k)


def top_targets_of_counts(counts: DataFrame, k: int = 20) -> DataFrame:
    """Rank (target, n) rows, e.g. read back from an earlier counting pass."""
    return top_k(counts, [F.col("n").desc(), F.col("target").asc()], k, rank=None)


def url_counts(logs: DataFrame, keep_unmatched: bool = False) -> DataFrame:
    """(url, n): requests per URL path, query stripped; every collected line counts.

    Lines without a quoted request are dropped, or counted under the empty
    URL with `keep_unmatched`.
    """
    url = request_url("value")
    if keep_unmatched:
        url = F.coalesce(url, F.lit(""))
    u = with_columns_once(logs.select("value"), {"url": url}).filter(F.col("url").isNotNull())
    return u.groupBy("url").agg(F.count(F.lit(1)).alias("n"))


def top_urls(logs: DataFrame, k: int = 100, keep_unmatched: bool = False) -> DataFrame:
    """The k most requested URL paths, ordered by n descending, then url."""
    return top_k(url_counts(logs, keep_unmatched), [F.col("n").desc(), F.col("url").asc()], k, rank=None)


def top_urls_per_server(logs: DataFrame, k: int = 10) -> DataFrame:
    """(server, rank, url, n): the k most requested URL paths of each collecting host.

    Lines are counted as in `top_urls` (every collected line, query
    stripped), per host; ties by url. The per-host limit runs before the
    shuffle, so a busy host ships at most k rows per task.
    """
    u = with_columns_once(logs.select("server", "value"), {"url": request_url("value")}).filter(F.col("url").isNotNull())
    counts = u.groupBy("server", "url").agg(F.count(F.lit(1)).alias("n"))
    best = top_k_per_group(counts, ["server"], [F.col("n").desc(), F.col("url").asc()], k)
    return best.select("server", "rank", "url", "n")


def run_top_urls_per_server(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_urls_per_server(_logs(spark, data_dir))


def merge_count_partials(partials: DataFrame) -> DataFrame:
    """Merge (target, n) partial counts of earlier runs into one count per target."""
    return merge_counts(partials.withColumnRenamed(partials.columns[0], "target"), "target")


def run_request_target_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return request_target_counts(_logs(spark, data_dir))


def run_top_request_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_request_targets(_logs(spark, data_dir))


def run_top_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_urls(_logs(spark, data_dir))


# --- request statistics ----------------------------------------------------------------

def _error():
    return (F.col("status") >= 400).cast("int")


def status_counts_per_day(logs: DataFrame) -> DataFrame:
    """Requests per UTC day and status."""
    r = distinct_requests(logs, "ts", "status").select(F.to_date("ts").alias("day"), "status")
    return r.groupBy("day", "status").agg(F.count(F.lit(1)).alias("n"))


def requests_per_hour_of_day(logs: DataFrame) -> DataFrame:
    """Requests and errors (status >= 400) per UTC hour of day over all dates."""
    r = distinct_requests(logs, "ts", "status").select(F.hour("ts").cast("int").alias("hour"), "status")
    return r.groupBy("hour").agg(F.count(F.lit(1)).alias("n"), F.sum(_error()).cast("bigint").alias("errors"))


def bytes_per_path(logs: DataFrame) -> DataFrame:
    """Requests and bytes served per URL path; `-` bytes add nothing."""
    r = distinct_requests(logs, "path", "bytes").filter(F.col("path").isNotNull())
    return r.groupBy("path").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("total_bytes")
    )


def error_rate_by_path(logs: DataFrame) -> DataFrame:
    """Requests, failed requests (status >= 400) and their share per URL path."""
    r = distinct_requests(logs, "path", "status").filter(F.col("path").isNotNull())
    agg = r.groupBy("path").agg(F.count(F.lit(1)).alias("n"), F.sum(_error()).cast("bigint").alias("errors"))
    return agg.withColumn("error_rate", F.col("errors") / F.col("n"))


def top_clients(logs: DataFrame, k: int = 20) -> DataFrame:
    """The k clients with the most requests, with errors and distinct paths.

    Requests are first combined per (client, path), so the distinct-path count
    needs no set per client.
    """
    r = distinct_requests(logs, "client", "path", "status")
    per_path = r.groupBy("client", "path").agg(F.count(F.lit(1)).alias("n"), F.sum(_error()).alias("errors"))
    per_client = per_path.groupBy("client").agg(
        F.sum("n").cast("bigint").alias("n"),
        F.sum("errors").cast("bigint").alias("errors"),
        F.count("path").alias("paths"),
    )
    return top_k(per_client, [F.col("n").desc(), F.col("client").asc()], k)


def daily_unique_clients(logs: DataFrame) -> DataFrame:
    """Exact distinct clients and requests per UTC day."""
    r = distinct_requests(logs, "ts", "client").select(F.to_date("ts").alias("day"), "client")
    per_client = r.groupBy("day", "client").agg(F.count(F.lit(1)).alias("n"))
    return per_client.groupBy("day").agg(F.count(F.lit(1)).alias("clients"), F.sum("n").cast("bigint").alias("n"))


def client_retention(logs: DataFrame) -> DataFrame:
    """(first_day, days_later, clients, share): how many of the clients first seen on a day come back on each later day."""
    active = parse_access_log(logs).select("client", F.to_date("ts").alias("day")).distinct()
    since = active.select(F.min("day").over(Window.partitionBy("client")).alias("first_day"), "day")
    counts = since.groupBy("first_day", F.date_diff("day", "first_day").alias("days_later")).agg(F.count(F.lit(1)).alias("clients"))
    # All clients of a first day are there on that day itself.
    return counts.withColumn("share", F.col("clients") / F.max("clients").over(Window.partitionBy("first_day")))


def run_client_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return client_retention(_logs(spark, data_dir))


def approx_daily_unique_clients(logs: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct clients per UTC day from one HyperLogLog sketch per day.

    A sketch ignores repeated values, so re-sent copies need no deduplication
    and no shuffle by log_id. With 2^14 registers the relative standard error
    is under 1%.
    """
    r = parse_access_log(logs).select(F.to_date("ts").alias("day"), "client")
    return r.groupBy("day").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("client", lg_config_k)).alias("clients_estimate")
    )


def response_size_quantiles(logs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of response bytes per status.

    percentile_approx keeps a bounded summary per group (rank error about
    1/accuracy of the group size) and merges partial summaries across tasks.
    """
    r = distinct_requests(logs, "status", "bytes").filter(F.col("bytes").isNotNull())
    q = F.percentile_approx("bytes", [0.5, 0.9, 0.99], accuracy)
    agg = r.groupBy("status").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select(
        "status", "n",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def referrer_host_counts(logs: DataFrame) -> DataFrame:
    """Requests and distinct clients per referring host."""
    r = distinct_requests(logs, "referrer", "client").select(url_host("referrer").alias("host"), "client").filter(F.col("host").isNotNull())
    per_client = r.groupBy("host", "client").agg(F.count(F.lit(1)).alias("n"))
    return per_client.groupBy("host").agg(F.sum("n").cast("bigint").alias("n"), F.count(F.lit(1)).alias("clients"))




def run_status_counts_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_counts_per_day(_logs(spark, data_dir))


def run_requests_per_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests_per_hour_of_day(_logs(spark, data_dir))


def run_bytes_per_path(spark: SparkSession, data_dir: str) -> DataFrame:
    return bytes_per_path(_logs(spark, data_dir))


def run_error_rate_by_path(spark: SparkSession, data_dir: str) -> DataFrame:
    return error_rate_by_path(_logs(spark, data_dir))


def run_top_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_clients(_logs(spark, data_dir))


def run_daily_unique_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_unique_clients(_logs(spark, data_dir))


def run_approx_daily_unique_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_daily_unique_clients(_logs(spark, data_dir))


def run_response_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return response_size_quantiles(_logs(spark, data_dir))


def run_referrer_host_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return referrer_host_counts(_logs(spark, data_dir))


# --- sessions and the link graph ---------------------------------------------------------


def _sessions(requests: DataFrame, gap_seconds: int, **highest: Column) -> DataFrame:
    """One row per client session, also with the highest value of each given column.

    Requests are first combined per client, slot and path. That table is written once,
    because it is read twice: to find where sessions start, and to add them up.
    """
    slot = time_slot("ts", gap_seconds).alias("slot")
    spans = requests.groupBy("client", slot, "path").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("n"), *(F.max(c).alias(name) for name, c in highest.items())
    )
    spans = cut_lineage(spans)
    found = spans.join(session_starts(spans, "client", gap_seconds), ["client", "slot"])
    for keys in (["client", "session_start", "path"], ["client", "session_start"]):
        paths = [] if "path" in keys else [F.count("path").alias("paths")]
        found = found.groupBy(*keys).agg(F.max("last").alias("last"), F.sum("n").alias("n"), *paths, *(F.max(name).alias(name) for name in highest))
    return found.select("client", "session_start", F.col("last").alias("session_end"), F.col("n").alias("requests"), "paths", *highest)


def client_sessions(logs: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """One row per client session: start, end, requests and distinct paths.

    A session ends when a client is idle for more than `gap_seconds`.
    """
    return _sessions(distinct_requests(logs, "client", "ts", "path"), gap_seconds)


def session_length_histogram(logs: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """(client_type, measure, value, sessions): how many sessions last so many whole minutes, and have so many requests.

    A session is a robot's if any of its user agents says so, and of unknown type if
    none of its requests names an agent.
    """
    kind = F.when(F.lower("agent").rlike("bot|crawler|spider"), 2).when(F.col("agent").isNotNull(), 1).otherwise(0)
    sessions = _sessions(distinct_requests(logs, "client", "ts", "path", "agent"), gap_seconds, kind=kind)
    minutes = F.floor(ntz_seconds_between("session_start", "session_end") / 60).cast("bigint")
    measures = F.create_map(F.lit("minutes"), minutes, F.lit("requests"), F.col("requests"))
    client_type = F.get(F.array(F.lit("unknown"), F.lit("other"), F.lit("robot")), F.col("kind")).alias("client_type")
    return sessions.select(client_type, F.explode(measures).alias("measure", "value")).groupBy("client_type", "measure", "value").agg(F.count(F.lit(1)).alias("sessions"))


def path_transitions(logs: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """(from_path, to_path, n): consecutive requests of a session, in time order."""
    requests = cut_lineage(distinct_requests(logs, "client", "ts", "path").filter(F.col("path").isNotNull()))
    moves = successions(requests, "client", "ts", "log_id", "path", gap_seconds)
    return moves.groupBy(F.col("before").alias("from_path"), F.col("after").alias("to_path")).agg(F.count(F.lit(1)).alias("n"))


def broken_links(logs: DataFrame, site_host: str = SITE_HOST) -> DataFrame:
    """(from_path, to_path, hits, clients, last_seen): links between pages of the site whose target is missing.

    A hit is a request answered with 404 or 410 that a page of `site_host` referred to.
    """
    hits = distinct_requests(logs, "client", "ts", "path", "status", "referrer")
    hits = hits.filter(F.col("status").isin(404, 410) & F.col("path").isNotNull() & (url_host("referrer") == site_host))
    page = F.regexp_extract("referrer", r"://[^/?#:]*(?::[^/?#]*)?([^?#]*)", 1)
    links = hits.groupBy(F.when(page == "", "/").otherwise(page).alias("from_path"), F.col("path").alias("to_path"), "client")
    per_client = links.agg(F.count(F.lit(1)).alias("hits"), F.max("ts").alias("last_seen"))
    return per_client.groupBy("from_path", "to_path").agg(
        F.sum("hits").alias("hits"), F.count(F.lit(1)).alias("clients"), F.max("last_seen").alias("last_seen")
    )


def site_link_rank(logs: DataFrame, site_host: str = SITE_HOST, damping: float = 0.85) -> DataFrame:
    """PageRank of site paths over links implied by internal referrers.

    An edge runs from the referring page's path to the requested path when
    the referrer is on `site_host`; its weight is the number of requests.
    """
    r = distinct_requests(logs, "referrer", "path").filter(F.col("path").isNotNull())
    links = r.filter(url_host("referrer") == site_host).select(url_path("referrer").alias("src"), F.col("path").alias("dst"))
    edges = links.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))
    ranks = pagerank(edges, damping=damping)
    return ranks.select(F.col("node").alias("path"), "rank")


def run_client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return client_sessions(_logs(spark, data_dir))


def run_session_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_length_histogram(_logs(spark, data_dir))


def run_broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return broken_links(_logs(spark, data_dir))


def run_path_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return path_transitions(_logs(spark, data_dir))


def run_site_link_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return site_link_rank(_logs(spark, data_dir))


# --- SQL of the same results, for DuckDB over the same tables ------------------------------

_SQL_LOG_LINE = (
    r"(?s)^(\S+) (\S+) (\S+) \[(\d{2})/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/(\d{4}):(\d{2}):(\d{2}):(\d{2}) "
    r'([+-])(\d{2})(\d{2})\] "(.*?)" (\d{3}) (\d+|-)(?:( )"(.*?)" "(.*?)")?\s*$'
)
_SQL_GROUPS = "['client','ident','usr','dd','mon','yyyy','hh','mi','ss','sign','oh','om','request','status','bytes','combined','referrer','agent']"

PARSED_ACCESS_LOG_SQL = f"""
WITH m AS (
  SELECT log_id, server, received_at, regexp_extract(value, '{_SQL_LOG_LINE}', {_SQL_GROUPS}) AS g
  FROM access_log WHERE regexp_matches(value, '{_SQL_LOG_LINE}')),
t AS (
  SELECT *, try_strptime(g.dd || '/' || g.mon || '/' || g.yyyy || ' ' || g.hh || ':' || g.mi || ':' || g.ss,
                         '%d/%b/%Y %H:%M:%S') AS written,
         CASE WHEN regexp_matches(g.request, '^[A-Z]+ \\S+ [A-Z]+/[0-9.]+$') THEN string_split(g.request, ' ') END AS req
  FROM m)
SELECT log_id, server, received_at, g.client AS client, nullif(g.usr, '-') AS remote_user,
       written - INTERVAL 1 MINUTE * ((CASE WHEN g.sign = '-' THEN -1 ELSE 1 END) * (g.oh::INT * 60 + g.om::INT)) AS ts,
       req[1] AS method, req[2] AS target, split_part(req[2], '?', 1) AS path,
       CASE WHEN strpos(req[2], '?') > 0 THEN substr(req[2], strpos(req[2], '?') + 1) END AS query,
       req[3] AS protocol, g.status::INTEGER AS status, TRY_CAST(g.bytes AS BIGINT) AS bytes,
       CASE WHEN g.combined = ' ' THEN nullif(g.referrer, '-') END AS referrer,
       CASE WHEN g.combined = ' ' THEN nullif(g.agent, '-') END AS agent
FROM t WHERE written IS NOT NULL AND g.om::INT < 60
"""

_SQL_REQUESTS = f"(SELECT DISTINCT ON (log_id) * FROM ({PARSED_ACCESS_LOG_SQL}))"

DEDUPE_ACCESS_LOG_SQL = "SELECT DISTINCT ON (log_id) log_id, server, received_at, value FROM access_log"

REQUEST_TARGET_COUNTS_SQL = """
SELECT f[7] AS target, count(*)::BIGINT AS n
FROM (SELECT string_split(value, ' ') AS f FROM access_log) WHERE len(f) >= 7 GROUP BY 1
"""

TOP_REQUEST_TARGETS_SQL = f"SELECT * FROM ({REQUEST_TARGET_COUNTS_SQL}) ORDER BY n DESC, target LIMIT 20"

TOP_URLS_SQL = r"""
SELECT url, count(*)::BIGINT AS n FROM (
  SELECT regexp_extract(value, '"[A-Z]+ ([^?\s]*)(?:\?[^ ]*)? [A-Z]+/[0-9.]+"', 1) AS url FROM access_log
  WHERE regexp_matches(value, '"[A-Z]+ [^?\s]*(?:\?[^ ]*)? [A-Z]+/[0-9.]+"'))
GROUP BY 1 ORDER BY n DESC, url LIMIT 100
"""

STATUS_COUNTS_PER_DAY_SQL = f"""
SELECT CAST(ts AS DATE) AS day, status, count(*)::BIGINT AS n FROM {_SQL_REQUESTS} GROUP BY 1, 2
"""

REQUESTS_PER_HOUR_OF_DAY_SQL = f"""
SELECT hour(ts)::INTEGER AS hour, count(*)::BIGINT AS n, count(*) FILTER (WHERE status >= 400)::BIGINT AS errors
FROM {_SQL_REQUESTS} GROUP BY 1
"""

BYTES_PER_PATH_SQL = f"""
SELECT path, count(*)::BIGINT AS n, coalesce(sum(bytes), 0)::BIGINT AS total_bytes
FROM {_SQL_REQUESTS} WHERE path IS NOT NULL GROUP BY 1
"""

ERROR_RATE_BY_PATH_SQL = f"""
SELECT path, count(*)::BIGINT AS n, count(*) FILTER (WHERE status >= 400)::BIGINT AS errors,
       (count(*) FILTER (WHERE status >= 400))::DOUBLE / count(*) AS error_rate
FROM {_SQL_REQUESTS} WHERE path IS NOT NULL GROUP BY 1
"""

TOP_CLIENTS_SQL = f"""
SELECT row_number() OVER (ORDER BY n DESC, client)::INTEGER AS rank, * FROM (
  SELECT client, count(*)::BIGINT AS n, count(*) FILTER (WHERE status >= 400)::BIGINT AS errors,
         count(DISTINCT path)::BIGINT AS paths
  FROM {_SQL_REQUESTS} GROUP BY 1)
ORDER BY rank LIMIT 20
"""

DAILY_UNIQUE_CLIENTS_SQL = f"""
SELECT CAST(ts AS DATE) AS day, count(DISTINCT client)::BIGINT AS clients, count(*)::BIGINT AS n
FROM {_SQL_REQUESTS} GROUP BY 1
"""

CLIENT_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT client, ts::DATE AS day FROM {_SQL_REQUESTS}),
f AS (SELECT client, min(day) AS first_day FROM a GROUP BY 1),
t AS (SELECT first_day, count(*) AS n FROM f GROUP BY 1)
SELECT first_day, (day - first_day)::INTEGER AS days_later, count(*)::BIGINT AS clients, count(*) / any_value(t.n) AS share
FROM a JOIN f USING (client) JOIN t USING (first_day) GROUP BY 1, 2
"""

REFERRER_HOST_COUNTS_SQL = f"""
SELECT host, count(*)::BIGINT AS n, count(DISTINCT client)::BIGINT AS clients FROM (
  SELECT translate(regexp_extract(referrer, '://([^/?#:]*)', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                   'abcdefghijklmnopqrstuvwxyz') AS host, client
  FROM {_SQL_REQUESTS} WHERE strpos(referrer, '://') > 0)
GROUP BY 1
"""

_SQL_SESSIONS = """
  SELECT *, sum(CASE WHEN prev IS NULL OR ts > prev + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY client ORDER BY ts, log_id ROWS UNBOUNDED PRECEDING) AS sid
  FROM (SELECT *, lag(ts) OVER (PARTITION BY client ORDER BY ts, log_id) AS prev FROM {src})
"""

CLIENT_SESSIONS_SQL = f"""
SELECT client, min(ts) AS session_start, max(ts) AS session_end, count(*)::BIGINT AS requests,
       count(DISTINCT path)::BIGINT AS paths
FROM ({_SQL_SESSIONS.format(src=_SQL_REQUESTS)}) GROUP BY client, sid
"""

PATH_TRANSITIONS_SQL = f"""
SELECT from_path, path AS to_path, count(*)::BIGINT AS n FROM (
  SELECT *, lag(path) OVER (PARTITION BY client, sid ORDER BY ts, log_id) AS from_path
  FROM ({_SQL_SESSIONS.format(src=f"(SELECT * FROM {_SQL_REQUESTS} WHERE path IS NOT NULL)")}))
WHERE from_path IS NOT NULL GROUP BY 1, 2
"""

REQUESTS_PER_MINUTE_SQL = f"""
SELECT date_trunc('minute', ts) AS window_start, date_trunc('minute', ts) + INTERVAL 1 MINUTE AS window_end,
       count(*)::BIGINT AS n
FROM {_SQL_REQUESTS} GROUP BY 1, 2
"""

TOP_URLS_PER_SERVER_SQL = r"""
SELECT server, rank::INTEGER AS rank, url, n FROM (
  SELECT *, row_number() OVER (PARTITION BY server ORDER BY n DESC, url) AS rank FROM (
    SELECT server, regexp_extract(value, '"[A-Z]+ ([^?\s]*)(?:\?[^ ]*)? [A-Z]+/[0-9.]+"', 1) AS url, count(*)::BIGINT AS n
    FROM access_log WHERE regexp_matches(value, '"[A-Z]+ [^?\s]*(?:\?[^ ]*)? [A-Z]+/[0-9.]+"') GROUP BY 1, 2))
WHERE rank <= 10
"""

BROKEN_LINKS_SQL = rf"""
SELECT coalesce(nullif(regexp_extract(referrer, '://[^/?#:]*(:[^/?#]*)?([^?#]*)', 2), ''), '/') AS from_path, path AS to_path,
       count(*)::BIGINT AS hits, count(DISTINCT client)::BIGINT AS clients, max(ts) AS last_seen
FROM {_SQL_REQUESTS}
WHERE status IN (404, 410) AND path IS NOT NULL AND regexp_matches(referrer, '^[^:]*(:[^:]+)*?://(?i:www\.shop\.example)([/?#:]|$)')
GROUP BY 1, 2
"""

SESSION_LENGTH_HISTOGRAM_SQL = f"""
WITH s AS (
  SELECT CASE WHEN bool_or(coalesce(regexp_matches(agent, '(?i)bot|crawler|spider'), false)) THEN 'robot'
              WHEN count(agent) = 0 THEN 'unknown' ELSE 'other' END AS client_type,
         (epoch(max(ts) - min(ts))::BIGINT // 60)::BIGINT AS minutes, count(*)::BIGINT AS requests
  FROM ({_SQL_SESSIONS.format(src=_SQL_REQUESTS)}) GROUP BY client, sid)
SELECT client_type, 'minutes' AS measure, minutes AS value, count(*)::BIGINT AS sessions FROM s GROUP BY ALL
UNION ALL SELECT client_type, 'requests', requests, count(*)::BIGINT FROM s GROUP BY ALL
"""

DAILY_TRAFFIC_REPORT_SQL = f"""
SELECT ts::DATE AS day, server, count(*)::BIGINT AS n, count(*) FILTER (WHERE status >= 400)::BIGINT AS errors,
       count(DISTINCT client)::BIGINT AS clients, coalesce(sum(bytes), 0)::BIGINT AS total_bytes
FROM {_SQL_REQUESTS} GROUP BY GROUPING SETS ((ts::DATE, server), (ts::DATE))
"""
