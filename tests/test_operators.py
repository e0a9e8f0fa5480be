"""Operators against brute-force Python versions on generated rows (made up for the tests)."""

import datetime as dt
import random

from pyspark.sql import functions as F

from quarry.functions.columns import time_slot
from quarry.operators.graph import pagerank
from quarry.operators.sessions import session_starts, successions


def _brute_sessions(rows, gap):
    """For each row id: the start of its session and the row before it there."""
    out = {}
    by_key = {}
    for k, ts, i in rows:
        by_key.setdefault(k, []).append((ts, i))
    for items in by_key.values():
        start, prev = None, None
        for ts, i in sorted(items):
            new = prev is None or (ts - prev[0]).total_seconds() > gap
            start = ts if new else start
            out[i] = (start, None if new else prev[1])
            prev = (ts, i)
    return out


def _check_sessions(spark, rows, gap):
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, i bigint").repartition(5)
    want = _brute_sessions(rows, gap)
    slotted = df.withColumn("slot", time_slot("ts", gap))
    starts = session_starts(slotted.select("k", "slot", F.col("ts").alias("first"), F.col("ts").alias("last")), "k", gap)
    got = slotted.join(starts, ["k", "slot"]).collect()
    assert {r.i: r.session_start for r in got} == {i: start for i, (start, _) in want.items()} and len(got) == len(rows)
    moves = successions(df, "k", "ts", "i", "i", gap).collect()
    assert sorted((r.after, r.before) for r in moves) == sorted((i, before) for i, (_, before) in want.items() if before is not None)


def test_sessions_match_brute_force(spark):
    rnd = random.Random(5)
    base = dt.datetime(1969, 12, 31, 22)
    rows = []
    for i in range(1500):
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randrange(30)}"
        step = rnd.choice([0, 30, 60, 299, 300, 301, 900, 3600])
        rows.append((key, base + dt.timedelta(seconds=rnd.randrange(0, 6 * 3600) + step), i))
    _check_sessions(spark, rows, 300)


def test_sessions_of_a_key_that_crowds_one_minute(spark):
    rnd = random.Random(13)
    base = dt.datetime(2026, 3, 1)
    rows = [("hot", base + dt.timedelta(seconds=rnd.randrange(0, 60), microseconds=rnd.choice([0, 1])), i) for i in range(1500)]
    rows += [(f"k{rnd.randrange(10)}", base + dt.timedelta(seconds=rnd.randrange(0, 7200)), 1500 + i) for i in range(400)]
    _check_sessions(spark, rows, 20)


def test_exact_gap_continues_session(spark):
    t0 = dt.datetime(2026, 3, 1, 10, 0)
    _check_sessions(spark, [("a", t0, 1), ("a", t0 + dt.timedelta(minutes=30), 2), ("a", t0 + dt.timedelta(minutes=60, seconds=1), 3)], 1800)


def test_pagerank_matches_power_iteration(spark):
    edges = [("a", "b", 1.0), ("b", "c", 2.0), ("b", "a", 1.0), ("c", "a", 1.0), ("c", "d", 1.0), ("e", "a", 3.0)]
    ranks = dict(pagerank(spark.createDataFrame(edges, "src string, dst string, weight double")).collect())
    nodes = sorted({s for s, _, _ in edges} | {d for _, d, _ in edges})
    out = {n: sum(w for s, _, w in edges if s == n) for n in nodes}
    r = {n: 1 / len(nodes) for n in nodes}
    for _ in range(500):
        dangling = sum(r[n] for n in nodes if out[n] == 0)
        new = {n: 0.15 / len(nodes) + 0.85 * dangling / len(nodes) for n in nodes}
        for s, d, w in edges:
            new[d] += 0.85 * r[s] * w / out[s]
        r = new
    assert abs(sum(ranks.values()) - 1) < 1e-9
    for n in nodes:
        assert abs(ranks[n] - r[n]) < 1e-9


def test_pagerank_derives_its_edges_once(spark):
    derived = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            derived.add(batch.num_rows)
            yield batch

    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "c", 1.0), ("c", "a", 1.0), ("c", "d", 1.0)], "src string, dst string, weight double")
    pagerank(edges.mapInArrow(counted, edges.schema), tol=1e-3).collect()
    assert derived.value == 4


def test_row_operators(spark):
    from quarry.operators.rows import drop_header_lines, drop_missing, explode_tokens, extract_matches, validate_rows

    # made-up delimited rows with a header, blanks and junk
    df = spark.createDataFrame(
        [("h,x", None, "1"), ("a", " ", "2"), ("b", "x", "n/a"), ("c", "y", ""), ("h,y", "z", "3")],
        "line string, s string, v string",
    )
    assert [r.line for r in drop_header_lines(df, "line", "h,").collect()] == ["a", "b", "c"]
    assert [r.line for r in drop_missing(df, ["s"]).collect()] == ["b", "c", "h,y"]
    kept = validate_rows(df, {"v": "bigint"}).collect()
    assert [(r.line, r.v) for r in kept] == [("h,x", 1), ("a", 2), ("c", None), ("h,y", 3)]
    try:
        validate_rows(df, {"v": "bigint"}, on_error="fail").collect()
        raise AssertionError("expected a failure")
    except Exception as err:
        assert "malformed" in str(err)
    assert [r.match for r in extract_matches(df, "line", r"^h,(\w)").collect()] == ["x", "y"]
    assert explode_tokens(df.select("line"), "line").count() == 7
