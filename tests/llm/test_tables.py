"""Sharding, nearest vectors and dated block lists on small tables."""

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pytest

from quarry.llm.nearest import quantized, top_inner_products
from quarry.llm.sharding import assign_shards
from quarry.llm.url_filters import active_intervals, blocked_captures


@pytest.mark.parametrize("n", [0, 1, 2, 7, 100, 1013])
def test_shards_are_even_and_gapless(spark, n):
    rows = spark.createDataFrame([(i // 3, None if i % 5 else "x", i) for i in range(n)] + [(1, "same", 1)] * 30, "doc_id long, text string, slot int")
    placed = assign_shards(rows, 8, seed=3)
    found = placed.collect()
    assert Counter((r.doc_id, r.text) for r in found) == Counter((r.doc_id, r.text) for r in rows.collect())
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    again = assign_shards(rows.repartition(5), 8, seed=3).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, found))


def test_top_inner_products_match_brute_force(spark):
    pick = np.random.default_rng(5)
    vectors = pick.normal(size=(700, 12)) * pick.choice([0.1, 1, 3], size=(700, 1))
    vectors[300:400] = vectors[300]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [float("nan")] * 12), (902, [None] * 12)]
    table = quantized(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert table.count() == 700
    whole = np.floor(1024 * vectors.astype(np.float32).astype(float)).astype(int)
    want = []
    for q in range(0, 700, 50):
        scores = sorted((-int(s), i) for i, s in enumerate(whole @ whole[q]) if i != q)
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(scores[:10])]
    assert sorted(map(tuple, top_inner_products(table, table.filter("vec_id % 50 = 0")).collect())) == want


def test_few_or_no_candidates(spark):
    table = spark.createDataFrame([(1, [1, 2]), (2, [3, 4])], "vec_id long, v array<long>")
    assert sorted(map(tuple, top_inner_products(table, table).collect())) == [(1, 1, 2, 11), (2, 1, 1, 11)]
    assert top_inner_products(table.limit(0), table).count() == 0


def day(n: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def test_captures_follow_the_list_of_their_time(spark):
    updates = [("bad.example", True, day(10)), ("bad.example", True, day(12)), ("bad.example", False, day(70)), ("bad.example", True, day(200)), ("shop.example/ads", True, day(0)), (None, True, day(0)), ("x.example", False, day(5))]
    updates = spark.createDataFrame(updates, "entry string, blocked boolean, at timestamp")
    assert sorted((r.entry, r.since, r.until) for r in active_intervals(updates).collect() if r.until) == [("bad.example", day(10), day(70))]
    captures = [(n, "https://User@www.a.BAD.example:8080/x?q=1", day(n)) for n in (9, 10, 69, 70, 199, 400)]
    captures += [(1000, "http://shop.example/ads/1?x", day(3)), (1001, "http://shop.example/adsense", day(3)), (1002, None, day(3)), (1003, "", day(3)), (1004, "http://bad.example", None), (1000, "http://shop.example/ads/1?x", day(3))]
    found = blocked_captures(spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"), updates).collect()
    assert sorted(r.page_id for r in found if r.blocked) == [10, 69, 400, 1000, 1000]
    assert len(found) == len(captures)
    assert blocked_captures(spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"), updates.limit(0)).filter("blocked").count() == 0
