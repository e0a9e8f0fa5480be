"""Results that depend on what was known at a time equal plain computations."""

import datetime as dt
from bisect import bisect_left, bisect_right
from collections import defaultdict

from pyspark.sql import functions as F

from quarry.plans import ratings, response_sizes, weblog
from quarry.sources.readers import read_table


def test_tags_meet_the_rating_of_their_time(spark):
    held = [(1, 1, 3.0, 10), (1, 1, 4.0, 10), (1, 1, 1.0, 20), (1, 1, 1.0, 20), (1, 2, 5.0, 5), (2, 1, 9.0, 1), (None, 1, 2.0, 1)]
    tags = [(1, 1, " Slow ", 10), (1, 1, "slow", 19), (1, 1, "slow", 19), (1, 1, "SLOW", 20), (1, 1, "slow", 9), (2, 1, "odd", 5), (None, 1, "odd", 5), (1, 2, "odd", None), (1, 2, " ", 9)]
    found = ratings.tag_opinions(
        spark.createDataFrame(tags, "user_id long, movie_id long, tag string, tagged_at long"),
        spark.createDataFrame(held, "user_id long, movie_id long, rating double, rated_at long"),
    )
    assert {tuple(r) for r in found.collect()} == {("slow", 5, 4, 13 / 4), ("odd", 3, 0, None)}


def test_tag_opinions_equal_a_plain_search(spark, odd):
    tags, rows = read_table(spark, odd, "movie_tags"), read_table(spark, odd, "ratings")
    held = defaultdict(list)
    for r in ratings.valid_ratings(rows).collect():
        if None not in (r.user_id, r.movie_id, r.rated_at):
            held[r.user_id, r.movie_id].append((r.rated_at, r.rating))
    want = defaultdict(list)
    for t in tags.withColumn("tag", ratings.normalise_tag()).filter("tag <> ''").collect():
        before = [h for h in held.get((t.user_id, t.movie_id), []) if t.tagged_at is not None and h[0] <= t.tagged_at]
        want[t.tag].append(max(before)[1] if before else None)
    found = {r.tag: (r.n, r.n_rated, r.mean_rating) for r in ratings.tag_opinions(tags, rows).collect()}
    assert found.keys() == want.keys()
    for tag, all_of in want.items():
        rated = [x for x in all_of if x is not None]
        assert found[tag] == (len(all_of), len(rated), sum(rated) / len(rated) if rated else None)


def test_weekly_sizes_are_near_the_exact_ranks_however_the_log_is_split(spark, sf001, tmp_dir):
    logs = read_table(spark, sf001, "access_log")
    sizes = defaultdict(list)
    for r in weblog.distinct_requests(logs, "server", "ts", "bytes").filter("bytes is not null").collect():
        sizes[r.server, r.ts.date()].append(r.bytes)
    table = response_sizes.size_table(spark, tmp_dir)
    # Copies of a line share the hour of their first arrival.
    for n in (1, 0, 1):
        table.append(str(n), response_sizes.size_summaries(logs.filter(F.pmod(F.hour("received_at"), F.lit(2)) == n)))
    found = {(r.server, r.day): r for r in response_sizes.trailing_week_sizes(table.current()).collect()}
    assert found.keys() == sizes.keys()
    for (server, day), row in found.items():
        week = sorted(b for back in range(7) for b in sizes.get((server, day - dt.timedelta(back)), []))
        assert row.n == len(week)
        for name, q in response_sizes.QUANTILES.items():
            first, last = bisect_left(week, row[name]) + 1, bisect_right(week, row[name])
            slack = max(1, 0.01 * len(week))
            assert first <= last and first <= q * len(week) + slack and last >= q * len(week) - slack
