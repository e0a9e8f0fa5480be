"""Laws the jobs must obey on the odd-rows tables (nulls, repeats, repeated keys)."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.plans import ratings, taxi, weblog


@pytest.fixture(scope="module")
def t(spark, odd):
    return {
        name: spark.read.parquet(f"{odd}/{name}.parquet")
        for name in ["access_log", "text_lines", "price_lines", "ratings", "taxi_trips", "meteorite_lines"]
    }


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_dedupe_is_idempotent_and_a_subset(t):
    logs = t["access_log"]
    once = weblog.dedupe_access_log(logs)
    assert once.count() == logs.select("log_id").distinct().count()
    assert rows(weblog.dedupe_access_log(once)) == rows(once)
    assert once.join(logs, list(once.columns), "left_anti").count() == 0


def test_request_counts_conserve_rows(t):
    logs = t["access_log"]
    parsed_ids = weblog.parse_access_log(logs).select("log_id").distinct().count()
    assert weblog.status_counts_per_day(logs).agg(F.sum("n")).first()[0] == parsed_ids
    hours = weblog.requests_per_hour_of_day(logs)
    assert hours.count() <= 24 and hours.agg(F.sum("n")).first()[0] == parsed_ids
    sessions = weblog.client_sessions(logs)
    assert sessions.agg(F.sum("requests")).first()[0] == parsed_ids
    with_path = weblog.distinct_requests(logs, "client", "ts", "path").filter("path is not null")
    assert weblog.bytes_per_path(logs).agg(F.sum("n")).first()[0] == with_path.count()
    assert weblog.error_rate_by_path(logs).filter("error_rate < 0 or error_rate > 1").count() == 0
    trans = weblog.path_transitions(logs).agg(F.sum("n")).first()[0]
    before = F.lag("ts").over(Window.partitionBy("client").orderBy("ts"))
    assert trans == with_path.withColumn("idle", F.col("ts") - before).filter("idle <= interval 30 minutes").count()
    histogram = {r.measure: r.n for r in weblog.session_length_histogram(logs).groupBy("measure").agg(F.sum("sessions").alias("n")).collect()}
    assert histogram == dict.fromkeys(["minutes", "requests"], sessions.count())
    clients = weblog.daily_unique_clients(logs)
    assert clients.filter("clients > n").count() == 0
    targets = weblog.request_target_counts(logs).agg(F.sum("n")).first()[0]
    assert targets == logs.filter(F.size(F.split("value", " ", -1)) >= 7).count()


def test_sessions_do_not_overlap(t):
    s = weblog.client_sessions(t["access_log"]).orderBy("client", "session_start").collect()
    for a, b in zip(s, s[1:]):
        if a.client == b.client:
            assert (b.session_start - a.session_end).total_seconds() > 1800


def test_taxi_laws(t):
    trips = t["taxi_trips"]
    valid, rejected = taxi.split_trips(trips)
    assert valid.count() + rejected.count() == trips.count()
    refunds = taxi.taxi_refund_pairs(trips)
    assert refunds.count() == trips.filter("total_amount < 0").count()
    old = trips.sparkSession.conf.get("spark.sql.session.timeZone")
    try:
        trips.sparkSession.conf.set("spark.sql.session.timeZone", "America/New_York")
        ny = rows(taxi.hourly_taxi_totals(trips))
        ny_q = rows(taxi.trip_duration_quantiles(trips))
    finally:
        trips.sparkSession.conf.set("spark.sql.session.timeZone", old)
    assert [(h, round(v, 6)) for h, v in ny] == [(h, round(v, 6)) for h, v in rows(taxi.hourly_taxi_totals(trips))]
    assert ny_q == rows(taxi.trip_duration_quantiles(trips))
