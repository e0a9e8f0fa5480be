"""Jobs on small hand-made inputs with odd rows; expected values worked out by hand.

All rows below are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

from quarry.plans import meteorites, ratings, taxi, weblog

TEXT = [
    "Waiting for the tide",
    "FOR sale: one boat",
    "before the fortune",
    "wait--for what, for whom?",
    "snake_for_case for2",
    "",
    "Été le matin",
    "idéle ÉTÉ",
    "a.b",
    "axb",
    "(for) for-each c++ \r",
    "e\u0301te\u0301 decomposed",
]


@pytest.fixture()
def lines(spark):
    rows = [(i + 1, "f.txt", i + 1, v) for i, v in enumerate(TEXT)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, value string")


def ids(df):
    return sorted(r.line_id for r in df.collect())


def _py_tokens():
    import regex

    return [[m.lower() for m in regex.findall(r"[\p{L}\p{N}_]+", v)] for v in TEXT]


LOG = [
    '10.0.0.1 - - [01/Mar/2024:10:00:00 +0000] "GET /a HTTP/1.1" 200 10',
    '10.0.0.2 - - [01/Mar/2024:10:00:01 +0000] "GET /a?x=1 HTTP/1.1" 200 10',
    '10.0.0.2 - - [01/Mar/2024:10:00:02 +0000] "POST /a?x=2 HTTP/1.0" 500 10',
    '10.0.0.3 - - [01/Mar/2024:10:00:03 +0000] "GET /a/ HTTP/1.1" 404 0',
    '10.0.0.3 - - [01/Mar/2024:10:00:04 +0000] "GET /b HTTP/1.1" 200 10',
    '10.0.0.4 - - [01/Mar/2024:10:00:05 +0000] "get /b HTTP/1.1" 400 0',
    '10.0.0.5 - - [01/Mar/2024:10:00:06 +0000] "-" 408 -',
    "truncated",
    '10.0.0.6 - bob [01/Mar/2024:00:30:00 +0100] "GET /c?q HTTP/2.0" 301 - "https://Www.Shop.Example:8080/x?y" "UA 1" \t',
    '10.0.0.7 - - [31/Feb/2024:10:00:00 +0000] "GET /d HTTP/1.1" 200 5',
]


@pytest.fixture()
def logs(spark):
    rows = [(i + 1, "h", None, v) for i, v in enumerate(LOG)]
    return spark.createDataFrame(rows, "log_id bigint, server string, received_at timestamp_ntz, value string")


def test_top_urls(logs):
    assert [tuple(r) for r in weblog.top_urls(logs).collect()] == [("/a", 3), ("/a/", 1), ("/b", 1), ("/c", 1), ("/d", 1)]
    assert [tuple(r) for r in weblog.top_urls(logs, k=2).collect()] == [("/a", 3), ("/a/", 1)]
    kept = [tuple(r) for r in weblog.top_urls(logs, keep_unmatched=True).collect()]
    assert kept[:2] == [("", 3), ("/a", 3)]


def test_request_targets(logs):
    counts = dict(weblog.request_target_counts(logs).collect())
    assert counts["/b"] == 2 and counts["408"] == 1 and counts["/a?x=1"] == 1
    assert "truncated" not in counts
    top = [tuple(r) for r in weblog.top_request_targets(logs, k=2).collect()]
    assert top == [("/b", 2), ("/a", 1)]


def test_parse_access_log(logs):
    parsed, rejected = weblog.split_access_log(logs)
    by_id = {r.log_id: r for r in parsed.collect()}
    assert sorted(r.log_id for r in rejected.collect()) == [8, 10]
    assert by_id[7].method is None and by_id[7].status == 408 and by_id[7].bytes is None
    assert by_id[6].method is None
    r = by_id[9]
    assert (r.remote_user, r.path, r.query, r.protocol, r.bytes) == ("bob", "/c", "q", "HTTP/2.0", None)
    assert r.ts.isoformat() == "2024-02-29T23:30:00"
    assert (r.referrer, r.agent) == ("https://Www.Shop.Example:8080/x?y", "UA 1")
    assert by_id[3].query == "x=2" and by_id[1].query is None


def test_referrer_host_and_day_shift(logs):
    hosts = {r.host: r.n for r in weblog.referrer_host_counts(logs).collect()}
    assert hosts == {"www.shop.example": 1}
    days = {(str(r.day), r.status): r.n for r in weblog.status_counts_per_day(logs).collect()}
    assert days[("2024-02-29", 301)] == 1


PRICES = [
    "Date,Open,High,Low,Close,Adj Close,Volume",
    "2021-12-30,1,1,1,10.0,9.0,100",
    "2021-12-31,1,1,1,20.0,19.0,100\r",
    "2022-01-03,,,,,,",
    "Date,Open,High,Low,Close,Adj Close,Volume",
    "2022-01-04,1,1,1,40.0,39.0,3000000000",
    "2022-01-05,1,1,1,n/a,0,100",
    "2022-01-06,1",
    "2021-06-01,1,1,1,60.0,59.0,100",
    "2019-02-30,1,1,1,5.0,5.0,1",
    "2021-12-30,1,1,1,11.0,9.0,100",
]


@pytest.fixture()
def price_lines(spark):
    rows = [(i + 1, "prices/ABC.csv", i + 1, v) for i, v in enumerate(PRICES)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, value string")


def test_rating_jobs(spark):
    rows = [(1, 1, 0.5), (2, 1, 1.5), (1, 2, 1.0), (2, 2, 1.5), (1, 3, 3.0), (1, 4, 4.0), (1, 5, 5.0),
            (1, 6, 0.0), (1, 7, 5.5), (1, 8, -1.0), (1, 9, None), (1, 10, float("nan"))]
    r = spark.createDataFrame([(u, m, x, 0) for u, m, x in rows], "user_id bigint, movie_id bigint, rating double, rated_at bigint")
    means = {row.movie_id: (row.mean, row.n) for row in ratings.movie_mean_ratings(r).collect()}
    assert means[1] == (1.0, 2) and means[2] == (1.25, 2) and 9 not in means and 10 not in means
    bands = dict(ratings.movie_rating_bands(r).collect())
    assert bands == {1: "Range 1", 2: "Range 2", 3: "Range 3", 4: "Range 4", 5: "Range 5", 6: "Range 1", 7: None, 8: None}
    reasons = {row.movie_id: row.reason for row in ratings.split_ratings(r)[1].collect()}
    assert reasons == {6: "out_of_range", 7: "out_of_range", 8: "out_of_range", 9: "null", 10: "not_finite"}


def test_latest_ratings_merge_in_any_order(spark, tmp_dir):
    schema = "user_id bigint, movie_id bigint, rating double, rated_at bigint"
    a = spark.createDataFrame([(1, 1, 3.0, 10), (1, 2, 4.0, 10)], schema)
    b = spark.createDataFrame([(1, 1, 2.0, 20), (1, 2, 5.0, 5), (1, 1, 3.25, 30)], schema)
    for order in ("ab", "ba", "abab"):
        table = ratings.current_ratings_table(spark, f"{tmp_dir}/{order}")
        for n, name in enumerate(order):
            table.append(str(n), {"a": a, "b": b}[name])
        assert {tuple(x) for x in table.current().collect()} == {(1, 1, 2.0, 20), (1, 2, 4.0, 10)}


METEORITES = [
    "name;id;nametype;recclass;mass (g);fall;year;reclat;reclong;GeoLocation",
    "m1;1;Valid;L6;10;Fell;1889;10.0;20.0;(10.0, 20.0)",
    "m2;2;Valid;L6 ;30;Found;01/01/1901 12:00:00 AM;-5.0;-5.0;(-5.0, -5.0)",
    "m3;3;Valid;L6;;Found;;;;",
    '"m;4";4;Valid;Iron, X;100.5;Found;2030;0.0;0.0;(0.0, 0.0)',
    "m5;5;Relict;Relict y;0;Found;1950;95.0;10.0;(95.0, 10.0)",
    "m7;7;Valid;l6;7;Found;1950;1.0;2.0;(1.0, 2.0)",
    "m8;8;Valid;L6;1,5;Found;1950;1.0;2.0;(1.0, 2.0)",
    "m9;x;Valid;L6;3;Found;1950;1.0;2.0;(1.0, 2.0)",
    "short;10;Valid",
    "",
]


@pytest.fixture()
def meteorite_lines(spark):
    rows = [(i + 1, "landings/a.csv", i + 1, v) for i, v in enumerate(METEORITES)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, value string")


def test_meteorite_jobs(meteorite_lines):
    rows, rejected = meteorites.split_meteorite_lines(meteorite_lines)
    assert {r.line_no: r.reason for r in rejected.collect()} == {8: "bad_mass", 9: "bad_id", 10: "field_count"}
    by_id = {r.id: r for r in rows.collect()}
    assert by_id[4].name == "m;4" and by_id[2].year == 1901 and by_id[2].recclass == "L6 "
    assert by_id[3].mass_g is None and by_id[3].reclat is None
    grid = {(r.lat_cell, r.lon_cell): r for r in meteorites.meteorite_grid_counts(rows).collect()}
    assert set(grid) == {(10, 20), (-10, -10), (0, 0)}
    assert grid[(10, 20)].fell == 1
    decades = {(r.decade, r.fall): r.n for r in meteorites.meteorite_counts_by_decade(rows).collect()}
    assert decades[(1880, "Fell")] == 1 and (2030, "Found") not in decades


def test_class_mean_mass_values(meteorite_lines):
    means = {r["class"]: (r.mean, r.n) for r in meteorites.class_mean_mass(meteorite_lines).collect()}
    assert means["L6"] == (43 / 3, 3)
    assert means["Iron, X"] == (100.5, 1) and means["Relict y"] == (0.0, 1) and means["l6"] == (7.0, 1)
    assert list(means) == ["Iron, X", "L6", "Relict y", "l6"]


TRIPS = [
    (1, "2024-03-09 00:00:00", 0.10), (1, "2024-03-10 00:59:59", 0.20), (2, "2024-03-10 02:30:00", 50.00),
    (2, "2024-03-10 23:59:59", 12.00), (2, "2024-03-11 23:00:00", -2.00), (1, "2024-03-11 07:15:00", 10.00),
    (1, None, 5.00),
]


def test_hourly_totals_any_session_zone(spark):
    df = spark.createDataFrame(TRIPS, "vendor_id int, p string, total_amount double").select(
        "vendor_id", F.col("p").cast("timestamp_ntz").alias("tpep_pickup_datetime"), "total_amount"
    )
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = [(r.hour, round(r.total, 9)) for r in taxi.hourly_taxi_totals(df).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [(0, 0.3), (7, 10.0), (23, 10.0), (2, 50.0)]
