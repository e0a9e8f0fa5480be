"""Estimates and models against exact values computed another way."""

import bisect
import collections
import csv
import io
import math
import unicodedata

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from quarry.plans import meteorites, ratings, taxi, weblog


def _rank_ok(values, q, got):
    """`got` is a member of `values` whose 1-based rank lies within q*m +- max(1, 0.01*m)."""
    v = sorted(values)
    m = len(v)
    lo, hi = bisect.bisect_left(v, got) + 1, bisect.bisect_right(v, got)
    if lo > hi:
        return False
    tol = max(1.0, 0.01 * m)
    return hi >= q * m - tol and lo <= q * m + tol


def test_approx_daily_clients_within_five_percent(spark, sf001):
    logs = spark.read.parquet(f"{sf001}/access_log.parquet")
    exact = {r.day: r.clients for r in weblog.daily_unique_clients(logs).collect()}
    est = {r.day: r.clients_estimate for r in weblog.approx_daily_unique_clients(logs).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_quantiles_have_allowed_ranks(spark, sf001):
    logs = spark.read.parquet(f"{sf001}/access_log.parquet")
    req = weblog.distinct_requests(logs, "status", "bytes").filter("bytes is not null").select("status", "bytes").collect()
    groups = collections.defaultdict(list)
    for r in req:
        groups[r.status].append(r.bytes)
    for r in weblog.response_size_quantiles(logs).collect():
        vals = groups[r.status]
        assert r.n == len(vals)
        assert all(_rank_ok(vals, q, x) for q, x in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)])
    trips = spark.read.parquet(f"{sf001}/taxi_trips.parquet")
    durations = collections.defaultdict(list)
    for r in taxi.valid_trips(trips).select("pu_location_id", taxi.trip_seconds().alias("s")).collect():
        durations[r.pu_location_id].append(r.s)
    for r in taxi.trip_duration_quantiles(trips).collect():
        assert _rank_ok(durations[r.pu_location_id], 0.5, r.p50_seconds)
        assert _rank_ok(durations[r.pu_location_id], 0.95, r.p95_seconds)


def _python_meteorites(lines):
    out = {}
    for r in lines.collect():
        v = r.value[:-1] if r.value.endswith("\r") else r.value
        if v.startswith("name;id;") or not v.strip():
            continue
        f = next(csv.reader(io.StringIO(v), delimiter=";", quotechar='"'))
        out[(r.file_name, r.line_no)] = f
    return out


@pytest.mark.parametrize("scale", ["sf001", "data_dir_sf01"])
def test_meteorite_loader_matches_csv_module(spark, request, scale):
    lines = spark.read.parquet(f"{request.getfixturevalue(scale)}/meteorite_lines.parquet")
    py = _python_meteorites(lines)
    plain = regex.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)$")
    want = {}
    for key, f in py.items():
        if len(f) != 10 or not regex.match(r"^[+-]?\d+$", f[1]):
            continue
        ok = all(not f[i].strip() or plain.match(f[i]) for i in (4, 7, 8))
        y = f[6]
        ok = ok and (not y.strip() or regex.match(r"^\d{4}$|^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} (AM|PM)$", y))
        if ok:
            want[key] = (f[0], f[3], float(f[4]) if f[4].strip() else None)
    got = {(r.file_name, r.line_no): (r.name, r.recclass, r.mass_g) for r in meteorites.load_meteorite_file(lines).collect()}
    assert got == want
    masses = collections.defaultdict(list)
    for name, cls, mass in want.values():
        if mass is not None:
            masses[cls.strip() or None].append(mass)
    for r in meteorites.class_mass_quantiles(meteorites.load_meteorite_file(lines)).collect():
        assert _rank_ok(masses[r["class"]], 0.5, r.p50) and _rank_ok(masses[r["class"]], 0.9, r.p90)
    best = {(r["class"], r.rank): r.mass_g for r in meteorites.heaviest_per_class(meteorites.load_meteorite_file(lines)).collect()}
    for cls, vals in masses.items():
        top = sorted(vals, reverse=True)[:3]
        assert [best[(cls, i + 1)] for i in range(len(top))] == top


def test_site_link_rank_is_the_fixed_point(spark, sf001):
    logs = spark.read.parquet(f"{sf001}/access_log.parquet")
    ranks = dict(weblog.site_link_rank(logs).collect())
    assert abs(sum(ranks.values()) - 1.0) < 1e-9
    edges = collections.Counter()
    for r in weblog.distinct_requests(logs, "referrer", "path").filter("path is not null").select("referrer", "path").collect():
        m = regex.match(r"^[^:]*://([^/?#:]*)([^?]*)", r.referrer or "")
        if r.referrer and "://" in r.referrer and m and m.group(1).lower() == weblog.SITE_HOST:
            edges[(m.group(2) or "/", r.path)] += 1
    nodes = sorted({a for a, _ in edges} | {b for _, b in edges})
    assert set(ranks) == set(nodes)
    out = collections.Counter()
    for (a, _), w in edges.items():
        out[a] += w
    n = len(nodes)
    x = {v: ranks[v] for v in nodes}
    nxt = {v: 0.15 / n + 0.85 * sum(x[v2] for v2 in nodes if out[v2] == 0) / n for v in nodes}
    for (a, b), w in edges.items():
        nxt[b] += 0.85 * x[a] * w / out[a]
    assert max(abs(nxt[v] - x[v]) for v in nodes) < 1e-9


def test_tag_counts_normalise(spark, sf001):
    tags = spark.read.parquet(f"{sf001}/movie_tags.parquet")
    want = collections.defaultdict(lambda: [0, set(), set()])
    ws = r"\p{White_Space}+"
    for r in tags.collect():
        t = regex.sub(ws, " ", unicodedata.normalize("NFC", r.tag).lower()).strip(" ")
        t = regex.sub("^" + ws + "|" + ws + "$", "", t)
        if t:
            want[t][0] += 1
            want[t][1].add(r.user_id)
            want[t][2].add(r.movie_id)
    got = {r.tag: (r.n, r.users, r.movies) for r in ratings.tag_counts(tags).collect()}
    assert got == {t: (a, len(b), len(c)) for t, (a, b, c) in want.items()}


def test_taxi_fare_model_halves_the_error(spark, sf001):
    trips = spark.read.parquet(f"{sf001}/taxi_trips.parquet")
    r = taxi.taxi_fare_model(trips).first()
    usable = taxi.usable_for_fares(trips)
    assert r.n_train == usable.filter(F.dayofmonth("tpep_pickup_datetime") <= 21).count()
    assert r.n_test == usable.count() - r.n_train
    assert r.rmse_model <= 0.5 * r.rmse_baseline


def test_location_clusters_cover_located_rows(spark, sf001):
    rows = meteorites.load_meteorite_file(spark.read.parquet(f"{sf001}/meteorite_lines.parquet"))
    clusters = meteorites.meteorite_location_clusters(rows).collect()
    assert len(clusters) == 8
    located = meteorites._located(rows).count()
    assert sum(c.n for c in clusters) == located
    assert all(-90 <= c.center_lat <= 90 and -180 <= c.center_lon <= 180 for c in clusters)


def test_grid_cells_hold_the_count_and_mass_of_their_specimens(spark, sf001):
    rows = meteorites.split_meteorite_lines(spark.read.parquet(f"{sf001}/meteorite_lines.parquet"))[0]
    cells = collections.defaultdict(list)
    for r in rows.select("reclat", "reclong", "mass_g").collect():
        if None not in (r.reclat, r.reclong) and (r.reclat, r.reclong) != (0, 0) and abs(r.reclat) <= 90 and abs(r.reclong) <= 180:
            cells[r.reclat // 10 * 10, r.reclong // 10 * 10].append(r.mass_g or 0.0)
    found = {(r.lat_cell, r.lon_cell): r for r in meteorites.meteorite_grid_counts(rows).collect()}
    assert found.keys() == cells.keys()
    assert all(found[k].n == len(v) and math.isclose(found[k].total_mass, math.fsum(v), rel_tol=1e-9) for k, v in cells.items())
