"""Nearest specimens of a class against all pairs; some places are made up for the tests."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quarry.plans import meteorites


def distance(a, b) -> float:
    (p, q), (r, s) = (tuple(map(math.radians, x)) for x in (a, b))
    half = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(half)))


def check(rows) -> int:
    groups = defaultdict(dict)
    for r in rows.collect():
        usable = None not in (r.reclat, r.reclong) and (r.reclat, r.reclong) != (0, 0) and abs(r.reclat) <= 90 and abs(r.reclong) <= 180
        if usable and (r.recclass or "").strip():
            groups[r.recclass.strip()][r.file_name, r.line_no] = (r.reclat, r.reclong)
    found = {(r.file_name, r.line_no): r for r in meteorites.nearest_same_class(rows).collect()}
    assert set(found) == {key for own in groups.values() if len(own) > 1 for key in own}
    for own in groups.values():
        for key, place in own.items() if len(own) > 1 else ():
            r = found[key]
            least = min(distance(place, other) for k, other in own.items() if k != key)
            assert (r.near_file, r.near_line) != key and abs(distance(place, own[r.near_file, r.near_line]) - r.distance_km) < 1e-5
            assert abs(r.distance_km - least) < 1e-5
    return len(found)


def test_across_date_line_and_poles(spark):
    places = [("A", 10.0, 179.99), ("A", 10.0, -179.99), ("A", 10.0, 150.0), ("B", 89.9, 0.0), ("B", 89.9, 180.0), ("B", 60.0, 1.0), ("C", -40.0, 10.0), ("C", 40.0, -170.0)]
    places += [("D", 1.0, 1.0)] * 3 + [("D", 1.0, 1.00001), ("E", 5.0, 5.0), ("F", None, 5.0), (" ", 5.0, 5.0), ("G", 0.0, 5.0), ("G", -0.0, 5.0), (" A ", 10.0, 149.0)]
    rows = spark.createDataFrame([("f", i, *p) for i, p in enumerate(places)], "file_name string, line_no int, recclass string, reclat double, reclong double")
    assert check(rows) == 15


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_tables(spark, request, folder):
    lines = spark.read.parquet(f"{request.getfixturevalue(folder)}/meteorite_lines.parquet")
    assert check(meteorites.load_meteorite_file(lines).dropDuplicates(["file_name", "line_no"])) >= 0
    assert meteorites.nearest_same_class(meteorites.load_meteorite_file(lines).filter(F.lit(False))).count() == 0
