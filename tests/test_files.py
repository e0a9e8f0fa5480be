"""Jobs that read folders of files: any order of columns, exact file names, deliveries in any order."""

import datetime as dt
import random
from pathlib import Path

import pytest
from quarry.plans import ratings, traffic, weblog
from tests.compare import assert_same_rows, duck, rows_of_spark, rows_of_sql


def write(folder: str, files: dict[str, str]) -> str:
    for name, content in files.items():
        path = Path(folder) / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode())
    return folder


def test_rating_files_with_columns_in_any_order(spark, tmp_dir):
    # Ratings made up for the test; some lines are broken on purpose.
    write(tmp_dir, {
        "a.csv": "userId,movieId,rating,timestamp\n1,10,4.5,100\n1,10,4.5,100\n2,11,,101\nx,11,3,102\n3,,3,103\n",
        "b.csv": 'note,timestamp,rating,"movieId",userId\r\n"a, b",200,1e1,20,5\r\n,201,NaN,20,5\r\n,1.5,2,20,5\r\n,202\r\n',
    })
    rows, rejected = ratings.load_rating_files(spark, f"{tmp_dir}/*.csv")
    assert sorted(map(tuple, rows.collect()), key=str) == [(1, 10, 4.5, 100), (1, 10, 4.5, 100), (2, 11, None, 101), (5, 20, 10.0, 200)]
    found = sorted((Path(r.file_name).name, r.reason) for r in rejected.collect())
    assert found == [("a.csv", "bad_movie"), ("a.csv", "bad_user"), ("b.csv", "bad_rating"), ("b.csv", "bad_time"), ("b.csv", "bad_user")]


def test_a_missing_column_is_named(spark, tmp_dir):
    write(tmp_dir, {"a.csv": "userId,movieId,rating\n1,10,4.5\n"})
    with pytest.raises(Exception, match="no column timestamp in .*a.csv"):
        ratings.load_rating_files(spark, tmp_dir)[0].collect()


def test_traffic_report_does_not_depend_on_the_order_of_deliveries(spark, sf0001, tmp_dir):
    logs = spark.read.parquet(f"{sf0001}/access_log.parquet")
    weeks = [(dt.datetime(2026, 3, 1) + dt.timedelta(days=7 * n)) for n in range(6)]
    deliveries = [(str(a), logs.filter((logs.received_at >= a) & (logs.received_at < b))) for a, b in zip(weeks, weeks[1:])]
    random.Random(1).shuffle(deliveries)
    for name, delivery in [*deliveries, deliveries[2]]:
        traffic.apply_delivery(delivery, name, tmp_dir)
    assert_same_rows(rows_of_spark(traffic.traffic_report(spark, tmp_dir)), rows_of_sql(duck(sf0001), weblog.DAILY_TRAFFIC_REPORT_SQL))
