"""Headed files whose columns differ; all lines are made up for the tests."""

import datetime as dt
from pathlib import Path

import pytest

from quarry import cli
from quarry.plans import  ratings, taxi
from quarry.sources.readers import read_csv
from tests.test_files import write


def lines_of(folder: str) -> list[str]:
    return [line for p in sorted(Path(folder).glob("part-*")) if p.suffix != ".parquet" for line in p.read_text().splitlines()]


def test_files_with_other_headers_are_an_error(spark, tmp_dir):
    write(tmp_dir, {"a.csv": "userId,movieId,rating,timestamp\n1,2,3.0,4\n", "b.csv": "movieId,userId,rating,timestamp\n2,1,3.0,4\n"})
    with pytest.raises(Exception, match="(?i)header"):
        read_csv(spark, f"{tmp_dir}/*.csv", ratings.RATINGS_SCHEMA, titles={"rated_at": "timestamp"}).collect()


def test_trip_files_of_any_layout(spark, tmp_dir):
    write(f"{tmp_dir}/in", {
        "a.csv": "total_amount,airport_fee,tpep_pickup_datetime\n5.5,1.25,2019-03-01 10:00:00\n,1.25,2019-03-01 10:00:00\n2,1,\n3,1,2019-13-01 10:00:00\nNaN,1,2019-03-01 10:00:00\n",
        "b.csv": "vendor_id,tpep_pickup_datetime,store_and_fwd_flag,total_amount\n1,2019-03-01 10:30:00.5,Y,-1\nx,2019-03-01 10:30:00,,1\n,2019-03-10 02:30:00,,4\n",
    })
    trips, rejected = taxi.load_trip_files(spark, f"{tmp_dir}/in")
    at = lambda *t: dt.datetime(2019, 3, *t)
    found = sorted(((r.total_amount, r.tpep_pickup_datetime, r.vendor_id, r.store_and_fwd_flag, r.trip_distance) for r in trips.collect()), key=str)
    assert found == sorted([(5.5, at(1, 10), None, None, None), (2.0, None, None, None, None), (-1.0, at(1, 10, 30, 0, 500_000), 1, "Y", None), (4.0, at(10, 2, 30), None, None, None)], key=str)
    assert sorted(r.reason for r in rejected.collect()) == ["bad_total_amount", "bad_tpep_pickup_datetime", "bad_vendor_id", "no_total_amount"]
    cli.main(["hourly_taxi_totals", f"{tmp_dir}/in", f"{tmp_dir}/out"])
    assert lines_of(f"{tmp_dir}/out") == ["2\t4.0", "10\t4.5"]


def test_ratings_without_ids_are_rejected(spark, tmp_dir):
    write(f"{tmp_dir}/in", {"a.csv": "userId,movieId,rating,timestamp\n1,2,3.0,4\nx,2,3.0,4\n1,2,9.0,4\n"})
    cli.main(["validate_ratings", f"{tmp_dir}/in", f"{tmp_dir}/ok", f"{tmp_dir}/bad"])
    assert spark.read.parquet(f"{tmp_dir}/ok").count() == 1
    assert spark.read.parquet(f"{tmp_dir}/bad").count() == 2
