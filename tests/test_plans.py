"""Physical plans have the shape the jobs rely on at scale."""

import pytest

from quarry.plans import ratings, taxi, weblog


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, sf0001):
    names = ["access_log", "text_lines", "price_lines", "ratings", "taxi_trips", "movies"]
    return {n: spark.read.parquet(f"{sf0001}/{n}.parquet") for n in names}


def test_global_top_k_is_take_ordered(tables):
    for df in [weblog.top_urls(tables["access_log"]), weblog.top_request_targets(tables["access_log"])]:
        p = plan(df)
        assert "TakeOrderedAndProject" in p
        assert "Exchange rangepartitioning" not in p


def test_scans_read_only_needed_columns(tables):
    p = plan(taxi.hourly_taxi_totals(tables["taxi_trips"]))
    assert "ReadSchema: struct<tpep_pickup_datetime:timestamp_ntz,total_amount:double>" in p
    p = plan(weblog.status_counts_per_day(tables["access_log"]))
    assert "ReadSchema: struct<log_id:bigint,value:string>" in p
    p = plan(ratings.movie_mean_ratings(tables["ratings"]))
    assert "ReadSchema: struct<movie_id:bigint,rating:double>" in p


def test_validity_filters_reach_the_scan(tables):
    p = plan(ratings.user_rating_stats(tables["ratings"]))
    assert "GreaterThanOrEqual(rating,0.5)" in p and "LessThanOrEqual(rating,5.0)" in p
    p = plan(taxi.daily_taxi_revenue(tables["taxi_trips"]))
    assert "IsNotNull(tpep_pickup_datetime)" in p


def test_tags_are_normalised_once(spark, sf0001):
    plan = ratings.run_tag_counts(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_valid_rows_are_filtered_by_the_scan(spark, sf0001):
    for job in (ratings.run_validate_ratings, taxi.run_validate_taxi_trips):
        plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        assert "PushedFilters: [" in plan and "PushedFilters: []" not in plan


def test_sessions_parse_the_log_before_they_branch(spark, tables):
    for df in [weblog.client_sessions(tables["access_log"]), weblog.path_transitions(tables["access_log"])]:
        assert "regexp_replace" not in plan(df) and "FileScan" not in plan(df)


def test_requests_are_deduplicated_without_sorting(tables):
    for df in [weblog.status_counts_per_day(tables["access_log"]), weblog.bytes_per_path(tables["access_log"])]:
        assert "SortAggregate" not in plan(df)
