"""Command-line entry point: run one job from input files to output files.

    spark-submit quarry/cli.py <job> [args] <input> <output> [--overwrite]
    python -m quarry.cli <job> ...

Inputs may be files, folders or globs. Outputs fail when they exist unless
`--overwrite` is given. Wrong arguments print a usage message and exit with
a non-zero status.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans import generic, meteorites, prices, ratings, taxi, text, traffic, weblog
from quarry.sources import readers, sinks


def _lines(spark: SparkSession, path: str) -> DataFrame:
    return readers.read_lines(spark, path)


def _numbered(spark: SparkSession, path: str) -> DataFrame:
    return readers.read_numbered_lines(spark, path).withColumn("line_id", F.monotonically_increasing_id())


def grep_word(spark, a, mode):
    out = text.grep_word_lines(_lines(spark, a.input), a.word, regex=a.regex)
    sinks.write_lines(out, a.output, mode)


def grep_token(spark, a, mode):
    out = text.grep_token_lines(_lines(spark, a.input), a.word)
    sinks.write_lines(out, a.output, mode)


def word_count(spark, a, mode):
    sinks.write_records(text.word_count(_lines(spark, a.input)), a.output, mode, sep="\t")


def inverted_index(spark, a, mode):
    out = text.inverted_index(_numbered(spark, a.input))
    sinks.write_table(out.repartition("word"), a.output, mode)


def index_text_folder(spark, a, mode):
    """Index a folder of text files by word; each hit leads to a row of the lines table."""
    text.index_text_folder(spark, a.input, a.lines, a.output, mode)


def csv_group_mean(spark, a, mode):
    """Mean of one column per value of another, over headed files of any layout."""
    means = generic.csv_group_mean(spark, a.input, a.key, a.value, a.sep)
    sinks.write_ranked(means, a.output, [F.col("group_key").asc()], mode, sep="\t")


def csv_yearly_mean(spark, a, mode):
    """Yearly mean of any column, over headed files whose columns stand in any order."""
    means = generic.csv_yearly_mean(spark, a.input, a.date, a.value)
    sinks.write_ranked(means, a.output, [F.col("year").asc()], mode, sep="\t")


def load_trip_files(spark, a, mode):
    """Load trip files, whose columns differ in number and order, into a typed table."""
    trips, rejected = taxi.load_trip_files(spark, a.input)
    sinks.write_table(trips, a.output, mode)
    sinks.write_table(rejected, a.rejects, mode)


def load_rating_files(spark, a, mode):
    """Load rating files, whose columns may stand in any order, into a typed table."""
    rows, rejected = ratings.load_rating_files(spark, a.input)
    sinks.write_table(rows, a.output, mode)
    sinks.write_table(rejected, a.rejects, mode)


def apply_log_delivery(spark, a, mode):
    """Add a delivery of collected log lines to the daily traffic report in a folder."""
    traffic.apply_delivery(spark.read.parquet(a.input), a.delivery, a.report)


def request_target_counts(spark, a, mode):
    sinks.write_partials(weblog.request_target_counts(_lines(spark, a.input)), a.output, mode)


def top_request_targets(spark, a, mode):
    """Two chained passes: counts written as tab-separated partials, then ranked."""
    sinks.write_partials(weblog.request_target_counts(_lines(spark, a.input)), a.work, mode)
    counts = readers.read_partials(spark, a.work).withColumnRenamed("key", "target")
    ranked = weblog.top_targets_of_counts(counts, a.k)
    sinks.write_ranked(ranked, a.output, [F.col("n").desc(), F.col("target").asc()], mode, sep="\t")


def top_urls(spark, a, mode):
    ranked = weblog.top_urls(_lines(spark, a.input), a.k, keep_unmatched=a.keep_unmatched)
    sinks.write_ranked(ranked, a.output, [F.col("n").desc(), F.col("url").asc()], mode, sep=" ")


def merge_counts(spark, a, mode):
    merged = weblog.merge_count_partials(readers.read_partials(spark, a.input))
    sinks.write_partials(merged, a.output, mode)


def merge_means(spark, a, mode):
    merged = prices.merge_mean_partials(readers.read_partials(spark, a.input, readers.MEAN_PARTIAL_SCHEMA))
    sinks.write_partials(merged, a.output, mode)


def parse_access_log(spark, a, mode):
    logs = readers.read_lines(spark, a.input, with_file=True).select(
        F.monotonically_increasing_id().alias("log_id"), F.col("file_name").alias("server"),
        F.lit(None).cast("timestamp_ntz").alias("received_at"), "value",
    )
    parsed, rejected = weblog.split_access_log(logs)
    sinks.write_table(parsed, a.output, mode)
    sinks.write_table(rejected.select("log_id", "value"), a.rejects, mode)


def yearly_mean_close(spark, a, mode):
    out = prices.yearly_mean_close(_lines(spark, a.input), on_error="fail" if a.fail_on_malformed else "drop")
    sinks.write_records(out.coalesce(1).sortWithinPartitions("year"), a.output, mode, sep="\t")


def load_price_files(spark, a, mode):
    rows, rejected = prices.split_price_lines(_numbered(spark, a.input))
    sinks.write_table(prices.latest_prices(rows), a.output, mode)
    sinks.write_table(rejected, a.rejects, mode)


def load_meteorite_file(spark, a, mode):
    rows, rejected = meteorites.split_meteorite_lines(_numbered(spark, a.input))
    sinks.write_table(rows, a.output, mode)
    sinks.write_table(rejected, a.rejects, mode)


def class_mean_mass(spark, a, mode):
    out = meteorites.class_mean_mass(_numbered(spark, a.input))
    sinks.write_csv(out.coalesce(1).sortWithinPartitions(F.col("class").asc_nulls_first()), a.output, mode, sep=" ")


def _ratings_csv(spark, path):
    """Ratings of a file; rows without a user or movie id are malformed and dropped."""
    return readers.read_csv(spark, path, schema=ratings.RATINGS_SCHEMA, titles={"rated_at": "timestamp"}).dropna(subset=["user_id", "movie_id"])


def movie_mean_ratings(spark, a, mode):
    r = _ratings_csv(spark, a.input)
    sinks.write_records(ratings.movie_mean_ratings(r), a.output, mode, sep="\t")


def movie_rating_bands(spark, a, mode):
    """movie_id and band records; a mean outside 0..5 prints its band as NULL."""
    r = _ratings_csv(spark, a.input)
    bands = ratings.movie_rating_bands(r).select("movie_id", F.coalesce("band", F.lit("NULL")).alias("band"))
    sinks.write_records(bands, a.output, mode, sep="\t")


def rating_bands_from_partials(spark, a, mode):
    p = readers.read_partials(spark, a.input, readers.MEAN_PARTIAL_SCHEMA)
    sinks.write_records(ratings.rating_bands_from_partials(p), a.output, mode, sep="\t")


def validate_ratings(spark, a, mode):
    """Split ratings into valid and rejected rows; a row without a user or movie id is rejected too."""
    rows = readers.read_csv(spark, a.input, schema=ratings.RATINGS_SCHEMA, titles={"rated_at": "timestamp"})
    known = F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()
    valid, rejected = ratings.split_ratings(rows.filter(known))
    sinks.write_table(valid, a.output, mode)
    sinks.write_table(rejected.unionByName(rows.filter(~known).withColumn("reason", F.lit("bad_id"))), a.rejects, mode)


def validate_taxi_trips(spark, a, mode):
    valid, rejected = taxi.split_trips(readers.read_csv(spark, a.input, schema=taxi.TRIP_SCHEMA))
    sinks.write_table(valid, a.output, mode)
    sinks.write_table(rejected, a.rejects, mode)


def dedupe_access_log(spark, a, mode):
    """Keep one row per log_id of a collected-lines table; the output is a table."""
    sinks.write_table(weblog.dedupe_access_log(spark.read.parquet(a.input)), a.output, mode)


def _add_batch(table, batch_id, rows):
    added = table.append(batch_id, rows)
    table.compact()
    print("applied" if added else f"batch {batch_id} was applied before; nothing changed")


def upsert_latest_ratings(spark, a, mode):
    """Merge one batch of ratings into the keyed table of current ratings."""
    _add_batch(ratings.current_ratings_table(spark, a.table), a.batch_id, _ratings_csv(spark, a.input))


def merge_rating_summary(spark, a, mode):
    """Merge the per-movie (mean, n) summary of one rating batch into the stored summary."""
    _add_batch(ratings.rating_summary_table(spark, a.table), a.batch_id, ratings.movie_mean_ratings(_ratings_csv(spark, a.input)))


def _stream(spark, a, build, schema, key):
    from quarry.streaming.sink import run_available

    src = spark.readStream.option("maxFilesPerTrigger", a.max_files)
    stream = src.text(a.input) if schema is None else src.schema(schema).parquet(a.input)
    run_available(build(stream), a.output, a.checkpoint, [key])


def stream_word_count(spark, a, mode):
    """Count words of new text files in a folder; a restart resumes where it stopped."""
    from quarry.streaming import jobs

    _stream(spark, a, jobs.word_counts, None, "word")


def stream_url_counts(spark, a, mode):
    """Count URLs of newly collected log-line tables, each log_id once."""
    from quarry.streaming import jobs

    _stream(spark, a, jobs.url_counts, COLLECTED_LOG_SCHEMA, "url")


def stream_requests_per_minute(spark, a, mode):
    """Requests per minute of log time over newly collected log-line tables."""
    from quarry.streaming import jobs

    _stream(spark, a, jobs.requests_per_minute, COLLECTED_LOG_SCHEMA, "window_start")


def stream_taxi_revenue(spark, a, mode):
    """Trips and revenue per 15-minute pickup window over new trip tables."""
    from quarry.streaming import jobs

    _stream(spark, a, jobs.taxi_revenue_windows, taxi.TRIP_SCHEMA, "window_start")


COLLECTED_LOG_SCHEMA = "log_id bigint, server string, received_at timestamp_ntz, value string"


def hourly_taxi_totals(spark, a, mode):
    """Total amount per pickup hour, over trip files of any layout that have both columns."""
    out = taxi.hourly_taxi_totals(taxi.load_trip_files(spark, a.input)[0].select(taxi.PICKUP, "total_amount"))
    sinks.write_records(out.coalesce(1).sortWithinPartitions("total", "hour"), a.output, mode, sep="\t")


JOBS = {
    "grep_word": (grep_word, ["word", "input", "output"]),
    "grep_token": (grep_token, ["word", "input", "output"]),
    "word_count": (word_count, ["input", "output"]),
    "inverted_index": (inverted_index, ["input", "output"]),
    "index_text_folder": (index_text_folder, ["input", "lines", "output"]),
    "csv_group_mean": (csv_group_mean, ["input", "output"]),
    "csv_yearly_mean": (csv_yearly_mean, ["input", "output"]),
    "load_trip_files": (load_trip_files, ["input", "output", "rejects"]),
    "load_rating_files": (load_rating_files, ["input", "output", "rejects"]),
    "apply_log_delivery": (apply_log_delivery, ["input", "delivery", "report"]),
    "request_target_counts": (request_target_counts, ["input", "output"]),
    "top_request_targets": (top_request_targets, ["input", "work", "output"]),
    "top_urls": (top_urls, ["input", "output"]),
    "merge_counts": (merge_counts, ["input", "output"]),
    "merge_means": (merge_means, ["input", "output"]),
    "parse_access_log": (parse_access_log, ["input", "output", "rejects"]),
    "yearly_mean_close": (yearly_mean_close, ["input", "output"]),
    "load_price_files": (load_price_files, ["input", "output", "rejects"]),
    "load_meteorite_file": (load_meteorite_file, ["input", "output", "rejects"]),
    "class_mean_mass": (class_mean_mass, ["input", "output"]),
    "movie_mean_ratings": (movie_mean_ratings, ["input", "output"]),
    "movie_rating_bands": (movie_rating_bands, ["input", "output"]),
    "rating_bands_from_partials": (rating_bands_from_partials, ["input", "output"]),
    "validate_ratings": (validate_ratings, ["input", "output", "rejects"]),
    "validate_taxi_trips": (validate_taxi_trips, ["input", "output", "rejects"]),
    "hourly_taxi_totals": (hourly_taxi_totals, ["input", "output"]),
    "dedupe_access_log": (dedupe_access_log, ["input", "output"]),
    "upsert_latest_ratings": (upsert_latest_ratings, ["input", "table", "batch_id"]),
    "merge_rating_summary": (merge_rating_summary, ["input", "table", "batch_id"]),
    "stream_word_count": (stream_word_count, ["input", "output", "checkpoint"]),
    "stream_url_counts": (stream_url_counts, ["input", "output", "checkpoint"]),
    "stream_requests_per_minute": (stream_requests_per_minute, ["input", "output", "checkpoint"]),
    "stream_taxi_revenue": (stream_taxi_revenue, ["input", "output", "checkpoint"]),
}


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="quarry", description="Run one quarry job from files to files.")
    sub = p.add_subparsers(dest="job", required=True, metavar="job")
    for name, (fn, args) in JOBS.items():
        s = sub.add_parser(name, help=(fn.__doc__ or name).strip().splitlines()[0])
        for arg in args:
            s.add_argument(arg)
        s.add_argument("--overwrite", action="store_true", help="replace existing outputs")
        if name == "grep_word":
            s.add_argument("--regex", action="store_true", help="treat the word as a regular expression")
        if name in ("top_urls", "top_request_targets"):
            s.add_argument("-k", type=int, default=100 if name == "top_urls" else 20)
        if name == "top_urls":
            s.add_argument("--keep-unmatched", action="store_true", help="count lines without a request under ''")
        if name == "csv_group_mean":
            s.add_argument("--key", default="passenger_count", help="column whose values make the groups")
            s.add_argument("--value", default="total_amount", help="column to average")
            s.add_argument("--sep", default=",", help="field separator")
        if name == "csv_yearly_mean":
            s.add_argument("--date", default="Date", help="column with the dates, YYYY-MM-DD")
            s.add_argument("--value", default="Close", help="column to average")
        if name == "yearly_mean_close":
            s.add_argument("--fail-on-malformed", action="store_true")
        if name.startswith("stream_"):
            s.add_argument("--max-files", type=int, default=1000, help="files per micro-batch")
    return p


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"quarry-{args.job}").getOrCreate()
    JOBS[args.job][0](spark, args, "overwrite" if args.overwrite else "error")
    return 0


if __name__ == "__main__":
    sys.exit(main())
