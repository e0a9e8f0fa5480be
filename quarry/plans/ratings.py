"""Jobs over movie ratings, movies and free-text tags.

`ratings` holds (user_id, movie_id, rating, rated_at epoch seconds) and may
carry NULL, NaN, out-of-scale and off-step ratings, repeats and re-ratings.
A *valid* rating is on the half-star scale 0.5..5.0. The per-movie mean and
its bands count every non-NULL, non-NaN row, whatever its value.

Joins with `movies` happen after ratings are aggregated per movie, so a movie
rated by a large share of users adds one row to the join, not millions.

The `run_*` functions take a folder holding the tables.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quarry.functions.columns import ColumnOrName, to_col, with_columns_once
from quarry.functions.fields import NUMBER, band, parse_decimal, parse_long, utc_date_of_epoch
from quarry.functions.text import collapse_white_space, strip_white_space
from quarry.operators.aggregate import mean_by, merge_means
from quarry.operators.rank import top_k, top_k_per_group
from quarry.sources.merged import MergedTable
from quarry.sources.readers import read_table, read_titled_fields

# Rating band edges and labels: right-closed bins over the 0..5 scale.
BAND_EDGES = [0.0, 1.0, 2.0, 3.0, 4.0, 5.0]
BAND_LABELS = ["Range 1", "Range 2", "Range 3", "Range 4", "Range 5"]
RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_at bigint"


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def _movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies")


def rating_rejection(col: ColumnOrName = "rating") -> Column:
    """Why a rating is not valid (`null`, `not_finite`, `out_of_range`, `off_step`); NULL if valid."""
    r = to_col(col)
    return (
        F.when(r.isNull(), "null")
        .when(F.isnan(r) | (F.abs(r) == float("inf")), "not_finite")
        .when((r < 0.5) | (r > 5.0), "out_of_range")
        .when(r * 2 != F.floor(r * 2), "off_step")
    )


def is_valid_rating(col: ColumnOrName = "rating") -> Column:
    """The validity test as a plain conjunction, so Parquet can skip row groups by rating."""
    r = to_col(col)
    return r.isNotNull() & ~F.isnan(r) & (r >= 0.5) & (r <= 5.0) & (r * 2 == F.floor(r * 2))


def split_ratings(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, rejected): valid rows unchanged, rejected rows with a reason."""
    r = ratings.withColumn("reason", rating_rejection())
    valid = r.filter(F.col("reason").isNull()).drop("reason")
    return valid, r.filter(F.col("reason").isNotNull())


def validate_ratings(ratings: DataFrame) -> DataFrame:
    return valid_ratings(ratings)


def valid_ratings(ratings: DataFrame) -> DataFrame:
    return ratings.filter(is_valid_rating())


def movie_mean_ratings(ratings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(movie_id, mean, n) over rows whose rating is neither NULL nor NaN.

    `by` adds grouping columns, e.g. to summarise slices of the ratings apart.
    """
    counted = ratings.filter(F.col("rating").isNotNull() & ~F.isnan("rating"))
    if not by:
        return mean_by(counted, "movie_id", "rating")
    return counted.groupBy(*by, "movie_id").agg(F.avg("rating").alias("mean"), F.count("rating").alias("n"))


def rating_band(mean: ColumnOrName = "mean") -> Column:
    """The band label of a mean rating; NULL below 0 or above 5."""
    return band(mean, BAND_EDGES, BAND_LABELS)


def movie_rating_bands(ratings: DataFrame) -> DataFrame:
    """(movie_id, band): the band of each movie's unrounded mean rating."""
    return movie_mean_ratings(ratings).select("movie_id", rating_band("mean").alias("band"))


def rating_bands_from_partials(partials: DataFrame) -> DataFrame:
    """Merge (movie_id, mean, n) partials of separate runs, then band the merged mean."""
    key = partials.columns[0]
    merged = merge_means(partials, key).withColumnRenamed(key, "movie_id")
    return merged.select(F.col("movie_id").cast("bigint"), "mean", "n", rating_band("mean").alias("band"))


def movie_rating_histogram(ratings: DataFrame) -> DataFrame:
    """(movie_id, rating, n): valid ratings per movie and half-star value."""
    return valid_ratings(ratings).groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("n"))


def _per_movie(ratings: DataFrame) -> DataFrame:
    """(movie_id, n, total) over valid ratings: the one shuffle of the ratings."""
    return valid_ratings(ratings).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")
    )


def genre_mean_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """(genre, n, mean, movies): valid ratings counted once per genre of their movie."""
    genres = movies.select("movie_id", F.explode(F.split("genres", r"\|", -1)).alias("genre"))
    joined = _per_movie(ratings).join(genres, "movie_id")
    agg = joined.groupBy("genre").agg(
        F.sum("n").cast("bigint").alias("n"), F.sum("total").alias("total"), F.count(F.lit(1)).alias("movies")
    )
    return agg.select("genre", "n", (F.col("total") / F.col("n")).alias("mean"), "movies")


def top_rated_movies(ratings: DataFrame, movies: DataFrame, min_count: int = 50, k: int = 20) -> DataFrame:
    """The k best mean ratings among movies with at least `min_count` valid ratings."""
    per = _per_movie(ratings).filter(F.col("n") >= min_count)
    per = per.select("movie_id", (F.col("total") / F.col("n")).alias("mean"), "n")
    best = top_k(per, [F.col("mean").desc(), F.col("n").desc(), F.col("movie_id").asc()], k)
    return best.join(movies.select("movie_id", "title"), "movie_id", "left").select(
        "rank", "movie_id", "title", "mean", "n"
    )


def user_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per user over valid ratings: n, mean, distinct movies, first and last rating time."""
    v = valid_ratings(ratings)
    per_movie = v.groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"),
        F.min("rated_at").alias("first_at"), F.max("rated_at").alias("last_at"),
    )
    agg = per_movie.groupBy("user_id").agg(
        F.sum("n").cast("bigint").alias("n"), F.sum("total").alias("total"), F.count(F.lit(1)).alias("movies"),
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"),
    )
    return agg.select("user_id", "n", (F.col("total") / F.col("n")).alias("mean"), "movies", "first_at", "last_at")


def rating_year_trend(ratings: DataFrame) -> DataFrame:
    """(year, n, mean, users) per UTC calendar year of the rating time."""
    v = valid_ratings(ratings).withColumn("year", F.year(utc_date_of_epoch("rated_at")).cast("int"))
    per_user = v.groupBy("year", "user_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
    agg = per_user.groupBy("year").agg(
        F.sum("n").cast("bigint").alias("n"), F.sum("total").alias("total"), F.count(F.lit(1)).alias("users")
    )
    return agg.select("year", "n", (F.col("total") / F.col("n")).alias("mean"), "users")


def release_year(title: ColumnOrName = "title") -> Column:
    """Year from a title ending in `(YYYY)` or `(YYYY-YYYY)` after trailing white space."""
    t = F.regexp_replace(to_col(title), r"\p{IsWhite_Space}+$", "")
    y = F.regexp_extract(t, r"\((\d{4})(?:-\d{4})?\)$", 1)
    return F.when(y != "", y.cast("int"))


def release_year_stats(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """(release_year, movies, n, mean): movies and their valid ratings per release year."""
    m = movies.select("movie_id", release_year().alias("release_year")).filter(F.col("release_year").isNotNull())
    joined = m.join(_per_movie(ratings), "movie_id", "left")
    agg = joined.groupBy("release_year").agg(
        F.count(F.lit(1)).alias("movies"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n"),
        F.sum("total").alias("total"),
    )
    return agg.select("release_year", "movies", "n", F.try_divide(F.col("total"), F.col("n")).alias("mean"))


@F.pandas_udf(StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC normalisation (Spark has no built-in for it)."""
    return s.str.normalize("NFC")


# Spark copies a deterministic function into every filter on its result and runs it again there.
nfc = nfc.asNondeterministic()


def normalise_tag(tag: ColumnOrName = "tag") -> Column:
    """NFC, lowercased, trimmed of White_Space, inner white space runs made one space."""
    return collapse_white_space(strip_white_space(F.lower(nfc(to_col(tag)))))


def tag_counts(tags: DataFrame) -> DataFrame:
    """(tag, n, users, movies) per normalised tag; empty tags are dropped."""
    t = tags.select(normalise_tag().alias("tag"), "user_id", "movie_id").filter(F.col("tag") != "")
    return t.groupBy("tag").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("user_id").alias("users"), F.countDistinct("movie_id").alias("movies")
    )


def tag_opinions(tags: DataFrame, ratings: DataFrame) -> DataFrame:
    """(tag, n, n_rated, mean_rating): how the authors of each tag rated the movie by the time they wrote it.

    The rating in force is the author's last valid one of that movie, up to the same
    second. Ratings and tags of one user and movie are put in order together, so a very
    active user is spread over many tasks.
    """
    moment = ["user_id", "movie_id", "at"]
    held = valid_ratings(ratings).withColumnRenamed("rated_at", "at").dropna(subset=moment).groupBy(*moment).agg(F.max("rating").alias("rating"))
    written = tags.select("user_id", "movie_id", F.col("tagged_at").alias("at"), normalise_tag().alias("tag")).filter("tag <> ''")
    written = written.groupBy(*moment, "tag").agg(F.count(F.lit(1)).alias("n"))
    so_far = Window.partitionBy("user_id", "movie_id").orderBy("at")
    in_force = F.last("rating", ignorenulls=True).over(so_far).alias("rating")
    rated = held.unionByName(written, allowMissingColumns=True).select("tag", "n", in_force).filter("tag is not null")
    n_rated = F.coalesce(F.sum(F.when(F.col("rating").isNotNull(), F.col("n"))), F.lit(0))
    return rated.groupBy("tag").agg(F.sum("n").alias("n"), n_rated.alias("n_rated"), F.try_divide(F.sum(F.col("rating") * F.col("n")), n_rated).alias("mean_rating"))


def run_tag_opinions(spark: SparkSession, data_dir: str) -> DataFrame:
    return tag_opinions(read_table(spark, data_dir, "movie_tags"), _ratings(spark, data_dir))


def load_rating_files(spark: SparkSession, path: str | list[str]) -> tuple[DataFrame, DataFrame]:
    """(rows, rejected) of rating files with the columns userId, movieId, rating and timestamp in any order.

    Repeated rows are kept. An empty rating is NULL, and values off the scale stay. A line
    without a whole-number id or time, or with a rating that is no finite number, is
    rejected with its file and a reason.
    """
    fields = read_titled_fields(spark, path, ["userId", "movieId", "rating", "timestamp"])
    typed = {"user_id": parse_long("userId"), "movie_id": parse_long("movieId"), "number": parse_decimal("rating", NUMBER), "rated_at": parse_long("timestamp")}
    wrong = F.coalesce("rating", F.lit("")) != ""
    rows = with_columns_once(fields, typed).withColumn(
        "reason",
        F.when(F.col("user_id").isNull(), "bad_user").when(F.col("movie_id").isNull(), "bad_movie")
        .when(F.col("rated_at").isNull(), "bad_time").when(F.col("number").isNull() & wrong, "bad_rating"),
    )
    valid = rows.filter("reason is null").select("user_id", "movie_id", F.col("number").alias("rating"), "rated_at")
    return valid, rows.filter("reason is not null").select("file_name", "value", "reason")


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Current valid rating per (user, movie): largest rated_at, then largest rating."""
    v = valid_ratings(ratings)
    best = F.max(F.struct("rated_at", "rating"))
    return v.groupBy("user_id", "movie_id").agg(best.alias("b")).select(
        "user_id", "movie_id", F.col("b.rating").alias("rating"), F.col("b.rated_at").alias("rated_at")
    )


def current_ratings_table(spark: SparkSession, root: str) -> MergedTable:
    """The stored table of each user's current rating of each movie; batches are rating rows.

    A stored pair changes only for a newer row (larger rated_at, then larger rating), so
    batches in any order or split give the same table.
    """
    return MergedTable(spark, root, latest_ratings)


def rating_summary_table(spark: SparkSession, root: str) -> MergedTable:
    """The stored (movie_id, mean, n) of all ratings; batches are `movie_mean_ratings` of new ratings."""
    return MergedTable(spark, root, lambda summaries: merge_means(summaries, "movie_id"))


def run_validate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_ratings(_ratings(spark, data_dir))


def run_movie_mean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return movie_mean_ratings(_ratings(spark, data_dir))


def run_movie_rating_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return movie_rating_bands(_ratings(spark, data_dir))


def run_movie_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return movie_rating_histogram(_ratings(spark, data_dir))


def run_genre_mean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_mean_ratings(_ratings(spark, data_dir), _movies(spark, data_dir))


def run_top_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_rated_movies(_ratings(spark, data_dir), _movies(spark, data_dir))


def run_user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_rating_stats(_ratings(spark, data_dir))


def run_rating_year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_year_trend(_ratings(spark, data_dir))


def run_release_year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return release_year_stats(_movies(spark, data_dir), _ratings(spark, data_dir))


def run_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tag_counts(read_table(spark, data_dir, "movie_tags"))


def run_upsert_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_ratings(_ratings(spark, data_dir))


# --- SQL of the same results, for DuckDB over the same tables ------------------------------

_SQL_VALID = "rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5.0 AND rating * 2 = floor(rating * 2)"
_SQL_COUNTED = "rating IS NOT NULL AND NOT isnan(rating)"
_SQL_BAND = """CASE WHEN mean >= 0 AND mean <= 1 THEN 'Range 1' WHEN mean > 1 AND mean <= 2 THEN 'Range 2'
  WHEN mean > 2 AND mean <= 3 THEN 'Range 3' WHEN mean > 3 AND mean <= 4 THEN 'Range 4'
  WHEN mean > 4 AND mean <= 5 THEN 'Range 5' END"""

VALIDATE_RATINGS_SQL = f"SELECT * FROM ratings WHERE {_SQL_VALID}"

MOVIE_MEAN_RATINGS_SQL = f"""
SELECT movie_id, avg(rating) AS mean, count(*)::BIGINT AS n FROM ratings WHERE {_SQL_COUNTED} GROUP BY 1
"""

MOVIE_RATING_BANDS_SQL = f"SELECT movie_id, {_SQL_BAND} AS band FROM ({MOVIE_MEAN_RATINGS_SQL})"

RATING_BANDS_WITH_MEANS_SQL = f"SELECT movie_id, mean, n, {_SQL_BAND} AS band FROM ({MOVIE_MEAN_RATINGS_SQL})"

MOVIE_RATING_HISTOGRAM_SQL = f"""
SELECT movie_id, rating, count(*)::BIGINT AS n FROM ratings WHERE {_SQL_VALID} GROUP BY 1, 2
"""

GENRE_MEAN_RATINGS_SQL = f"""
SELECT genre, count(*)::BIGINT AS n, avg(rating) AS mean, count(DISTINCT movie_id)::BIGINT AS movies
FROM (SELECT r.movie_id, r.rating, unnest(string_split(m.genres, '|')) AS genre
      FROM ratings r JOIN movies m USING (movie_id) WHERE {_SQL_VALID})
GROUP BY 1
"""

TOP_RATED_MOVIES_SQL = f"""
SELECT row_number() OVER (ORDER BY mean DESC, n DESC, movie_id)::INTEGER AS rank, movie_id, title, mean, n
FROM (SELECT movie_id, avg(rating) AS mean, count(*)::BIGINT AS n FROM ratings WHERE {_SQL_VALID} GROUP BY 1
      HAVING count(*) >= 50) JOIN movies USING (movie_id)
ORDER BY rank LIMIT 20
"""

USER_RATING_STATS_SQL = f"""
SELECT user_id, count(*)::BIGINT AS n, avg(rating) AS mean, count(DISTINCT movie_id)::BIGINT AS movies,
       min(rated_at) AS first_at, max(rated_at) AS last_at
FROM ratings WHERE {_SQL_VALID} GROUP BY 1
"""

RATING_YEAR_TREND_SQL = f"""
SELECT year(make_timestamp(rated_at * 1000000))::INTEGER AS year, count(*)::BIGINT AS n, avg(rating) AS mean,
       count(DISTINCT user_id)::BIGINT AS users
FROM ratings WHERE {_SQL_VALID} GROUP BY 1
"""

RELEASE_YEAR_STATS_SQL = r"""
WITH m AS (
  SELECT movie_id, TRY_CAST(nullif(regexp_extract(rtrim(title), '\((\d{4})(?:-\d{4})?\)$', 1), '') AS INTEGER)
         AS release_year FROM movies),
r AS (SELECT movie_id, count(*) AS n, sum(rating) AS total FROM ratings
      WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5.0 AND rating * 2 = floor(rating * 2)
      GROUP BY 1)
SELECT release_year, count(*)::BIGINT AS movies, coalesce(sum(n), 0)::BIGINT AS n, sum(total) / sum(n) AS mean
FROM m LEFT JOIN r USING (movie_id) WHERE release_year IS NOT NULL GROUP BY 1
"""

UPSERT_LATEST_RATINGS_SQL = f"""
SELECT user_id, movie_id, arg_max(rating, rated_at * 10 + rating) AS rating, max(rated_at) AS rated_at
FROM ratings WHERE {_SQL_VALID} GROUP BY 1, 2
"""


# --- learned models ---------------------------------------------------------------------------

# Epoch seconds of 2015-01-01 00:00 UTC: ratings before it train, later ones test.
TRAIN_BEFORE = 1420070400


def fit_rating_biases(train: DataFrame, movie_shrink: float = 25.0, user_shrink: float = 25.0, rounds: int = 3):
    """Fit rating = mean + user bias + movie bias with shrinkage toward zero.

    Each bias is a regularised mean of residuals (sum / (n + shrink)); a few
    alternating rounds refine both. Returns (mean, user_biases, movie_biases)
    with the bias tables as (user_id, b_user) and (movie_id, b_movie). Every
    step is one grouped aggregation and one join on the fitted table.
    """
    mu = train.select(F.avg("rating")).first()[0]
    r = train.select("user_id", "movie_id", (F.col("rating") - mu).alias("res"))
    b_user = r.select("user_id").distinct().withColumn("b_user", F.lit(0.0))
    b_movie = None
    for _ in range(rounds):
        t = r.join(b_user, "user_id").select("movie_id", (F.col("res") - F.col("b_user")).alias("x"))
        b_movie = t.groupBy("movie_id").agg((F.sum("x") / (F.count(F.lit(1)) + movie_shrink)).alias("b_movie"))
        t = r.join(b_movie, "movie_id").select("user_id", (F.col("res") - F.col("b_movie")).alias("x"))
        b_user = t.groupBy("user_id").agg((F.sum("x") / (F.count(F.lit(1)) + user_shrink)).alias("b_user"))
    return mu, b_user, b_movie


def rating_predictor(ratings: DataFrame, model_path: str | None = None, train_before: int = TRAIN_BEFORE) -> DataFrame:
    """Predict later ratings from earlier ones: (user_id, movie_id, rating, prediction).

    Ratings are the current ones per (user, movie). Rows rated before
    `train_before` train the model; every later row whose user and movie both
    occur in training is scored. Predictions are clipped to 0.5..5.0. With a
    `model_path` the fitted mean and bias tables are saved there as Parquet.
    """
    current = latest_ratings(ratings)
    train = current.filter(F.col("rated_at") < train_before)
    test = current.filter(F.col("rated_at") >= train_before)
    test = test.join(train.select("user_id").distinct(), "user_id", "left_semi")
    test = test.join(train.select("movie_id").distinct(), "movie_id", "left_semi")
    mu, b_user, b_movie = fit_rating_biases(train)
    if model_path:
        b_user.write.mode("overwrite").parquet(f"{model_path}/user_bias")
        b_movie.write.mode("overwrite").parquet(f"{model_path}/movie_bias")
        train.sparkSession.createDataFrame([(float(mu),)], "mean double").write.mode("overwrite").parquet(f"{model_path}/mean")
    scored = test.join(b_user, "user_id").join(b_movie, "movie_id")
    pred = F.least(F.lit(5.0), F.greatest(F.lit(0.5), F.lit(mu) + F.col("b_user") + F.col("b_movie")))
    return scored.select("user_id", "movie_id", "rating", pred.alias("prediction"))


def run_rating_predictor(spark: SparkSession, data_dir: str) -> DataFrame:
    from quarry.workspace import scratch_path

    return rating_predictor(_ratings(spark, data_dir), model_path=scratch_path(spark, "rating-model"))


def _best_in_block(block: pa.Table, k: int) -> pa.Table:
    """The `k` best unrated movies of a block for each of its users; equal scores go to the smaller movie_id.

    One row holds the users and their factors, one the movies and theirs, one the rated pairs, which have no factors.
    """
    parts = {}
    for row in range(block.num_rows):
        users, movies, features = (x.values.to_numpy() if (x := block[c][row]).is_valid else None for c in ("user_ids", "movie_ids", "features"))
        if features is None:
            parts["rated"] = users, movies
        else:
            ids = movies if users is None else users
            order = np.argsort(ids)
            parts["movies" if users is None else "users"] = ids[order], features.reshape(len(ids), -1)[order]
    found = [(np.empty(0, "int64"), np.empty(0, "int64"), np.empty(0))]
    if "users" in parts and "movies" in parts:
        (user_ids, tastes), (movie_ids, traits) = parts["users"], parts["movies"]
        rated_user, rated_movie = map(np.searchsorted, (user_ids, movie_ids), parts.get("rated", ([], [])))
        order = np.argsort(rated_user)
        rated_user, rated_movie = rated_user[order], rated_movie[order]
        for first in range(0, len(user_ids), 256):
            # Added up in this order, scores equal the model's own predictions to the last digit.
            scores = sum(np.outer(x, y) for x, y in zip(tastes[first : first + 256].T, traits.T))
            own = slice(*np.searchsorted(rated_user, [first, first + 256]))
            scores[rated_user[own] - first, rated_movie[own]] = -np.inf
            kth = np.partition(scores, -k, axis=1)[:, -k, None] if len(movie_ids) > k else -np.inf
            u, m = np.nonzero((scores >= kth) & (scores > -np.inf))
            order = np.lexsort((m, -scores[u, m], u))
            u, m = u[order], m[order]
            best = np.arange(len(u)) - np.searchsorted(u, u) < k
            u, m = u[best], m[best]
            found.append((user_ids[first + u], movie_ids[m], scores[u, m].astype("float64")))
    return pa.table([np.concatenate(x) for x in zip(*found)], ["user_id", "movie_id", "score"])


def best_unrated(users: DataFrame, movies: DataFrame, rated: DataFrame, k: int, user_block: int = 2048, movie_block: int = 16384) -> DataFrame:
    """(user_id, rank, movie_id, score): the `k` movies with the highest scores that a user has not rated.

    `users` and `movies` hold the factors of a model as (id, features), `rated` pairs of
    (user_id, movie_id) of them. Every user meets every movie, in blocks of about `user_block`
    by `movie_block`. A block leaves at most `k` movies for each user, however many they rated.
    """
    user_blocks = max(1, -(-users.count() // user_block))
    movie_blocks = max(1, -(-movies.count() // movie_block))
    part = lambda c, n: F.pmod(F.xxhash64(F.col(c).cast("long")), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    ids = lambda c: F.col(c).cast("array<long>")
    none = F.lit(None).cast("array<long>")
    factors = F.collect_list(F.struct("id", "features")).alias("x")
    u = users.groupBy(part("id", user_blocks).alias("user_part")).agg(factors).select(
        "user_part", every(movie_blocks).alias("movie_part"), ids("x.id").alias("user_ids"), none.alias("movie_ids"), F.flatten("x.features").alias("features")
    )
    m = movies.groupBy(part("id", movie_blocks).alias("movie_part")).agg(factors).select(
        every(user_blocks).alias("user_part"), "movie_part", none.alias("user_ids"), ids("x.id").alias("movie_ids"), F.flatten("x.features").alias("features")
    )
    pairs = rated.groupBy(part("user_id", user_blocks).alias("user_part"), part("movie_id", movie_blocks).alias("movie_part"))
    r = pairs.agg(F.collect_list(F.struct("user_id", "movie_id")).alias("x")).select(
        "user_part", "movie_part", ids("x.user_id").alias("user_ids"), ids("x.movie_id").alias("movie_ids"), F.lit(None).cast("array<float>").alias("features")
    )
    # So many parts, because blocks are small as data but long to score.
    blocks = u.unionByName(m).unionByName(r).repartition(user_blocks * movie_blocks, "user_part", "movie_part")
    found = blocks.groupBy("user_part", "movie_part").applyInArrow(lambda block: _best_in_block(block, k), "user_id long, movie_id long, score double")
    best = top_k_per_group(found, ["user_id"], [F.col("score").desc(), F.col("movie_id").asc()], k)
    return best.select("user_id", "rank", "movie_id", "score")


def movie_recommendations(ratings: DataFrame, k: int = 10, rank: int = 10, reg: float = 0.1, seed: int = 3) -> DataFrame:
    """(user_id, rank, movie_id, score): k movies a user has not rated, best first.

    An ALS matrix factorisation is fitted on the current valid ratings and scores
    every unrated movie. Users with fewer than k unrated movies get fewer rows.
    """
    from pyspark.ml.recommendation import ALS

    current = latest_ratings(ratings).select("user_id", "movie_id", "rating")
    als = ALS(
        userCol="user_id", itemCol="movie_id", ratingCol="rating", rank=rank, regParam=reg,
        seed=seed, coldStartStrategy="drop", nonnegative=True,
    )
    model = als.fit(current)
    return best_unrated(model.userFactors, model.itemFactors, current, k)


def run_movie_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return movie_recommendations(_ratings(spark, data_dir))


def score_rating_pairs(spark: SparkSession, model_path: str, pairs: DataFrame) -> DataFrame:
    """Score (user_id, movie_id) pairs with a model saved by `rating_predictor`.

    Unknown users or movies get a zero bias, so every pair gets a prediction
    in 0.5..5.0.
    """
    mu = spark.read.parquet(f"{model_path}/mean").first()[0]
    b_user = spark.read.parquet(f"{model_path}/user_bias")
    b_movie = spark.read.parquet(f"{model_path}/movie_bias")
    scored = pairs.join(b_user, "user_id", "left").join(b_movie, "movie_id", "left")
    raw = F.lit(mu) + F.coalesce("b_user", F.lit(0.0)) + F.coalesce("b_movie", F.lit(0.0))
    pred = F.least(F.lit(5.0), F.greatest(F.lit(0.5), raw))
    return scored.select(*pairs.columns, pred.alias("prediction"))
