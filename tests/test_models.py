"""Near-duplicate files, rating prediction and recommendations on the test tables."""

import collections
import itertools
import random

import regex
from pyspark.sql import functions as F

from quarry.operators.rank import top_k_per_group
from quarry.plans import ratings


def _brute_pairs(lines, threshold=0.5):
    files = collections.defaultdict(list)
    for r in sorted(lines.select("file_name", "line_no", "value").collect(), key=lambda r: (r.file_name, r.line_no)):
        files[r.file_name] += [m.lower() for m in regex.findall(r"[\p{L}\p{N}_]+", r.value)]
    sets = {f: {tuple(s[i:i + 3]) for i in range(len(s) - 2)} for f, s in files.items() if len(s) >= 3}
    out = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= threshold:
            out[(a, b)] = j
    return out


def test_rating_predictor(spark, sf001):
    r = spark.read.parquet(f"{sf001}/ratings.parquet")
    out = ratings.rating_predictor(r).cache()
    current = ratings.latest_ratings(r)
    train = current.filter(F.col("rated_at") < ratings.TRAIN_BEFORE)
    test = current.filter(F.col("rated_at") >= ratings.TRAIN_BEFORE)
    test = test.join(train.select("user_id").distinct(), "user_id", "left_semi").join(
        train.select("movie_id").distinct(), "movie_id", "left_semi")
    assert {tuple(x) for x in out.select("user_id", "movie_id", "rating").collect()} == {
        tuple(x) for x in test.select("user_id", "movie_id", "rating").collect()}
    mu = train.select(F.avg("rating")).first()[0]
    m = out.select(
        F.sqrt(F.avg((F.col("rating") - F.col("prediction")) ** 2)), F.sqrt(F.avg((F.col("rating") - mu) ** 2)),
        F.min("prediction"), F.max("prediction"), F.count(F.col("prediction")), F.count(F.lit(1)),
    ).first()
    assert m[0] <= 1.05 * m[1]
    assert 0.5 <= m[2] and m[3] <= 5.0 and m[4] == m[5]


def test_recommendations_skip_rated_movies(spark, sf0001):
    r = spark.read.parquet(f"{sf0001}/ratings.parquet")
    out = ratings.movie_recommendations(r).cache()
    current = ratings.latest_ratings(r)
    assert out.join(current, ["user_id", "movie_id"]).count() == 0
    per_user = out.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.max("rank").alias("top")).collect()
    assert all(1 <= x.n <= 10 and x.top == x.n for x in per_user)
    assert len(per_user) == current.select("user_id").distinct().count()


def test_ratings_of_a_busy_user_add_no_candidates(spark, monkeypatch):
    rows = [(u, m, 0.5 + (u * m) % 10 / 2, 1) for u in range(4) for m in range(200) if u == 0 and m < 100 or (u + m) % 3 == 0]
    ranked = []
    monkeypatch.setattr(ratings, "top_k_per_group", lambda df, *args: ranked.append(df) or top_k_per_group(df, *args))
    out = ratings.movie_recommendations(spark.createDataFrame(rows, ratings.RATINGS_SCHEMA), k=3)
    assert out.count() == 12
    assert ranked[0].count() == 12


def test_best_unrated_movies_over_many_blocks(spark):
    rnd = random.Random(5)
    # Small whole numbers make many equal scores; one user has no taste at all.
    users = {u: [float(rnd.randrange(4)) for _ in range(3)] for u in range(1, 30)} | {0: [0.0] * 3}
    movies = {m: [float(rnd.randrange(4)) for _ in range(3)] for m in range(50)}
    rated = {(u, m) for u in users for m in movies if rnd.random() < 0.3 or u == 7 and m > 1 or u == 8}
    factors = lambda x: spark.createDataFrame(list(x.items()), "id int, features array<float>")
    found = ratings.best_unrated(factors(users), factors(movies), spark.createDataFrame(list(rated), "user_id long, movie_id long"), 4, 8, 9)
    want = set()
    for u, taste in users.items():
        scores = sorted((-sum(a * b for a, b in zip(taste, movies[m])), m) for m in movies if (u, m) not in rated)
        want |= {(u, i, m, -s) for i, (s, m) in enumerate(scores[:4], 1)}
    assert set(map(tuple, found.collect())) == want


def test_saved_rating_model_scores_new_pairs(spark, sf001, tmp_dir):
    r = spark.read.parquet(f"{sf001}/ratings.parquet")
    first = {(x.user_id, x.movie_id): x.prediction for x in ratings.rating_predictor(r, model_path=f"{tmp_dir}/m").collect()}
    pairs = spark.createDataFrame([(u, m) for u, m in first] + [(10**12, 1)], "user_id bigint, movie_id bigint")
    again = {(x.user_id, x.movie_id): x.prediction for x in ratings.score_rating_pairs(spark, f"{tmp_dir}/m", pairs).collect()}
    assert all(abs(again[k] - v) < 1e-12 for k, v in first.items())
    assert 0.5 <= again[(10**12, 1)] <= 5.0
