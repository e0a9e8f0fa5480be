"""Answer the searches that visitors typed on the site from a collection of text files.

The `run_*` function takes a folder holding `access_log.parquet` and `text_lines.parquet`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import tokenize
from quarry.operators.rank import top_k_per_group
from quarry.plans.text import _SQL_TOKENS
from quarry.plans.weblog import _SQL_REQUESTS, distinct_requests
from quarry.sources.readers import read_table

#: How fast further occurrences of a word stop to matter, and how much a file's length counts (the usual BM25 values).
SATURATION = 1.2
LENGTH_SHARE = 0.75
_PARAMETER = r"(?:^|&)q(?:=([^&]*))?(?:&|$)"


def decoded(value: Column) -> Column:
    """A query value with `+` as space and percent escapes as UTF-8; NULL if an escape is invalid."""
    text = F.when(~value.rlike("%(?![0-9A-Fa-f]{2})"), F.try_url_decode(value))
    broken = F.contains(text, F.lit("\ufffd")) & ~value.rlike("(?i)%EF%BF%BD|\ufffd")
    return F.when(~broken, text)


def searched_phrases(logs: DataFrame) -> DataFrame:
    """(phrase, searches): what visitors searched for, and how often."""
    found = distinct_requests(logs, "path", "query").filter((F.col("path") == "/search") & F.col("query").rlike(_PARAMETER))
    phrases = found.select(decoded(F.regexp_extract("query", _PARAMETER, 1)).alias("phrase")).filter("phrase is not null")
    return phrases.groupBy("phrase").agg(F.count(F.lit(1)).alias("searches"))


def best_files(words: DataFrame, lines: DataFrame, k: int) -> DataFrame:
    """(words, rank, file_name, score): the k files of highest BM25 score for each array of distinct words.

    Only searched words are counted per file. Equal scores are ordered by file name.
    """
    tokens = lines.select("file_name", tokenize("value").alias("tokens")).filter(F.size("tokens") > 0)
    sizes = tokens.groupBy("file_name").agg(F.sum(F.size("tokens")).alias("size"))
    wanted = words.select("words", F.explode("words").alias("word"))
    counts = tokens.select("file_name", F.explode("tokens").alias("word")).join(wanted.select("word").distinct(), "word", "left_semi")
    counts = counts.groupBy("file_name", "word").agg(F.count(F.lit(1)).alias("tf"))
    files = counts.groupBy("word").agg(F.count("tf").alias("df"))
    n, mean_size = sizes.select(F.count("size")).scalar(), sizes.select(F.avg("size")).scalar()
    rarity = F.log(1 + (n - F.col("df") + 0.5) / (F.col("df") + 0.5))
    damping = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("size") / mean_size)
    weights = counts.join(files, "word").join(sizes, "file_name").select("file_name", "word", (rarity * (SATURATION + 1) * F.col("tf") / (F.col("tf") + damping)).alias("weight"))
    # Weights are added in the order of the words, so that equal files get exactly equal scores.
    parts = F.array_sort(F.collect_list(F.struct("word", "weight")))
    scores = wanted.join(weights, "word").groupBy("words", "file_name").agg(F.aggregate(parts, F.lit(0.0), lambda s, part: s + part["weight"]).alias("score"))
    return top_k_per_group(scores, ["words"], [F.col("score").desc(), F.col("file_name").asc()], k)


def site_search_results(logs: DataFrame, lines: DataFrame, k: int = 10) -> DataFrame:
    """(phrase, searches, rank, file_name, score): the k most relevant files for every searched phrase.

    A phrase that no file answers has one row with rank 0. Phrases of the same words are answered once.
    """
    phrases = searched_phrases(logs).withColumn("words", F.array_sort(F.array_distinct(tokenize("phrase"))))
    best = best_files(phrases.select("words").distinct(), lines, k)
    return phrases.join(best, "words", "left").select("phrase", "searches", F.coalesce("rank", F.lit(0)).alias("rank"), "file_name", "score")


def run_site_search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return site_search_results(read_table(spark, data_dir, "access_log"), read_table(spark, data_dir, "text_lines"))


# Phrases with invalid escapes are left out by a test of their own; url_decode keeps them unchanged.
SITE_SEARCH_RESULTS_SQL = rf"""
WITH q AS (SELECT regexp_extract(query, '(?:^|&)q(?:=([^&]*))?(?:&|$)', 1) AS raw FROM {_SQL_REQUESTS}
           WHERE path = '/search' AND regexp_matches(query, '(?:^|&)q(?:=([^&]*))?(?:&|$)')),
p AS (SELECT url_decode(replace(raw, '+', ' ')) AS value, count(*)::BIGINT AS searches FROM q
      WHERE NOT regexp_matches(regexp_replace(raw, '%[0-9A-Fa-f][0-9A-Fa-f]', '', 'g'), '%') GROUP BY 1),
w AS (SELECT value AS phrase, unnest(list_distinct({_SQL_TOKENS})) AS word FROM p),
c AS (SELECT file_name, word, count(*) AS tf FROM (SELECT file_name, unnest({_SQL_TOKENS}) AS word FROM text_lines) GROUP BY ALL),
l AS (SELECT file_name, sum(tf) AS size FROM c GROUP BY ALL),
d AS (SELECT word, count(*) AS df FROM c GROUP BY ALL),
a AS (SELECT count(*) AS n, avg(size) AS mean_size FROM l),
s AS (SELECT phrase, file_name, sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * size / mean_size)) ORDER BY word) AS score
      FROM w JOIN c USING (word) JOIN d USING (word) JOIN l USING (file_name), a GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY phrase ORDER BY score DESC, file_name) AS rank FROM s)
SELECT p.value AS phrase, searches, coalesce(rank, 0)::INTEGER AS rank, file_name, score
FROM p LEFT JOIN (SELECT * FROM r WHERE rank <= 10) r ON p.value = r.phrase
"""
