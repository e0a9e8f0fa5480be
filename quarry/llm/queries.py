"""The operators applied to the tables of a folder, with digests in place of bulky columns."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import personal_data
from quarry.llm.decontamination import benchmark_overlaps
from quarry.llm.near_duplicates import near_duplicates
from quarry.llm.nearest import quantized, top_inner_products
from quarry.llm.packing import pack_documents
from quarry.llm.periodic_runs import collapse_periodic_runs
from quarry.llm.quality import score_quality
from quarry.llm.repeats import remove_repeated_passages
from quarry.llm.secrets import BASE, find_secrets, listed
from quarry.llm.sharding import assign_shards
from quarry.llm.toxicity import score_toxicity


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with the class of near-duplicates that it belongs to."""
    return near_duplicates(_table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens; the tokenizer's folder is in TOKENIZER_DIR."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(_table(spark, data_dir, "documents"), tokenizer).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without its passages of 35 words that occur elsewhere, as a digest of what is left."""
    return remove_repeated_passages(_table(spark, data_dir, "documents"), window=35).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256")
    )


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """For each text its periodic runs, the one with most copies of its period, and a digest of the collapsed text."""
    found = collapse_periodic_runs(docs)
    # Ordered by exponent, the largest first, then start and period.
    best = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("order"), r["start"], r["period"], r["length"])))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    found = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"), lines.alias("lines"), "kept")
    return found.select(
        "doc_id", "n_runs", "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.col("lines").cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("kept").cast("binary"), 256).alias("collapsed_sha256"),
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt evenly into 40 shards in a shuffled order."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16
    rows = _table(spark, data_dir, "documents").select("doc_id", size.alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return assign_shards(rows, shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors with the largest inner product for every hundredth vector."""
    vectors = quantized(_table(spark, data_dir, "embeddings"))
    return top_inner_products(vectors, vectors.filter("vec_id % 100 = 0"), k=10)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document that contains a benchmark item, with the extent of the overlap."""
    return benchmark_overlaps(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in each document; a document's source is its owner."""
    found = find_secrets(_table(spark, data_dir, "documents"), owner="source")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda span: span["kind"] == BASE.index(kind))).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, BASE), F.sha2(listed("base").cast("binary"), 256).alias("base_sha256"),
        listed("spans").alias("spans"), F.size("live").cast("long").alias("n_live"),
    )


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document, also identifiers that only the words around them give away."""
    found = personal_data.find_personal_data(_table(spark, data_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda span: span["kind"] == personal_data.KNOWN.index(kind))).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, personal_data.KNOWN), F.sha2(personal_data.listed("base").cast("binary"), 256).alias("base_sha256"),
        personal_data.listed("spans").alias("spans"),
    )


def _fold(n: int) -> Column:
    """Remainder of the id's checksum, which decides what learning may see."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def _judged(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality labels that learning may see."""
    return _table(spark, data_dir, "labels").filter(_fold(4) != 2).select("doc_id", F.col("quality").alias("label"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document, learned from three quarters of the labels."""
    scores = score_quality(_table(spark, data_dir, "documents"), quality_labels(spark, data_dir), ["doc_id"])
    return _judged(scores.withColumnRenamed("quality_score", "score"), _fold(4) == 2)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document; two thirds of the labels calibrate the scores."""
    labels = _table(spark, data_dir, "labels").filter(_fold(3) != 1).select("doc_id", F.col("toxic").alias("label"))
    return _judged(score_toxicity(_table(spark, data_dir, "documents"), labels), _fold(3) == 1)
