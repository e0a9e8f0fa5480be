"""Turn raw documents into packed training sequences, stage by stage.

Every stage reads what the one before it wrote, takes documents (doc_id, text, source,
n_chars, ...) and, but for the last, returns all their columns, whatever their names. Ids
may be null or repeated; texts may be null, empty or very long; an empty table stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.decontamination import benchmark_overlaps
from quarry.llm.near_duplicates import without_near_duplicates
from quarry.llm.packing import pack_documents
from quarry.llm.quality import score_quality
from quarry.llm.queries import quality_labels
from quarry.llm.secrets import mask_secrets
from quarry.workspace import scratch_path

#: Documents below this quality score are rejected.
LEAST_QUALITY = 0.5


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; null and empty texts all share one score, repeated rows too."""
    scored = score_quality(docs, quality_labels(spark, data_dir), docs.columns, name="__quality")
    return scored.filter(F.col("__quality") >= LEAST_QUALITY).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id; of repeated rows one stays, a null text per id."""
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item; texts decide, so repeated or null ids don't matter, and null texts stay."""
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    leaks = benchmark_overlaps(texts, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    marked = docs.withColumn("__text", F.xxhash64("text"))
    return marked.join(leaks.select(F.col("doc_id").alias("__text")).distinct(), "__text", "left_anti").select(*docs.columns)


def mask_live_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with credentials that look live masked in their texts; a document's source is its owner."""
    masked = mask_secrets(docs, owner="source").withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces with their places in sequences of 4096 tokens; the tokenizer's folder is in TOKENIZER_DIR."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", mask_live_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written to the shared scratch folder and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        path = scratch_path(spark, stage.__name__)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
