"""Each stage of the corpus pipeline on odd rows and clashing column names; texts and credentials are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_documents import edited, words

SCHEMA = "doc_id {0}, text string, lang string, source string, n_chars bigint, quality_score double, owner string, node long, item_id long, class_id long, entry string, live int"


@pytest.fixture()
def folder(spark, tmp_dir):
    spark.createDataFrame([(i, int(i < 150), 0) for i in range(100, 200) if i % 3] + [(100, None, None)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_dir}/labels.parquet")
    spark.createDataFrame([(1, words(900, 40)), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    return tmp_dir


def documents(spark, texts, id_type="long"):
    kind = str if id_type == "string" else int
    rows = [(None if i is None else kind(i), t, "en", f"s{n % 3}", len(t or ""), 0.1, "me", 1, 2, 3, "x", 4) for n, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA.format(id_type))


ODD = [(1, None), (2, ""), (3, "one"), (None, words(800, 30)), (None, None), (4, words(801, 30_000))]


def test_quality_stage(spark, folder):
    texts = [(i, words(i, 80)) for i in range(100, 150)] + [(i, words(i, 80).replace(" ", "%%% ")) for i in range(150, 200)]
    docs = documents(spark, texts + ODD)
    kept = corpus_pipeline.drop_low_quality(spark, docs, folder)
    ids = [r.doc_id for r in kept.select("doc_id").collect()]
    assert kept.columns == docs.columns and {i for i in range(100, 150)} <= set(ids) and not set(range(150, 200)) & set(ids)


@pytest.mark.parametrize("id_type", ["long", "string"])
def test_near_duplicate_stage(spark, folder, id_type):
    base = words(810, 100)
    docs = documents(spark, [(10, base), (11, edited(base, 20)), (12, base), (12, base), (13, words(811, 100)), *ODD], id_type)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    ids = sorted((str(r.doc_id) for r in kept.select("doc_id").collect()))
    assert kept.columns == docs.columns and ids == sorted(["10", "13", "1", "2", "3", "4", "None", "None"])


def test_leak_stage_goes_by_text(spark, folder):
    leak = words(812, 20) + " " + words(900, 40)
    docs = documents(spark, [(None, leak), (20, leak), (20, words(813, 60)), *ODD])
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, folder)
    assert kept.columns == docs.columns and kept.count() == 1 + len(ODD) and kept.filter(F.col("text") == leak).isEmpty()


def test_secret_stage(spark, folder):
    key = "Zk3" + "q9Xw" * 6
    docs = documents(spark, [(30, f"é password = {key} end"), (30, "clean"), *ODD])
    masked = corpus_pipeline.mask_live_secrets(spark, docs, folder)
    texts = {r.text: r.n_chars for r in masked.collect()}
    assert masked.columns == docs.columns and masked.count() == docs.count()
    assert texts["é [secret] end"] == 14 and "clean" in texts and not any(key in (t or "") for t in texts)


def test_whole_run_and_empty_table(spark, folder):
    texts = [(i, words(i, 80)) for i in range(100, 150)] + [(i, words(i, 80).replace(" ", "%%% ")) for i in range(150, 200)]
    documents(spark, texts + ODD).write.parquet(f"{folder}/documents.parquet")
    pieces = corpus_pipeline.run(spark, folder)
    assert {i for i in range(100, 150)} <= {r.doc_id for r in pieces.select("doc_id").collect()}
    empty = documents(spark, [])
    assert all(stage(spark, empty, folder).count() == 0 for _, stage in corpus_pipeline.STAGES)
    assert os.environ["TOKENIZER_DIR"]
