"""Searches in an indexed archive find what reading every line finds."""

import regex

from quarry.plans import archive


def test_case_is_folded_character_by_character(spark, tmp_dir):
    values = ["ΟΔΟΣ", "οδος", "οδοσ.", "STRASSE", "Straße", "STRAẞE", "ıi", "İ", "K9", "😀😀b", "", None]
    archive.write_text_index(spark.createDataFrame([(i << 20, "f", i, v) for i, v in enumerate(values)], "line_id long, file_name string, line_no int, value string"), tmp_dir)
    found = lambda s: {r.line_no for r in archive.search_text(spark, tmp_dir, [s]).collect()}
    assert found("οδοσ") == found("ΟΔΟΣ") == {0, 1, 2}
    assert found("straße") == {4, 5} and found("ss") == {3}
    assert found("I") == {6} and found("ı") == {6} and found("İ") == {7}
    assert found("K9") == {8} and found("😀B") == {9}


def test_only_candidate_blocks_are_compared(spark, tmp_dir):
    rows = [(i, "f", i, "needle" if i == 30_000 else f"straw {i}") for i in range(40_000)]
    archive.write_text_index(spark.createDataFrame(rows, "line_id long, file_name string, line_no int, value string"), tmp_dir)
    blocks = archive.candidate_blocks(spark.read.parquet(f"{tmp_dir}/grams"), "NEEDLE")
    assert [r.block for r in blocks.collect()] == [30_000 >> archive.BLOCK_BITS]
    hits = archive.search_text(spark, tmp_dir, ["NEEDLE"])
    assert [r.line_id for r in hits.collect()] == [30_000]
    assert "GreaterThanOrEqual(line_id,28672), LessThanOrEqual(line_id,32767)" in hits._jdf.queryExecution().toString()
