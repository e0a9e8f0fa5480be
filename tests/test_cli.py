"""The command-line jobs read files and write files.

Every file written here is made up for the tests.
"""

import glob
import os

import pytest

from quarry import cli


def _write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("\n".join(lines) + "\n")


def _read_all(folder, pattern="part-*"):
    out = []
    for p in sorted(glob.glob(os.path.join(folder, pattern))):
        with open(p, encoding="utf-8", newline="") as f:
            out += f.read().splitlines()
    return out


def test_usage_errors_exit_non_zero():
    with pytest.raises(SystemExit) as e:
        cli.main(["grep_word", "only-a-word"])
    assert e.value.code != 0
    with pytest.raises(SystemExit) as e:
        cli.main([])
    assert e.value.code != 0


def test_grep_word_and_overwrite(spark, tmp_dir):
    _write(f"{tmp_dir}/in/a.txt", ["Waiting for the tide", "before the fortune"])
    _write(f"{tmp_dir}/in/b.txt", ["FOR sale"])
    assert cli.main(["grep_word", "for", f"{tmp_dir}/in", f"{tmp_dir}/out"]) == 0
    assert sorted(_read_all(f"{tmp_dir}/out")) == ["FOR sale", "Waiting for the tide"]
    with pytest.raises(Exception):
        cli.main(["grep_word", "for", f"{tmp_dir}/in", f"{tmp_dir}/out"])
    assert cli.main(["grep_word", "tide", f"{tmp_dir}/in", f"{tmp_dir}/out", "--overwrite"]) == 0
    assert _read_all(f"{tmp_dir}/out") == ["Waiting for the tide"]


def test_top_urls_writes_one_ordered_file(spark, tmp_dir):
    log = [
        '1.1.1.1 - - [01/Mar/2024:10:00:00 +0000] "GET /b HTTP/1.1" 200 1',
        '1.1.1.1 - - [01/Mar/2024:10:00:00 +0000] "GET /a HTTP/1.1" 200 1',
        '1.1.1.1 - - [01/Mar/2024:10:00:00 +0000] "GET /b?x HTTP/1.1" 200 1',
    ]
    _write(f"{tmp_dir}/logs/x.log", log)
    cli.main(["top_urls", f"{tmp_dir}/logs/*.log", f"{tmp_dir}/top"])
    files = glob.glob(f"{tmp_dir}/top/part-*")
    assert len(files) == 1
    assert _read_all(f"{tmp_dir}/top") == ["/b 2", "/a 1"]


def test_class_mean_mass_quotes_keys(spark, tmp_dir):
    _write(f"{tmp_dir}/m/a.csv", [
        "name;id;nametype;recclass;mass (g);fall;year;reclat;reclong;GeoLocation",
        'a;1;Valid;"Iron, IIAB";10;Fell;1900;1;1;(1, 1)',
        "b;2;Valid;L6;;Fell;1900;1;1;(1, 1)",
        "c;3;Valid;L6;4;Fell;1900;1;1;(1, 1)",
    ])
    cli.main(["class_mean_mass", f"{tmp_dir}/m", f"{tmp_dir}/out"])
    assert _read_all(f"{tmp_dir}/out") == ['"Iron, IIAB" 10.0 1', "L6 4.0 1"]


def test_batches_merge_once_in_any_order(spark, tmp_dir):
    header = "user_id,movie_id,rating,rated_at"
    _write(f"{tmp_dir}/b1/r.csv", [header, "1,1,3.0,10", "1,2,4.0,10"])
    _write(f"{tmp_dir}/b2/r.csv", [header, "1,1,2.0,20", "1,2,5.0,5", "2,1,9.0,1"])
    for order in (["b1", "b2", "b2"], ["b2", "b1"]):
        table = f"{tmp_dir}/latest-{order[0]}"
        for b in order:
            cli.main(["upsert_latest_ratings", f"{tmp_dir}/{b}", table, b])
        from quarry.plans.ratings import current_ratings_table

        stored = current_ratings_table(spark, table)
        assert {tuple(r) for r in stored.current().collect()} == {(1, 1, 2.0, 20), (1, 2, 4.0, 10)}
        assert stored.applied() == {"b1", "b2"}


def test_numbered_lines_across_splits(spark, tmp_dir):
    from quarry.sources.readers import read_numbered_lines

    want = {}
    for f in range(3):
        lines = [f"file{f} line {i} " + "x" * (i * 7 % 90) + ("\r" if f == 1 else "") for i in range(1, 4001 + 900 * f)]
        _write(f"{tmp_dir}/nl/f{f}.txt", lines)
        want.update({(f"f{f}.txt", i + 1): v for i, v in enumerate(lines)})
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "40000")
        df = read_numbered_lines(spark, f"{tmp_dir}/nl")
        got = {(r.file_name.rsplit("/", 1)[-1], r.line_no): r.value for r in df.collect()}
        assert spark.read.text(f"{tmp_dir}/nl").rdd.getNumPartitions() > 3
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == want
