"""Corpus operators on small texts made up for the tests, odd rows included."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm.decontamination import benchmark_overlaps
from quarry.llm.near_duplicates import near_duplicates, without_near_duplicates
from quarry.llm.packing import END_ID, pack_documents
from quarry.llm.quality import score_quality
from quarry.llm.repeats import remove_repeated_passages
from quarry.llm.secrets import PATTERNS, find_secrets, mask_secrets
from quarry.llm.toxicity import sampled_texts, score_toxicity

SCHEMA = "doc_id long, text string, lang string, source string, node long, chunk string, score double"


def words(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abdeiklmnorstu") for _ in range(pick.randint(2, 8))) for _ in range(n))


def table(spark, texts):
    """Rows with extra columns that are named like columns inside the operators."""
    return spark.createDataFrame([(i, t, "en", f"s{(i or 0) % 7}", 1, "x", 0.5) for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def odd_texts():
    long = words(1, 60_000)
    return [(1, None), (2, ""), (3, " \n\t"), (4, "word"), (5, long), (5, long), (6, long), (7, words(2, 300)), (8, words(2, 300)), (9, "é ü 漢字 😀" * 40), (None, words(3, 50)), (None, None)]


def test_repeats_match_brute_force(spark, odd_texts):
    shared = words(9, 50)
    texts = [*odd_texts, (20, words(4, 80) + " " + shared + " " + words(5, 20)), (21, shared.replace(" ", "\n\n")), (22, "a b c " * 40), (23, words(6, 34)), (24, words(6, 34))]
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in texts]
    windows = Counter(tuple(w[i : i + 35]) for w in split for i in range(len(w) - 34))
    want = Counter()
    for (doc_id, _), w in zip(texts, split):
        gone = {i + k for i in range(len(w) - 34) if windows[tuple(w[i : i + 35])] > 1 for k in range(35)}
        want[doc_id, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)] += 1
    assert Counter(map(tuple, remove_repeated_passages(table(spark, texts)).collect())) == want


def test_packing_round_trip(spark, odd_texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*odd_texts, (30, "Don't  it'S 12½ x y\u0085z \x1c é İstanbul ΟΔΟΣ ｆｕｌｌ")]
    pieces = pack_documents(table(spark, texts).repartition(2), path).collect()
    tokenizer = Tokenizer.from_file(path)
    want = Counter()
    for _, text in texts:
        want.update([*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID])
    assert Counter(int(i) for p in pieces for i in np.frombuffer(p.ids, "<u4")) == want
    single = {p.start: p.ids for p in pieces if p.doc_id == 30}
    assert np.frombuffer(b"".join(single[k] for k in sorted(single)), "<u4").tolist() == [*tokenizer.encode(texts[-1][1], add_special_tokens=False).ids, END_ID]
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 4096
    assert sum(sum(n for _, n in own) < 4096 for own in sequences.values()) <= 2


def edited(text: str, every: int) -> str:
    return " ".join("changed" if i % every == every - 1 else w for i, w in enumerate(text.split()))


def test_near_duplicates(spark, odd_texts):
    base = words(40, 400)
    texts = [*odd_texts, (40, base), (41, edited(base, 25)), (42, edited(base, 40)), (43, edited(base, 3)), (44, base + " " + words(41, 390))]
    found = near_duplicates(table(spark, texts)).collect()
    assert len(found) == len(texts)
    classes = {r.doc_id: r.class_id for r in found if r.doc_id is not None}
    assert classes[40] == classes[41] == classes[42] == 40
    assert classes[5] == classes[6] == 5 and classes[7] == classes[8] == 7
    assert len({classes[i] for i in (1, 2, 3, 4, 5, 7, 9, 40, 43, 44)}) == 10
    kept = without_near_duplicates(table(spark, texts)).select("doc_id", "text").collect()
    assert sorted((r.doc_id for r in kept if r.doc_id is not None)) == [1, 2, 3, 4, 5, 7, 9, 40, 43, 44]


def test_large_group_of_near_copies_is_one_class(spark):
    base = words(50, 200).split()
    texts = [(i, " ".join([*base[: i % 190], f"new{i}", *base[i % 190 + 1 :]])) for i in range(500)]
    assert near_duplicates(table(spark, texts)).select("class_id").distinct().count() == 1


def replaced(text: str, n: int, seed: int) -> str:
    """The text with `n` scattered words replaced by new ones."""
    out = text.split()
    for i in random.Random(seed).sample(range(len(out)), n):
        out[i] = f"new{seed}x{i}"
    return " ".join(out)


@pytest.mark.parametrize("share", [0.1, 0.15, 0.2])
def test_near_duplicates_with_scattered_edits_are_found(spark, share):
    sizes = [10, 15, 40, 60, 75, 200, 400] * 12
    texts = [(i, words(1000 + i, n)) for i, n in enumerate(sizes)]
    copies = [(1000 + i, replaced(t, int(sizes[i] * share + 1e-9), i)) for i, t in texts]
    classes = {r.doc_id: r.class_id for r in near_duplicates(table(spark, texts + copies)).collect()}
    assert len({classes[i] for i, _ in texts}) == len(texts)
    assert sum(classes[1000 + i] == i for i, _ in texts) >= 0.95 * len(texts)


def test_copies_with_edits_of_their_own_join_through_the_original(spark):
    base = words(51, 200)
    texts = [(0, base), *((i, replaced(base, 26, i)) for i in range(1, 300))]
    assert near_duplicates(table(spark, texts)).select("class_id").distinct().count() == 1


def test_benchmark_overlaps_tolerate_replaced_words(spark, odd_texts):
    items = [(1, words(60, 40)), (2, words(61, 20)), (3, "too short"), (4, None), (5, words(62, 30))]
    texts = [*odd_texts, (60, words(63, 50) + " " + items[0][1].upper() + ". " + words(64, 9)), (61, edited(items[0][1], 13)), (62, edited(items[1][1], 2)), (63, items[1][1]), (64, "too short")]
    bench = spark.createDataFrame([(*r, 0) for r in items], "item_id long, text string, doc_id long")
    found = {(r.doc_id, r.item_id): r for r in benchmark_overlaps(table(spark, texts), bench).collect()}
    assert set(found) == {(60, 1), (61, 1), (63, 2)}
    assert (found[60, 1].first_word, found[60, 1].n_words, found[60, 1].n_equal) == (50, 40, 40)


def test_benchmark_overlaps_compare_all_words_around_a_hit(spark):
    items = [(i, words(2000 + i, 50)) for i in range(60)]
    item = words(2100, 56).split()
    # The first 32 words alone are an overlap; the last 8 would only dilute it.
    split = " ".join([*item[:32], *words(2101, 16).split(), *item[-8:]])
    texts = [*((i, words(2200 + i, 20) + " " + replaced(t, 10, i)) for i, t in items), (100, split), (101, " ".join(item[20:]))]
    bench = spark.createDataFrame([*items, (100, " ".join(item))], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in benchmark_overlaps(table(spark, texts), bench).collect()}
    assert set(found) == {(i, i) for i in range(60)} | {(100, 100), (101, 100)}
    assert (found[100, 100].first_word, found[100, 100].n_words, found[100, 100].n_equal) == (0, 32, 32)
    assert (found[101, 100].first_word, found[101, 100].n_words, found[101, 100].n_equal) == (0, 36, 36)


def test_secrets_match_regular_expressions(spark, odd_texts):
    # Credentials made up for the test.
    live, example = "Zk3" + "q9Xw" * 6, "0123456789abcdef" * 2
    texts = [*odd_texts, (70, f"é😀 password = '{live}' and token=short secret=secret: abcdefghijk"), (71, "AKIA" + "Q7" * 8 + " AKIA12"), *((80 + i, f"api_key: {example} {i}") for i in range(7))]
    docs = table(spark, texts).withColumn("owner", F.col("source"))
    found = {r.doc_id: r for r in find_secrets(docs).collect()}
    kinds = list(PATTERNS)
    for doc_id, text in texts:
        if doc_id and doc_id >= 70:
            want = []
            for m in re.finditer(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text):
                want += [(m.start(), "assign", m.end())] * (len(m[1]) >= 8)
            want += [(m.start(), "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
            want += [(m.start(), "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
            assert [(s.start, kinds[s.kind], s.end) for s in found[doc_id].base] == sorted(want, key=lambda s: (s[0], kinds.index(s[1])))
    assert found[70].live and found[71].live and not found[80].live and not found[1].spans
    masked = {r.doc_id: r.text for r in mask_secrets(docs).collect() if r.doc_id}
    assert live not in masked[70] and masked[70].startswith("é😀 [secret]") and example in masked[80] and masked[1] is None
    assert hashlib.sha256(masked[5].encode()).digest() == hashlib.sha256(texts[4][1].encode()).digest()


def test_quality_separates_held_out_texts(spark, odd_texts):
    good, bad = [(i, words(i, 80)) for i in range(100, 220)], [(i, words(i, 80).replace(" ", "%%% ")) for i in range(220, 340)]
    docs = table(spark, [*odd_texts, *good, *bad])
    labels = spark.createDataFrame([(i, int(i < 220)) for i in range(100, 340) if i % 3] + [(1, None), (101, 1)], "doc_id long, label int")
    scores = {r.doc_id: r.quality_score for r in score_quality(docs, labels, ["doc_id", "chunk"]).collect()}
    held = [(scores[i] > 0.5) == (i < 220) for i in range(100, 340) if i % 3 == 0]
    assert sum(held) >= 0.95 * len(held)
    assert all(0 <= s <= 1 for s in scores.values()) and scores[1] == scores[2]


def test_toxicity_separates_held_out_texts(spark, odd_texts):
    insults = ["idiot", "scum", "moron", "trash", "stupid", "loser"]  # Insults for made-up texts.
    toxic = [(i, words(i, 60) + " " + " ".join(random.Random(i).sample(insults, 3))) for i in range(100, 180)]
    docs = table(spark, [*odd_texts, *toxic, *((i, words(i, 60)) for i in range(180, 500))])
    labels = spark.createDataFrame([(i, int(i < 180)) for i in range(100, 500) if i % 3], "doc_id long, label int")
    scores = {r.doc_id: r.score for r in score_toxicity(docs, labels).collect()}
    held = [(scores[i] > 0.5) == (i < 180) for i in range(100, 500) if i % 3 == 0]
    assert sum(held) >= 0.95 * len(held)
    assert all(0 <= s <= 1 for s in scores.values()) and scores[1] == scores[2] < 0.5


def test_toxicity_sample_has_no_nulls_and_no_copies(spark):
    texts = [(i, None) for i in range(50)] + [(i, f"text {i % 40}") for i in range(200)]
    assert len({r.text for r in sampled_texts(table(spark, texts), 30).collect()} - {None}) == sampled_texts(table(spark, texts), 30).count() == 30
    assert sampled_texts(table(spark, texts), 100).count() == 40


def test_empty_tables(spark):
    docs = table(spark, []).withColumn("owner", F.col("source"))
    labels = spark.createDataFrame([], "doc_id long, label int")
    bench = spark.createDataFrame([], "item_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    results = [
        remove_repeated_passages(docs), pack_documents(docs, path), near_duplicates(docs), benchmark_overlaps(docs, bench), find_secrets(docs),
        mask_secrets(docs), score_quality(docs, labels, ["doc_id"]), score_toxicity(docs, labels),
    ]
    assert [r.count() for r in results] == [0] * len(results)
    one = table(spark, [(1, "some text")])
    assert score_quality(one, labels, ["doc_id"]).first().quality_score == 0.5
    assert 0 <= score_toxicity(one, labels).first().score < 0.5
