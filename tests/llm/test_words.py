"""Periodic runs and spelling variants against brute force, on small texts made up for the tests."""

import random
import re
from collections import Counter

import pytest

from quarry.llm.periodic_runs import collapse_periodic_runs
from quarry.llm.spelling import spelling_variants
from tests.llm.test_documents import odd_texts, table, words

__all__ = ["odd_texts"]


def all_runs(own: list[str]) -> list[tuple[int, int, int]]:
    """Every maximal stretch of at least four periods and six words, by trying all periods."""
    found = {}
    for period in range(1, len(own) // 4 + 1):
        start = 0
        for end in range(period, len(own) + 1):
            if end == len(own) or own[end] != own[end - period]:
                if end - start >= max(6, 4 * period):
                    found.setdefault((start, end - start), period)
                start = end - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def without_copies(own: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(own) if i not in gone)


def test_periodic_runs_match_brute_force(spark, odd_texts):
    pick = random.Random(7)
    texts = [(i, t if len(t or "") < 10_000 else t[:3000]) for i, t in odd_texts]
    texts += [(100 + i, " ".join(pick.choice("ab" if i % 2 else "abc") for _ in range(pick.randint(1, 90)))) for i in range(120)]
    for i in range(40):
        unit = [pick.choice("xyz") for _ in range(pick.randint(1, 12))]
        texts.append((300 + i, " ".join([*"pqr"[: i % 4], *(unit * 9)[: pick.randint(6, 9 * len(unit))], *"rst"[: i % 3], *unit * 4])))
    found = collapse_periodic_runs(table(spark, texts)).collect()
    want = Counter()
    for doc_id, text in texts:
        own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = all_runs(own)
        want[doc_id, len(own), tuple(runs), without_copies(own, runs)] += 1
    assert Counter((r.doc_id, r.n_words, tuple(map(tuple, r.runs)), r.kept) for r in found) == want


def test_long_periodic_text_is_one_run(spark):
    text = " ".join([*words(70, 5000).split()] * 8)
    found = collapse_periodic_runs(table(spark, [(1, text), (2, "la " * 100_000)])).collect()
    assert {r.doc_id: [tuple(x) for x in r.runs] for r in found} == {1: [(0, 40_000, 5000)], 2: [(0, 100_000, 1)]}


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def variants(texts: list[str | None]) -> set[tuple]:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    others = {w: [v for v in counts if near(w, v)] for w in counts}
    form = {}
    for w, own in others.items():
        best = min(own, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    found = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        found.add((w, form[w], root, counts[w], len(others[w]), form[w] and counts[form[w]]))
    return found


@pytest.mark.parametrize("block", [3, 1024])
def test_spelling_variants_match_brute_force(spark, odd_texts, monkeypatch, block):
    monkeypatch.setattr("quarry.llm.spelling.BLOCK", block)
    pick = random.Random(11)
    texts = [t and t[:3000] for _, t in odd_texts]
    for letters, sizes in (("ab", (4, 5, 6, 7)), ("éabC", (5, 6)), ("abcdefgh", (9, 13, 30))):
        base = ["".join(pick.choice(letters) for _ in range(pick.choice(sizes))) for _ in range(40)]
        base += [w[:i] + w[i + 1 :] for w in base for i in [pick.randrange(len(w))]]
        texts += [" ".join(pick.choices(base, weights=[pick.random() ** 4 for _ in base], k=600)) for _ in range(3)]
    found = spelling_variants(table(spark, list(enumerate(texts)))).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == variants(texts)


def test_no_words_no_variants(spark):
    assert spelling_variants(table(spark, [(1, None), (2, "")])).count() == 0
    assert collapse_periodic_runs(table(spark, [])).count() == 0
