"""Personal data in small texts; all persons, numbers and addresses are made up for the tests."""

import re

from quarry.llm.personal_data import KNOWN, PATTERNS, find_personal_data
from tests.llm.test_documents import odd_texts, table, words

__all__ = ["odd_texts"]


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def known_spans(text: str | None) -> list[tuple[int, int, int]]:
    number = lambda s: re.sub("[^0-9]", "", s)
    forms = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(x) <= 255 for x in s.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(number(s)) <= 19 and luhn(number(s))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(number(s)) <= 15),
    ]
    return [(kind, m.start(), m.end()) for kind, (form, valid) in enumerate(forms) for m in re.finditer(form, text or "") if valid(m[0])]


def test_known_forms_match_regular_expressions(spark, odd_texts):
    texts = [
        *odd_texts,
        (10, "é😀 a.b+c@mail.example.com_x@d.example, @no a@b ..@x.y- a@b.c@d.e"),
        (11, "1.2.3.4.5.6.7.8 256.1.1.1 0010.000255.0.1 1.2.3 ١.٢.٣.٤"),
        (12, "4111 1111-1111 1111 4111111111111112 0000000000000 4111  1111 1111 1111 5555555555554444-1"),
        (13, "+1 (407) 555-7710. +49 30 1234 +1+49301234567 + 1234567890 +12 345 678 901 234 567"),
        (14, "7" * 5000), (15, "a" * 5000 + "@"), (16, "a@b" + ".c" * 50_000), (17, "+1" + " " * 50_000), (18, "1.2.3.4 a@b.cd " * 5000),
    ]
    found = find_personal_data(table(spark, texts)).collect()
    assert len(found) == len(texts)
    want = {i: known_spans(t) for i, t in texts if i}
    assert {r.doc_id: [tuple(s) for s in r.base] for r in found if r.doc_id} == want


def test_identifiers_are_found_by_the_words_around_them(spark):
    cards = ["4111111111111111", "5555555555554444", "4012888888881881", "4222222222222"]
    texts = [(i, f"{words(i, 30)} Reach member no: {c} {words(90 + i, 9)}") for i, c in enumerate(cards)]
    texts += [(10, f"member no: KX-204817 {words(10, 20)}"), *((20 + i, f"{words(20 + i, 20)} passport of KX-204817 {'abc'[i]} x") for i in range(1))]
    # Found by its label above, the code proves no other words alone.
    texts += [(30 + i, f"{words(30 + i, 20)} in the year {20_240 + i} {words(i, 5)}") for i in range(8)] + [(40, "in the year 4111111111111111")]
    found = {r.doc_id: r for r in find_personal_data(table(spark, texts)).collect()}
    more = {i: [texts_of[i][s.start : s.end] for s in r.spans if s.kind == len(KNOWN)] for texts_of in [dict(texts)] for i, r in found.items()}
    assert {i: v for i, v in more.items() if v} == {10: ["KX-204817"], 20: ["KX-204817"]}
    assert list(PATTERNS)[len(KNOWN)] == "context"


def test_discovery_goes_on_from_what_it_found(spark):
    cards = ["4111111111111111", "5555555555554444", "4012888888881881", "4222222222222"]
    codes = [f"AB-{n}" for n in (10_482, 20_931, 39_284, 48_120)]
    texts = [(i, f"account: {v}") for i, v in enumerate(cards * 3 + codes[:3])] + [(50 + i, f"holder of {v} and") for i, v in enumerate(codes)]
    found = {r.doc_id: r for r in find_personal_data(table(spark, texts), least_share=0.5).collect()}
    assert all(len(found[50 + i].spans) == 1 for i in range(4))
    assert not find_personal_data(table(spark, [])).count()
