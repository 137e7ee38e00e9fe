"""Spans against plain patterns; all personal data and credentials here are made up for the test."""

from __future__ import annotations

import random
import re

import numpy as np

from feedpulse.llm import personal_data
from feedpulse.llm.boosting import BoostedTrees


def plain(text):
    out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()]
        total = sum(d if i % 2 == 0 else sum(map(int, str(2 * d))) for i, d in enumerate(reversed(digits)))
        if 16 <= len(digits) <= 19 and total % 10 == 0:
            out.append(("card", *m.span()))
    out += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return out


def test_usual_formats_match_the_patterns():
    rng = random.Random(5)
    bits = ["a@b.c", "@", ".", "x", "1", "255", "4111 1111 1111 1111", "+1 (5", "5) 55-5 55", " ", "-", "é", "0000.1.2.3", "@@", "a%b", "\n", "4" * 17, "..", ",", "٣"]
    for _ in range(4000):
        text = "".join(rng.choices(bits, k=rng.randint(0, 14)))
        assert personal_data.usual_formats(text) == plain(text), text


def test_trees_learn_an_interaction():
    rows = np.random.default_rng(1).random((800, 4))
    labels = ((rows[:, 0] > 0.5) != (rows[:, 2] > 0.3)).astype(float)
    trees = BoostedTrees().fit(rows[:600], labels[:600])
    assert ((trees.probability(rows[600:]) > 0.5) == labels[600:]).mean() > 0.93


def test_documents(spark):
    rng = random.Random(2)
    hexes = lambda n: "".join(rng.choices("0123456789abcdef", k=n))
    kinds = [lambda: f"mail{rng.randint(1, 99)}@host{rng.randint(1, 9)}.example.com", lambda: f"password={hexes(18)}", lambda: f'token = "{hexes(40)}"',
             lambda: f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}", lambda: f"{rng.randint(1, 255)}.7.{rng.randint(1, 255)}.9", lambda: "version 4.0"]
    rows = [(i, f"some words, {rng.choice(kinds)()} and more words é {rng.choice(kinds)()}.", 1) for i in range(600)]
    rows += [(900, None, 1), (900, "", 1), (901, "no data " * 50000, 1), (902, "9 " * 5000, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, usual int")
    got = personal_data.find(docs, personal_data.fit(docs)).collect()
    assert len(got) == len(rows)
    texts = {i: t for i, t, _ in rows if i < 900}
    found = wanted = right = 0
    for r in got:
        assert r.doc_id < 900 or not r.more
        if r.doc_id in texts:
            text = texts[r.doc_id]
            assert [tuple(s) for s in r.usual] == plain(text)
            secrets = {m.span(1) for m in re.finditer(r'(?:password=|token = ")(\w+)', text)}
            own = {(s.start, s.end) for s in r.more}
            found, wanted, right = found + len(own), wanted + len(secrets), right + len(own & secrets)
    assert right >= 0.97 * found and right >= 0.97 * wanted > 0
    assert personal_data.find(docs.limit(0), personal_data.fit(docs.limit(0))).count() == 0
