"""Benchmark spans against a brute-force search over small rows."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from feedpulse.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def brute_force(docs, items):
    spans = {}
    for item_id, text in items:
        own = split(text)
        for at in range(max(1, len(own) - 9) if own else 0):
            spans.setdefault(tuple(own[at:at + 10]), set()).add(str(item_id))
    out = []
    for doc_id, text in docs:
        own, hit, found = split(text), set(), set()
        for size in {len(s) for s in spans}:
            for at in range(len(own) - size + 1):
                if ids := spans.get(tuple(own[at:at + size])):
                    found |= ids
                    hit |= set(range(at, at + size))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out.append((doc_id, len(own), len(hit), len(found), digest, bool(hit)))
    return sorted(out)


@pytest.mark.parametrize("broadcast_chars", [4_000_000, 0])
def test_every_shared_span_is_found(spark, monkeypatch, broadcast_chars):
    monkeypatch.setattr(decontamination, "BROADCAST_CHARS", broadcast_chars)
    monkeypatch.setattr(decontamination, "CHUNK_WORDS", 50)
    rng = random.Random(3)
    vocabulary = ["a", "b", "the", "É", "é", "x1", "Of", "zu", "42", "ñ"]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, text(rng.choice([9, 10, 11, 30]))) for i in range(25)]
    items += [(100, "only Three words"), (101, "Solo"), (102, None), (103, "..."), (104, items[3][1]), (9, items[4][1])]
    docs = [(i, text(rng.randint(0, 60))) for i in range(150)]
    for i, (_, passage) in enumerate(items[:25]):
        docs.append((1000 + i, f"{text(7)}, {passage.upper() if passage.isascii() else passage}! {text(5)}\n{passage[: len(passage) // 2]}"))
    docs += [(2000, None), (2001, ""), (2002, "only three WORDS solo"), (2003, "the " * 3000), (2002, "solo")]
    got = decontamination.find_benchmark_text(
        spark.createDataFrame([(i, t, "x", 0) for i, t in docs], "doc_id long, text string, words string, item_id int"),
        spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, hash int"))
    assert sorted(tuple(r)[:6] for r in got.collect()) == brute_force(docs, items)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    assert decontamination.find_benchmark_text(none, items).collect() == []
    some = spark.createDataFrame([(1, "one two three")], "doc_id long, text string")
    row = decontamination.find_benchmark_text(some, items.limit(0)).first()
    assert (row.n_words, row.n_hit, row.contaminated) == (3, 0, False)


def test_clean_rows_stay_whole(spark):
    docs = spark.createDataFrame([(1, "one two three", "a"), (1, "four", "b"), (None, "one two three", "c"), (2, None, "d")],
                                 "doc_id long, text string, found_id string")
    items = spark.createDataFrame([(1, "One, two; three.")], "item_id long, text string")
    kept = decontamination.drop_contaminated(docs, items)
    assert kept.columns == docs.columns and sorted(r.found_id for r in kept.collect()) == ["b", "d"]


def test_the_plan_does_not_repeat_its_steps(spark):
    docs = spark.createDataFrame([(1, "made up for the test")], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(map(str, range(12)))), (2, "two words")], "item_id long, text string")
    plan = decontamination.drop_contaminated(docs, items)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("zip_with") < 50  # a few for each length of span
