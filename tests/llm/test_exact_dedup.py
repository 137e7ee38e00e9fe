"""Exact duplicates against a plain grouping of the same small rows."""

from __future__ import annotations

import hashlib
import re

import pytest

from feedpulse.llm import exact_dedup

SCHEMA = "doc_id long, text string, content string, keep_id int"  # two names that the operator uses itself


def expected(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[ \t-\r]", "", text or ""), []).append((-len(text or ""), doc_id))
    out = []
    for doc_id, text in rows:
        norm = re.sub(r"[ \t-\r]", "", text or "")
        best = min(groups[norm])[1]
        out.append((doc_id, best, len(groups[norm]), doc_id == best, hashlib.sha256(norm.encode()).hexdigest()))
    return sorted(out)


@pytest.mark.parametrize("hot_copies", [0, 400])
def test_groups_match_a_plain_grouping(spark, hot_copies):
    texts = ["a b", "ab", " a\tb\n", "A b", None, "", " \r\n", "é à", "éà ", "x y", "xy", "long " * 5000]
    texts += ["the same text "] * hot_copies + [f"text {i % 90}" for i in range(300)]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)
    got = sorted(tuple(r) for r in exact_dedup.mark_duplicates(docs).collect())
    assert got == expected(rows)
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [r[0] for r in got if r[3]]


def test_repeated_rows_keep_one(spark):
    docs = spark.createDataFrame([(5, "a"), (5, "a"), (7, "a"), (None, "a")], "doc_id long, text string")
    got = exact_dedup.mark_duplicates(docs).collect()
    assert sum(r.kept for r in got) == 1 and {r.group_size for r in got} == {4}
    assert exact_dedup.drop_duplicates(docs).count() == 1


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.mark_duplicates(docs).collect() == []
    assert exact_dedup.drop_duplicates(docs).collect() == []
