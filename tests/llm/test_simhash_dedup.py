"""Fingerprints and groups against plain loops over small rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from feedpulse.llm import simhash_dedup
from feedpulse.llm.work import smallest_reachable


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """Smallest id that each id reaches over links of at most 4 differing bits."""
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(prints)
    for n, a in enumerate(ids):
        for b in ids[:n]:
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: find(i) for i in ids}


def test_documents(spark, monkeypatch):
    rng = random.Random(5)
    base = [" ".join(rng.choice("alpha Beta gamma É delta zeta".split()) for _ in range(300)) for _ in range(20)]
    texts = [None, "", " \n", "one", "One", "two words", "a b c d", "A\tb c  d", "x y z"] + base
    for text in base[:10]:
        words = text.split(" ")
        for _ in range(6):
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    texts.append("again and again " * 30000)
    rows = list(enumerate(texts, start=3))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, fingerprint string")
    prints = {i: plain_fingerprint(t) for i, t in rows}
    groups = plain_groups(prints)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_dedup.group_near_copies(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", groups[i]) for i in prints}
    kept = simhash_dedup.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(groups.values()))


def test_every_link_meets_at_an_anchor(spark):
    rng = random.Random(9)
    prints = []
    for _ in range(40):  # chains and clouds of nearby fingerprints
        value = rng.getrandbits(64)
        for _ in range(rng.choice([1, 5, 60])):
            prints.append(value)
            for bit in rng.sample(range(64), rng.randint(0, 5)):
                value ^= 1 << bit
    prints = list(dict.fromkeys(prints))
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    links = simhash_dedup.fingerprint_links(spark.createDataFrame([(x,) for x in signed], "fingerprint long"))
    roots = {r.node: r.root for r in smallest_reachable(links).collect()}
    expected = plain_groups({i: x & (1 << 64) - 1 for i, x in zip(signed, signed)})
    assert {i: roots.get(i, i) for i in signed} == expected


@pytest.mark.parametrize("rows", [[], [(1, None)], [(None, "a"), (2, "a"), (2, "a")]])
def test_odd_tables(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert simhash_dedup.group_near_copies(docs).count() == len(rows)


def test_one_row_of_each_group_is_kept_whatever_the_ids(spark):
    near = " ".join(f"w{i}" for i in range(2000))
    rows = [(1, near), (2, near + " end"), (2, "a text of its own that shares an id"), (None, near + " END"), (None, "another one without an id"),
            (5, "the same row twice"), (5, "the same row twice"), (None, "only null ids"), (None, "only null ids")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, own int")
    kept = sorted(simhash_dedup.keep_one_of_each_group(docs).select("doc_id", "text").collect(), key=str)
    assert kept == sorted([rows[0], rows[2], rows[4], rows[5], rows[7]], key=str)
