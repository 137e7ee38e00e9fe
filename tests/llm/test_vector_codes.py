"""Codes and codebooks against Lloyd's rounds that compare every part with every entry."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from feedpulse.llm import vector_codes


def plain(rows, parts=8, entries=16, rounds=6):
    kept = sorted((i, [math.floor(4096 * x) for x in v], label) for i, v, label in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = lambda v, p: v[p * width:(p + 1) * width]
    books = [[cut(v, p) for _, v, _ in kept[:entries]] for p in range(parts)]
    far = lambda x, e: sum((a - b) ** 2 for a, b in zip(x, e))
    for turn in range(rounds + 1):
        codes = [[min(range(len(books[p])), key=lambda e: (far(cut(v, p), books[p][e]), e)) for p in range(parts)] for _, v, _ in kept]
        if turn < rounds:
            for p in range(parts):
                for e in range(len(books[p])):
                    own = [cut(v, p) for (_, v, _), c in zip(kept, codes) if c[p] == e]
                    if own:
                        books[p][e] = [sum(x) // len(own) for x in zip(*own)]
    errors = [sum(far(cut(v, p), books[p][c[p]]) for p in range(parts)) for (_, v, _), c in zip(kept, codes)]
    by_label = {}
    for (_, _, label), error in zip(kept, errors):
        by_label[label] = by_label.get(label, 0) + error
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    return sorted((i, "".join(f"{x:02x}" for x in c), error, by_label[label]) for (i, _, label), c, error in zip(kept, codes, errors)), digest


def compressed(spark, rows):
    # a column that the operator does not read has the name of one it returns
    found = vector_codes.compress(spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<double>, label int, error int").repartition(3))
    return sorted(tuple(r) for r in found.rows.collect()), found.digest


@pytest.mark.parametrize("case", ["spread", "few", "ties", "large"])
def test_codes(spark, case):
    rng = random.Random(3)
    value = {"spread": lambda: rng.gauss(0, 0.1), "few": lambda: rng.gauss(0, 1), "ties": lambda: rng.choice([-1, 0, 1]) / 4096,
             "large": lambda: rng.gauss(0, 10000)}[case]
    rows = [(i * 7 % 1009, [value() for _ in range(16)], rng.choice([None, 1, 2])) for i in range(9 if case == "few" else 500)]
    rows += [(2000, None, 1), (2001, [None] * 16, 1), (2002, [math.nan] * 16, 1), (2003, [0.0] * 15 + [-math.inf], None)]
    rows += [(3000 + i, rows[1][1], 2) for i in range(40)] + [rows[5]]
    assert compressed(spark, rows) == plain(rows)


def test_empty_tables(spark):
    for rows in ([], [(1, None, None)]):
        assert compressed(spark, rows)[0] == []
