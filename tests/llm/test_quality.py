"""Marginals against an enumeration, and held-out accuracy on invented texts."""

from __future__ import annotations

import random
from itertools import product

import numpy as np

from feedpulse.llm import quality


def test_marginals_match_an_enumeration():
    rng = np.random.default_rng(2)
    model = quality.LineField(np.ones(1), rng.normal(size=(2, 2)))
    rows = [rng.normal(size=n) for n in (1, 4, 6, 2)]
    for places, scores, sizes in quality.padded(rows):
        before, after = model.sums(scores, sizes)
        for row, place in enumerate(places):
            own, total, good = rows[place], 0.0, np.zeros(sizes[row])
            for path in product((0, 1), repeat=len(own)):
                weight = np.exp(own @ path + sum(model.steps[a, b] for a, b in zip(path, path[1:])))
                total, good = total + weight, good + weight * np.array(path)
            assert np.allclose(1 / (1 + np.exp(-(before + after)[row, :sizes[row]])), good / total)


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(3)

    def text(good):
        lines = [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(rng.randint(4, 20))) for _ in range(rng.randint(1, 8))]
        return "\n".join(lines if good else [rng.choice([x.upper() + "!!", x.replace(" ", "$$$ "), " ".join(w + " " + w for w in x.split())]) for x in lines])

    rows = [(i, text(i % 4 > 0), int(i % 4 > 0)) for i in range(500)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(900, None, "x"), (900, "", None), (901, "\n" * 3000, None), (902, "a b " * 50000, "x")],
                                 "doc_id long, text string, score string")
    model = quality.fit(spark.createDataFrame(rows[:350], "id long, text string, label int"))
    got = quality.score(docs, model).collect()
    assert len(got) == 504 and all(0 <= r.score <= 1 for r in got)
    held = [(r.score >= quality.LEAST_SCORE) == rows[r.doc_id][2] for r in got if 350 <= r.doc_id < 500]
    assert sum(held) >= 0.95 * len(held)
    assert quality.score(docs.limit(0), quality.fit(spark.createDataFrame([], "id long, text string, label int"))).count() == 0
