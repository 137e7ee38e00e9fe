"""Nearest examples against brute force, and held-out accuracy on invented texts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from feedpulse.llm import toxicity


def test_nearest_examples_are_exact(monkeypatch):
    monkeypatch.setattr(toxicity, "BLOCK", 4)
    rng = random.Random(6)
    words = list("abcdefgh")
    draw = lambda: Counter(rng.choices(words + ["other"], k=rng.randint(0, 6)))
    index = toxicity.ExampleIndex(words, np.linspace(1, 3, 8), [(i, draw(), i % 2) for i in range(90)])
    dense = np.zeros((len(index.ids), 8))
    for (word, block), (rows, values) in index.postings.items():
        dense[block * 4 + rows, word] = values
    for _ in range(200):
        at, weights = index.vector(draw())
        rows, cosines = index.nearest(at, weights, 5)
        exact = dense[:, at] @ weights
        order = [r for r in np.lexsort((np.arange(len(exact)), -np.round(exact, 12))) if exact[r] > 0][:5]
        assert rows.tolist() == order and np.allclose(cosines, exact[order])


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(7)
    common, rude = [f"w{chr(97 + i)}" for i in range(26)], ["insultone", "insulttwo", "insultthree"]  # stand-ins for rude words

    def text(toxic):
        words = rng.choices(common, k=rng.randint(3, 60))
        return " ".join(words + rng.choices(rude, k=rng.randint(1, 3)) * toxic).title()

    rows = [(i, text(i % 6 == 0), i % 6 == 0) for i in range(900)]
    docs = spark.createDataFrame([(i, t, 0.1) for i, t, _ in rows] + [(901, None, 0.1), (901, "", None), (902, "wa " * 50000, None)],
                                 "doc_id long, text string, score double")
    examples = spark.createDataFrame([(i, t, int(toxic)) for i, t, toxic in rows[:600]], "id long, text string, label int")
    got = toxicity.score(docs, toxicity.fit(docs, examples)).collect()
    assert len(got) == 903 and all(0 <= r.score <= 1 for r in got)
    assert sum((r.score >= 0.5) == rows[r.doc_id][2] for r in got if 600 <= r.doc_id < 900) >= 295
    assert all(r.score < 0.5 for r in got if r.doc_id > 900)
    assert toxicity.score(docs.limit(0), toxicity.fit(docs.limit(0), examples.limit(0))).count() == 0
