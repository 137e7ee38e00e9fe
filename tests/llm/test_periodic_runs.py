"""Repeating stretches against a scan at every lag, over invented words."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from feedpulse.llm import periodic_runs


def plain_runs(words):
    out = []
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            if end > at and length >= max(6, 4 * period):
                run = words[at:at + length]
                if not any(run[q:] == run[:-q] for q in range(1, period)):
                    out.append((at, length, period))
            at = end + 1
    return sorted(out)


def invented(rng):
    words = []
    for _ in range(rng.randint(0, 4)):
        words += [rng.choice("abcdefgh"[:rng.randint(1, 8)]) for _ in range(rng.randint(0, 60))]
        unit = [rng.choice("abcxyz") for _ in range(rng.choice([1, 2, 3, 5, 8, 9, 12, 16, 17, 31, 32, 33, 50]))]
        words += (unit * 7)[:int(len(unit) * rng.uniform(3, 6.5))]
    return words


def test_runs_equal_a_scan_at_every_lag():
    rng = random.Random(4)
    texts = [invented(rng) for _ in range(120)]
    sizes = np.array([len(t) + 1 for t in texts])
    flat = [ord(w) for t in texts for w in (*t, "\0")]
    starts = np.cumsum(sizes) - sizes
    numbers = np.array(flat)
    numbers[starts + sizes - 1] = -1 - np.arange(len(texts))
    expected = [(int(s) + a, n, p) for s, t in zip(starts, texts) for a, n, p in plain_runs(t)]
    assert periodic_runs.find_runs(numbers, sizes) == sorted(expected) and len(expected) > 150
    for text in texts[:20]:  # each alone
        assert periodic_runs.find_runs(np.array([*map(ord, text), -1]), np.array([len(text) + 1])) == plain_runs(text)


def test_summaries(spark):
    rng = random.Random(6)
    texts = [" \n".join(invented(rng)) for _ in range(60)] + [None, "", " ", "one", "é x " * 9, "far " * 200000]
    texts += [" ".join(f"w{i % 700}" for i in range(5000))]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(3, texts[3], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = {r.doc_id: r for r in periodic_runs.summarised_runs(docs).collect()}
    whole = {r.doc_id: r for r in periodic_runs.repeated_stretches(docs).collect()}
    assert len(got) == len(texts) and periodic_runs.summarised_runs(docs).count() == len(rows)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = [(0, 200000, 1)] if i == 65 else [(0, 5000, 700)] if i == 66 else plain_runs(words)
        dropped = {j for s, n, q in runs for j in range(s + q, s + n)}
        kept = " ".join(w for j, w in enumerate(words) if j not in dropped)
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None, None, None))
        assert tuple(got[i])[1:5] == (len(runs), *best)
        assert got[i].exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert got[i].runs_sha256 == sha("".join(f"{s},{n},{q}\n" for s, n, q in runs))
        assert whole[i].collapsed == kept and got[i].collapsed_sha256 == sha(kept)


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_odd_tables(spark, rows):
    assert periodic_runs.summarised_runs(spark.createDataFrame(rows, "doc_id long, text string")).count() == len(rows)
