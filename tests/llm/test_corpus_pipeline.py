"""The stages in a row, over invented documents."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(8)
    text = lambda: " ".join("".join(rng.choices(["tha", "wer", "ing", "ed", "o"], k=3)) for _ in range(80))
    texts = [text() for _ in range(40)]
    passage = " ".join(texts[3].split()[20:45])
    rows = [(i, t, "en", "s", len(t)) for i, t in enumerate(texts)]
    rows += [(100, texts[5] + " \n", "en", "s", 0), (101, None, None, None, None), (102, "123 456", "en", "s", 7)]
    rows += [(103, texts[7].upper(), "en", "s", 0)]  # equal once lower-cased
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in got) == [*range(3), 4, *range(6, 40), 100]
    assert all(r.restored and r.n_pieces == len(r.pieces) > 0 for r in got)
