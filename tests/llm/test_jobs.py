"""The jobs over a data folder: held-out rows teach nothing, and columns are as documented."""

from __future__ import annotations

import random
import zlib

from feedpulse.llm import language_id, quality, toxicity

LANGUAGES = {"aa": ["tha", "wer", "ing", "ed"], "bb": ["çon", "eau", "ré", "les"]}


def written(spark, folder, change=None):
    """Invented documents and labels; ``change`` replaces the text of held-out documents."""
    rng, rows, labels = random.Random(3), [], []
    for i in range(600):
        lang, toxic = rng.choice(list(LANGUAGES)), rng.random() < 0.3
        text = "\n".join(" ".join("".join(rng.choices(LANGUAGES[lang], k=2)) for _ in range(9)) for _ in range(4)) + " vile" * toxic
        if change and change[0](zlib.crc32(str(i).encode())):
            text = change[1]
        rows.append((i, text, lang, "s", len(text)))
        labels.append((i, int(rng.random() < 0.5), int(toxic)))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_held_out_texts_teach_no_language(spark, tmp_path):
    held = lambda h: h % 4 == 2
    got = [{r.doc_id: r for r in language_id.document_languages(spark, written(spark, tmp_path / name, change)).collect()}
           for name, change in (("a", None), ("b", (held, "zzz qqq " * 50)))]
    assert all(r.held_out == held(zlib.crc32(str(i).encode())) for i, r in got[0].items())
    assert all(got[1][i] == r for i, r in got[0].items() if not r.held_out) and any(got[1][i] != r for i, r in got[0].items())


def test_scores_of_documents(spark, tmp_path):
    folder = written(spark, tmp_path / "a")
    for job, least in ((toxicity.document_toxicity, 0.5), (quality.document_quality, 0.3)):
        rows = job(spark, folder).collect()
        assert sorted(r.doc_id for r in rows) == list(range(600))
        assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and r.predicted == (r.score >= least) for r in rows)


def test_scores_without_labels(spark, tmp_path):
    folder = written(spark, tmp_path / "a")
    none = spark.read.parquet(f"{folder}/labels.parquet").limit(0)
    none.write.parquet(f"{tmp_path}/b/labels.parquet")
    spark.read.parquet(f"{folder}/documents.parquet").write.parquet(f"{tmp_path}/b/documents.parquet")
    assert {(r.score, r.predicted) for r in toxicity.document_toxicity(spark, f"{tmp_path}/b").collect()} == {(0.0, 0)}
