"""Languages of invented texts that the classifier has not seen."""

from __future__ import annotations

import random

from feedpulse.llm import language_id

SYLLABLES = {"aa": ["tha", "wer", "ing", "ed"], "bb": ["çon", "eau", "ré", "les"], "cc": ["字", "漢語", "か"]}


def text(rng, lang):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(rng.randint(5, 40)))


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(4)
    rows = [(i, text(rng, lang := rng.choice(list(SYLLABLES))), lang, 1.0) for i in range(400)]
    odd = [(900, None, "aa", 0.0), (901, "", None, 0.0), (902, "12 !?\n", "aa", 0.0), (900, "tha wer ing " * 30000, None, 0.0)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score double")
    model = language_id.fit(docs, docs.where("doc_id < 300"))
    assert (model.weights == 0).mean() > 0.5
    found = [(r.row, r.lang_pred, r.score) for r in language_id.identify(docs, model).collect()]
    assert len(found) == len(rows) + len(odd) and all(0 <= s <= 1 for _, _, s in found)
    held_out = [(r.lang, lang) for r, lang, _ in found if 300 <= r.doc_id < 400]
    assert sum(a == b for a, b in held_out) >= 0.97 * len(held_out)
    assert sorted(lang for r, lang, _ in found if r.doc_id >= 900) == ["aa", "und", "und", "und"]
    kept = language_id.keep_known_languages(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [*range(400), 900]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    assert [tuple(r)[1:] for r in language_id.identify(docs, language_id.fit(docs, docs)).collect()] == [("und", 0.0)]
    assert language_id.keep_known_languages(docs.limit(0)).count() == 0


def test_texts_in_no_labelled_language_are_dropped(spark):
    rng = random.Random(6)
    other = lambda: " ".join("".join(rng.choices(["rew", "gni", "oto", "uk"], k=rng.randint(1, 3))) for _ in range(40))
    for langs in (["aa"], list(SYLLABLES)):
        rows = [(i, text(rng, lang := rng.choice(langs)), lang) for i in range(400)] + [(i, other(), None) for i in range(400, 440)]
        kept = language_id.keep_known_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
        assert sorted(r.doc_id for r in kept.collect()) == [*range(400)]


def test_rare_languages_are_learnt(spark, monkeypatch):
    monkeypatch.setattr(language_id, "TRAINING_ROWS", 100)
    rng = random.Random(7)
    rows = [(i, text(rng, lang := "cc" if i % 1000 == 0 else "aa"), lang) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(docs, docs)
    assert model.languages == ["aa", "cc"]
    found = language_id.identify(docs.where("lang = 'cc'"), model).collect()
    assert [r.lang_pred for r in found] == ["cc"] * 4
