"""Language identification from character n-grams.

A text's features are its runs of one to three characters, lower-cased, with all
that is no letter taken as a space, hashed to :data:`FEATURES` places and weighted
by TF-IDF.  A multinomial logistic regression is fitted to a bounded sample by
follow-the-regularised-leader with an elastic-net penalty, which leaves most
weights at zero.  A temperature fitted to examples held back from training then
calibrates the probabilities.  Document frequencies cover all documents.

The likeliest of the known languages need not be a text's language.  Whether it is,
is judged by how usual the text's n-grams are in that language's examples, against
examples held back from training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from feedpulse.llm.samples import fold
from feedpulse.session import ship_package

FEATURES = 1 << 13
UNKNOWN = "und"

#: Labelled documents that the classifier is fitted to.
TRAINING_ROWS = 4000
#: Of each language at least about so many, or all that it has, however rare it is.
LEAST_ROWS = 50
#: How far above the median of its language a text's surprise may be, as a multiple of the 95th percentile's distance, and at least.
SPREAD, LEAST_SPREAD = 4, 1.0
#: Added for texts of few n-grams, divided by the root of their number.
SHORT_TEXTS = 10

_GRAM_LENGTHS = (1, 2, 3)
#: Characters hashed at once, which bounds the memory of very long texts.
_AT_ONCE = 1 << 20


@lru_cache
def _letters() -> np.ndarray:
    """For each code point, itself if it is a letter, else a space."""
    points = np.arange(0x110000, dtype=np.uint32)
    points[[not chr(p).isalpha() for p in range(0x110000)]] = 32
    return points


def gram_counts(text: str) -> np.ndarray | None:
    """How often each feature occurs in a text, or None if it has no letter."""
    points = _letters()[np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)]
    if not (points != 32).any():
        return None
    counts = np.zeros(FEATURES, np.int64)
    for at in range(0, len(points), _AT_ONCE):
        part = points[at:at + _AT_ONCE + max(_GRAM_LENGTHS) - 1]
        hashed = np.zeros(len(part), np.uint32)
        for n in _GRAM_LENGTHS:
            hashed = (hashed[:len(part) - n + 1] + part[n - 1:] + np.uint32(n)) * np.uint32(2654435761)
            hashed ^= hashed >> np.uint32(15)
            counts += np.bincount((hashed * np.uint32(2246822519) >> np.uint32(32 - 13))[:_AT_ONCE], minlength=FEATURES)
    return counts


def _passage(counts: np.ndarray) -> np.ndarray:
    """How likely each feature occurs in a passage of at most 2000 n-grams of a text, whatever its length and repetitions."""
    return 1 - np.exp(-counts * min(1, 2000 / counts.sum()))


def _vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """TF-IDF rows of length one."""
    out = np.log1p(counts).astype(np.float32) * weights
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def _softmax(scores: np.ndarray) -> np.ndarray:
    out = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return out / out.sum(axis=-1, keepdims=True)


@dataclass
class LanguageModel:
    """Fitted weights, ready to be sent to tasks."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0
    #: Negative log shares of the features in each language, and the most that a text's mean of them may be.
    surprise: np.ndarray | None = None
    most_surprise: np.ndarray | None = None

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        return _softmax(_vectors(counts, self.idf) @ self.weights.T / self.temperature)

    def is_in(self, counts: np.ndarray, language: int) -> bool:
        """Whether a text's n-grams are usual in a language."""
        seen = _passage(counts)
        return seen @ self.surprise[language] / seen.sum() - SHORT_TEXTS / np.sqrt(counts.sum()) <= self.most_surprise[language]


def fit_weights(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, epochs: int = 5,
                rate: float = 1.0, l1: float = 0.05, l2: float = 0.01) -> np.ndarray:
    """Weights by follow-the-regularised-leader, one example (places and values of its features) at a time."""
    lead, squares = np.zeros((classes, FEATURES), np.float32), np.zeros((classes, FEATURES), np.float32)
    weigh = lambda z, n: np.where(np.abs(z) <= l1, 0, (np.sign(z) * l1 - z) / ((1 + np.sqrt(n)) / rate + l2))
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at, x = rows[i]
            z, n = lead[:, at], squares[:, at]
            w = weigh(z, n)
            miss = _softmax(w @ x)
            miss[labels[i]] -= 1
            gradient = miss[:, None] * x
            lead[:, at] = z + gradient - (np.sqrt(n + gradient**2) - np.sqrt(n)) / rate * w
            squares[:, at] = n + gradient**2
    return weigh(lead, squares).astype(np.float32)


def _usual_grams(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, held: np.ndarray, classes: int) -> tuple[np.ndarray, np.ndarray]:
    """Each language's surprise at the features, and the most that its texts may have.

    ``rows`` holds places and counts.  A language with fewer than five examples held back has no limit.
    """
    share = np.zeros((classes, FEATURES))
    for (at, counts), label, h in zip(rows, labels, held):
        if not h:
            share[label, at] += counts / counts.sum()
    share /= np.maximum(share.sum(axis=1, keepdims=True), 1e-9)
    surprise = -np.log(0.9 * share + 0.1 / FEATURES)
    most = np.full(classes, np.inf)
    for language in range(classes):
        own = [(seen := _passage(counts)) @ surprise[language, at] / seen.sum()
               for (at, counts), label, h in zip(rows, labels, held) if h and label == language]
        if len(own) >= 5:
            middle, high = np.percentile(own, [50, 95])
            most[language] = middle + max(LEAST_SPREAD, SPREAD * (high - middle))
    return surprise, most


def fit(docs: DataFrame, known: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit to about :data:`TRAINING_ROWS` rows of ``known``, with examples of every language; frequencies are those of all ``docs``.

    Rows without a language or a letter teach nothing, repeated rows count each time, and
    other columns are ignored, whatever their names.
    """
    ship_package(docs.sparkSession)

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = 0, np.zeros(FEATURES, np.int64)
        for batch in batches:
            for text in batch.column(0):
                if (counts := gram_counts(text.as_py())) is not None:
                    total, seen = total + 1, seen + (counts > 0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, FEATURES)), pa.array(np.r_[total, seen])], ["feature", "n"])

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, lang in zip(*batch.columns):
                if (counts := gram_counts(text.as_py())) is not None:
                    at = np.flatnonzero(counts)
                    columns = [lang.as_py(), at.astype("<u2").tobytes(), counts[at].astype("<i8").tobytes()]
                    yield pa.RecordBatch.from_arrays([pa.array([c]) for c in columns], ["lang", "places", "counts"])

    seen = np.zeros(FEATURES + 1)
    for row in (docs.select(F.coalesce(text_col, F.lit("")).alias("text")).mapInArrow(frequencies, "feature long, n long")
                .groupBy("feature").agg(F.sum("n").alias("n")).collect()):  # FEATURES + 1 rows at any size
        seen[row.feature + 1] = row.n
    idf = np.log((1 + seen[0]) / (1 + seen[1:])).astype(np.float32) + 1

    known = (known.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
             .where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")))
    sizes = {r.lang: r.n for r in known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    part = TRAINING_ROWS / max(1, sum(sizes.values()))
    sample = (known.sampleBy("lang", {lang: min(1.0, max(part, LEAST_ROWS / n)) for lang, n in sizes.items()}, seed=11)
              .mapInArrow(features, "lang string, places binary, counts binary").collect())
    languages = sorted({row.lang for row in sample})
    if not languages:
        return LanguageModel([], idf, np.zeros((0, FEATURES), np.float32))
    places = [np.frombuffer(r.places, "<u2") for r in sample]
    counts = [np.frombuffer(r.counts, "<i8") for r in sample]
    rows = [(at, _vectors(c[None], idf[at])[0]) for at, c in zip(places, counts)]
    labels = np.array([languages.index(r.lang) for r in sample])
    held = np.zeros(len(rows), bool)
    for language in range(len(languages)):  # so that each has examples to train on
        held[np.flatnonzero(labels == language)[4::5]] = True
    model = LanguageModel(languages, idf, fit_weights([r for r, h in zip(rows, held) if not h], labels[~held], len(languages)))
    model.surprise, model.most_surprise = _usual_grams(list(zip(places, counts)), labels, held, len(languages))
    if held.any():
        scores = np.stack([model.weights[:, at] @ x for (at, x), h in zip(rows, held) if h])
        loss = lambda t: -np.log(_softmax(scores / t)[np.arange(held.sum()), labels[held]] + 1e-9).mean()
        model.temperature = float(min(np.geomspace(0.05, 5, 60), key=loss))
    return model


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text", known_only: bool = False) -> DataFrame:
    """Rows ``row, lang_pred, score``: each row of ``docs`` as a struct, with its likeliest language.

    Null texts and texts without a letter are ``und`` with score 0, as all texts
    are if nothing was known to learn from.  Repeated rows each return a row.  With ``known_only``, these rows and texts
    in none of the known languages are left out.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.coalesce(text_col, F.lit("")).alias("text"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 32):  # each text has a count for every feature
                some = batch.slice(at, 32)
                langs, scores, known = [UNKNOWN] * some.num_rows, np.zeros(some.num_rows), np.zeros(some.num_rows, bool)
                counts = [gram_counts(t.as_py()) for t in some.column(0)]
                own = [i for i, c in enumerate(counts) if c is not None and model.languages]
                if own:
                    found = model.probabilities(np.stack([counts[i] for i in own]))
                    for i, p in zip(own, found):
                        langs[i], scores[i] = model.languages[int(p.argmax())], min(1.0, float(p.max()))
                        known[i] = known_only and model.is_in(counts[i], int(p.argmax()))
                out = pa.RecordBatch.from_arrays([some.column(1), pa.array(langs), pa.array(scores)], ["row", "lang_pred", "score"])
                yield out.filter(pa.array(known)) if known_only else out

    return rows.mapInArrow(run, StructType([rows.schema["row"], StructField("lang_pred", StringType()), StructField("score", DoubleType())]))


def keep_known_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rows of ``docs``, all columns, whose text is in one of the languages that ``lang_col`` names."""
    return identify(docs, fit(docs, docs, text_col, lang_col), text_col, known_only=True).select("row.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = fold("doc_id", 4) == 2
    learnt_from = docs.where(~held_out)
    model = fit(learnt_from, learnt_from)
    return identify(docs.select("doc_id", "text"), model).select(
        "row.doc_id", "lang_pred", "score").select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
