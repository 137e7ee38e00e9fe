"""Toxicity by the votes of the nearest labelled examples.

Texts are compared by the cosine of their TF-IDF vectors.  The vocabulary holds the
words whose presence in the labelled examples depends on the label (a chi-squared
test), weighted by their frequency in all documents.  The examples lie in an inverted
index cut into blocks: for each word and block it keeps the largest weight, so that
the sum of a text's word weights times these bounds a block's best cosine.  Blocks are
searched from the highest bound down until no block can hold a nearer example; the
search is exact.

The nearest examples vote with the inverse of their distance, and the share of toxic
votes is calibrated on examples that are not in the index.  The nearest examples are
returned as evidence.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.samples import calibration, fold, labelled_texts, probability
from feedpulse.session import ship_package

#: Labelled documents that are sampled: four fifths are indexed, one fifth calibrates the votes.
TRAINING_ROWS = 6000
NEIGHBOURS = 11
#: A word is kept if its chi-squared statistic reaches this and this many examples have it.
LEAST_CHI_SQUARED, LEAST_EXAMPLES = 30.0, 5
BLOCK = 64

_WORD = re.compile(r"[^\W\d_]+")


def word_counts(text: str) -> Counter[str]:
    return Counter(_WORD.findall(text.lower()))


def telling_words(examples: list[set[str]], labels: np.ndarray) -> list[str]:
    """Words whose presence depends on the label."""
    total, ones = len(labels), int(labels.sum())
    with_one: Counter[str] = Counter()
    with_any: Counter[str] = Counter()
    for words, label in zip(examples, labels):
        with_any.update(words)
        if label:
            with_one.update(words)
    out = []
    for word, n in with_any.items():
        if n >= LEAST_EXAMPLES and ones * (total - ones) * (total - n):
            gap = with_one[word] * total - n * ones
            if gap / (n * (total - n)) * (gap / (ones * (total - ones))) * total >= LEAST_CHI_SQUARED:
                out.append(word)
    return sorted(out)


class ExampleIndex:
    """Labelled examples in a block-max inverted index."""

    def __init__(self, words: list[str], idf: np.ndarray, examples: list[tuple[int, Counter[str], int]]) -> None:
        self.places = {w: i for i, w in enumerate(words)}
        self.idf, self.calibration, self.learnt = idf, (1.0, 0.0), bool(examples)
        vectors = [(i, self.vector(counts), label) for i, counts, label in examples]
        plain = [label for _, (at, _), label in vectors if not len(at)]
        #: Share of toxic examples among those without any word of the vocabulary.
        self.plain_share = (sum(plain) + 0.5) / (len(plain) + 1)
        vectors = sorted(((i, v, label) for i, v, label in vectors if len(v[0])), key=lambda x: (x[1][0].tolist(), x[0]))  # alike in one block
        self.ids = np.array([i for i, _, _ in vectors], np.int64)
        self.labels = np.array([label for _, _, label in vectors], np.float64)
        self.blocks = -(-len(vectors) // BLOCK)
        self.most = np.zeros((len(words), max(1, self.blocks)))
        postings: dict[tuple[int, int], tuple[list[int], list[float]]] = {}
        for row, (_, (at, weights), _) in enumerate(vectors):
            for word, weight in zip(at.tolist(), weights.tolist()):
                rows, values = postings.setdefault((word, row // BLOCK), ([], []))
                rows.append(row % BLOCK)
                values.append(weight)
                self.most[word, row // BLOCK] = max(self.most[word, row // BLOCK], weight)
        self.postings = {key: (np.array(rows), np.array(values)) for key, (rows, values) in postings.items()}

    def vector(self, counts: Counter[str]) -> tuple[np.ndarray, np.ndarray]:
        """Places and weights of a text's vocabulary words; the weights have length one."""
        found = sorted((self.places[w], n) for w, n in counts.items() if w in self.places)
        at = np.array([p for p, _ in found], np.int64)
        weights = (1 + np.log([n for _, n in found])) * self.idf[at] if found else np.zeros(0)
        return at, weights / (np.linalg.norm(weights) or 1)

    def nearest(self, at: np.ndarray, weights: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """Rows and cosines of the ``k`` nearest examples, ties to the smaller row; none with cosine 0."""
        bounds = weights @ self.most[at]
        rows, cosines = np.zeros(0, np.int64), np.zeros(0)
        for block in np.argsort(-bounds, kind="stable").tolist():
            if bounds[block] <= 0 or len(rows) == k and bounds[block] < cosines[-1] - 1e-12:
                break
            found = np.zeros(BLOCK)
            for word, weight in zip(at.tolist(), weights.tolist()):
                if (word, block) in self.postings:
                    own, values = self.postings[word, block]
                    found[own] += weight * values
            own = np.flatnonzero(found)
            rows, cosines = np.r_[rows, block * BLOCK + own], np.r_[cosines, found[own]]
            best = np.lexsort((rows, -np.round(cosines, 12)))[:k]
            rows, cosines = rows[best], cosines[best]
        return rows, cosines

    def votes(self, counts: Counter[str]) -> tuple[float, list[int]]:
        """The share of toxic votes, and the nearest examples."""
        at, weights = self.vector(counts)
        rows, cosines = self.nearest(at, weights) if len(at) else ([], [])
        if not len(rows):
            return self.plain_share, []
        voice = 1 / (1.05 - np.minimum(cosines, 1))
        return float(voice @ self.labels[rows] / voice.sum()), self.ids[rows[:3]].tolist()


def fit(docs: DataFrame, examples: DataFrame, text_col: str = "text") -> ExampleIndex:
    """An index of ``examples`` (``id, text, label``, a bounded sample); word frequencies are those of all ``docs``."""
    ship_package(docs.sparkSession)
    rows = [(r.id, word_counts(r.text), r.label) for r in examples.orderBy("id", "text").collect()]
    words = telling_words([set(c) for _, c, _ in rows], np.array([label for _, _, label in rows]))
    places = {w: i for i, w in enumerate(words)}

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(len(places) + 1, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen[[places[w] for w in places.keys() & set(_WORD.findall(text.lower()))] + [len(places)]] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(seen))), pa.array(seen)], ["word", "n"])

    seen = np.zeros(len(words) + 1)
    for row in (docs.select(F.coalesce(text_col, F.lit("")).alias("text")).mapInArrow(frequencies, "word long, n long")
                .groupBy("word").agg(F.sum("n").alias("n")).collect()):  # one row for each word of the vocabulary
        seen[row.word] = row.n
    idf = np.log((1 + seen[-1]) / (1 + seen[:-1])) + 1

    held = rows[4::5]
    index = ExampleIndex(words, idf, [r for n, r in enumerate(rows) if n % 5 != 4])
    if held:
        index.calibration = calibration(np.array([index.votes(c)[0] for _, c, _ in held]), np.array([label for _, _, label in held]))
    return index


def score(docs: DataFrame, index: ExampleIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows ``<id_col>, score, evidence``: how likely each text is toxic, and its nearest examples.

    Null and empty texts have the score of examples without a telling word.  Without
    any examples every score is 0.  Repeated rows each return a row, and other columns
    are ignored, whatever their names.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes, evidence = [], []
            for text in batch.column(1):
                share, nearest = index.votes(word_counts(text.as_py()))
                votes.append(share)
                evidence.append(nearest)
            scores = probability(np.array(votes), index.calibration) if index.learnt else np.zeros(len(votes))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores), pa.array(evidence, pa.list_(pa.int64()))],
                ["id", "score", "evidence"])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {id_type}, score double, evidence array<long>").withColumnRenamed("id", id_col)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learnt from four fifths of the labels."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = fold("doc_id", 5) == 0
    index = fit(docs, labelled_texts(docs, labels.where(~held_out), "toxic", TRAINING_ROWS))
    return score(docs, index).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")
