"""Document quality from a conditional random field over lines.

Every line is good or bad.  A linear-chain conditional random field scores it by its
own form (capitals, digits, symbols, repeated words, repeated lines) and that of the
lines beside it, and by how seldom good and bad lines alternate.  Forward-backward
sums give each line's probability of being good; weighted by the lines' lengths they
add up to the document's, which is calibrated on documents held back from fitting.
Lines inherit their document's label for fitting.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.samples import calibration, fold, labelled_texts, probability
from feedpulse.session import ship_package

#: Labelled documents that the field is fitted to; one fifth calibrates.
TRAINING_ROWS = 3000
#: From this calibrated probability on, a document counts as good.
LEAST_SCORE = 0.3

_KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#$%&*+=<>@\\^_`{}~[]/", b"|", b"!", b".,;:?"]
_STEPS = (0.02, 0.08, 0.25)
#: Cells of padded line scores handled at once, which bounds the memory of very long documents.
_CELLS = 1 << 20


def own_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """One row of features for each line of a text, without its neighbours', and the lines' lengths."""
    lines = text.split("\n")
    data = np.frombuffer(text.encode("utf-8", "replace") + b"\n", np.uint8)
    ends = np.flatnonzero(data == 10)
    sizes = np.diff(np.r_[-1, ends])  # with the line feed
    kind = np.zeros(256, np.uint8)
    for n, chars in enumerate(_KINDS):
        kind[list(chars)] = n + 1
    kinds = kind[data]
    shares = np.empty((len(lines), len(_KINDS) + 3), np.float32)
    starts = ends - sizes + 1
    for n in range(len(_KINDS)):
        shares[:, n] = np.add.reduceat(kinds == n + 1, starts, dtype=np.int64) / sizes
    seen = Counter(lines)
    for n, line in enumerate(lines):
        words = line.split()
        count = len(words) or 1
        shares[n, -3:] = sum(map(eq, words, words[1:])) / count, 1 - len(set(words)) / count, seen[line] > 1 and count > 2
    steps = [(shares > s).astype(np.float32) for s in _STEPS]
    length = np.stack([np.log1p(sizes) / 10, sizes < 30], axis=1).astype(np.float32)
    return np.concatenate([shares, *steps, length], axis=1), sizes


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """One row of features for each line of a text, its neighbours' included, and the lines' lengths."""
    own, sizes = own_features(text)
    none = np.zeros((1, own.shape[1]), np.float32)
    beside = np.concatenate([np.r_[none, own[:-1]], np.r_[own[1:], none]], axis=1)
    return np.concatenate([own, beside, np.ones((len(own), 1), np.float32)], axis=1), sizes


@dataclass
class LineField:
    """Weights of a good line's features, and the log weights of a step from line to line ([from, to], 1 is good)."""

    weights: np.ndarray
    steps: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    fit: tuple[float, float] = (1.0, 0.0)

    def sums(self, scores: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log odds that each line is good, given itself and the lines before it, and given those after it.

        ``scores`` has a row for each document, of which the first ``sizes`` cells count.
        """
        s = self.steps
        before, after = np.array(scores), np.zeros_like(scores)
        for t in range(1, scores.shape[1]):
            passed = before[:, t - 1]
            before[:, t] += np.logaddexp(passed + s[1, 1], s[0, 1]) - np.logaddexp(passed + s[1, 0], s[0, 0])
        for t in range(scores.shape[1] - 1, 0, -1):
            ahead = scores[:, t] + after[:, t]
            passed = np.logaddexp(ahead + s[1, 1], s[1, 0]) - np.logaddexp(ahead + s[0, 1], s[0, 0])
            after[:, t - 1] = np.where(t < sizes, passed, 0)
        return before, after

    def line_scores(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Each line's features times their weights, and the lines' lengths; the neighbours' features are not laid out beside its own."""
        own, sizes = own_features(text)
        weights = self.weights[:-1].reshape(3, -1)
        scores = own @ weights[0] + self.weights[-1]
        scores[1:] += own[:-1] @ weights[1]
        scores[:-1] += own[1:] @ weights[2]
        return scores, sizes

    def documents(self, line_scores: list[np.ndarray], lengths: list[np.ndarray]) -> np.ndarray:
        """The length-weighted mean probability of a good line, for each document."""
        out = np.empty(len(line_scores))
        for places, scores, sizes in padded(line_scores):
            before, after = self.sums(scores, sizes)
            good = 1 / (1 + np.exp(-np.clip(before + after, -30, 30)))
            for row, place in enumerate(places):
                out[place] = good[row, :sizes[row]] @ lengths[place] / lengths[place].sum()
        return out


def padded(rows: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows of like length side by side: their places, the padded rows and their sizes."""
    sizes = np.array([len(r) for r in rows])
    order, at = np.argsort(sizes, kind="stable"), 0
    while at < len(order):
        stop = at + 1
        while stop < len(order) and (stop + 1 - at) * sizes[order[stop]] <= _CELLS:
            stop += 1
        places = order[at:stop]
        out = np.zeros((len(places), sizes[places[-1]]))
        for row, place in enumerate(places):
            out[row, :sizes[place]] = rows[place]
        yield places, out, sizes[places]
        at = stop


def fit_field(features: list[np.ndarray], labels: np.ndarray, rounds: int = 120, rate: float = 0.1, penalty: float = 1e-3) -> LineField:
    """Likeliest weights by gradient ascent with adaptive steps; each document weighs the same."""
    width = features[0].shape[1]
    at = LineField(np.zeros(width), np.array([[0.5, 0.0], [0.0, 0.5]]))
    first, second = np.zeros(width + 4), np.zeros(width + 4)
    for n in range(1, rounds + 1):
        gradient = np.zeros(width + 4)
        for places, scores, sizes in padded([f @ at.weights for f in features]):
            before, after = at.sums(scores, sizes)
            good = 1 / (1 + np.exp(-np.clip(before + after, -30, 30)))
            label = labels[places]
            for row, place in enumerate(places):
                gradient[:width] += (label[row] - good[row, :sizes[row]]) @ features[place] / sizes[row]
            ahead = scores + after
            pair = np.stack([np.stack([np.full_like(ahead[:, 1:], at.steps[0, 0]), ahead[:, 1:] + at.steps[0, 1]]),
                             np.stack([before[:, :-1] + at.steps[1, 0], before[:, :-1] + ahead[:, 1:] + at.steps[1, 1]])])
            pair = np.exp(pair - pair.max(axis=(0, 1)))
            pair /= pair.sum(axis=(0, 1))
            inside = (np.arange(1, scores.shape[1]) < sizes[:, None]) / sizes[:, None]
            seen = np.array([[((1 - label) @ inside).sum(), 0], [0, (label @ inside).sum()]])
            gradient[width:] += (seen - (pair * inside).sum(axis=(2, 3))).ravel()
        gradient = gradient / len(features) - penalty * np.r_[at.weights, at.steps.ravel()]
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        step = rate * first / (1 - 0.9**n) / (np.sqrt(second / (1 - 0.99**n)) + 1e-8)
        at = LineField(at.weights + step[:width], np.clip(at.steps + step[width:].reshape(2, 2), -3, 3))
    return at


def fit(examples: DataFrame) -> LineField | None:
    """A field fitted to ``examples`` (``id, text, label``, a bounded sample; label 1 is good)."""
    rows = [(*line_features(r.text), r.label) for r in examples.orderBy("id", "text").collect()]
    if not rows:
        return None
    features, lengths, labels = [f for f, _, _ in rows], [n for _, n, _ in rows], np.array([y for _, _, y in rows], float)
    held = np.arange(len(rows)) % 5 == 4
    if not held.any():
        held[:] = True
    pick = lambda values, mask: [v for v, m in zip(values, mask) if m]
    out = fit_field(pick(features, ~held) or features, labels[~held] if (~held).any() else labels)
    out.fit = calibration(out.documents([f @ out.weights for f in pick(features, held)], pick(lengths, held)), labels[held])
    return out


def score(docs: DataFrame, model: LineField | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows ``<id_col>, score``: how likely each text is good.

    Null counts as the empty text, which is one empty line.  Repeated rows each
    return a row, and other columns are ignored, whatever their names.  Without a
    model every score is 0.5.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                some = batch.slice(at, 256)
                found = np.full(some.num_rows, 0.5)
                if model:
                    scores, lengths = zip(*(model.line_scores(t.as_py()) for t in some.column(1)))
                    found = probability(model.documents(scores, lengths), model.fit)
                yield pa.RecordBatch.from_arrays([some.column(0), pa.array(found)], ["id", "score"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", id_col)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality, learnt from four fifths of the labels."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = fold("doc_id", 5) == 0
    model = fit(labelled_texts(docs, labels.where(~held_out), "quality", TRAINING_ROWS))
    return score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"))
