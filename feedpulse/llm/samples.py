"""Held-out documents, and bounded samples for fitting classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: str, folds: int) -> Column:
    """A document's fold: the CRC-32 of its identifier as text, modulo ``folds``; a null identifier is in fold 0."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds, F.lit(0))


def at_most(rows: DataFrame, most: int, seed: int = 11) -> DataFrame:
    """About ``most`` rows drawn at random, or all if there are no more."""
    total = rows.count()
    return rows if total <= most else rows.sample(most / total, seed=seed)


def calibration(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """``a`` and ``b`` for which ``1 / (1 + exp(-(a * score + b)))`` fits the labels best (Platt scaling)."""
    # labels are drawn in a little, so that cleanly separated classes have a finite fit
    ones = labels.sum()
    target = np.where(labels == 1, (ones + 1) / (ones + 2), 1 / (len(labels) - ones + 2))
    x, fit = np.stack([scores, np.ones(len(scores))], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(2), x.T @ (target - p) - 1e-4 * fit)
        fit += np.clip(step, -5, 5)
    return float(fit[0]), float(fit[1])


def probability(scores: np.ndarray, fit: tuple[float, float]) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(fit[0] * scores + fit[1], -30, 30)))


def labelled_texts(docs: DataFrame, labels: DataFrame, label_col: str, most: int, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Rows ``id, text, label`` of about ``most`` labelled documents.

    Documents with a null label or without a row in ``docs`` are left out; of labels
    repeated for a document the largest counts.
    """
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    known = known.groupBy(F.col(id_col).alias("label_id")).agg(F.max(label_col).cast("int").alias("label"))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return texts.join(F.broadcast(at_most(known, most)), F.col("id") == F.col("label_id")).select("id", "text", "label")
