"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry.

Codebooks are found with Lloyd's rounds: assign every part to its nearest entry, then move
each entry to the mean of its parts.  All of it is done in whole numbers, so that results do
not depend on how rows are dealt to tasks.

Most parts soon keep their entry, and many entries stop moving.  Each part is therefore
stored with its entry and the exact distance to it.  If that entry has not moved, the
others that have not moved either are still no nearer, so the part is only compared with
entries that have.  All other parts are compared with the whole codebook.  Of equally near
entries the one with the lowest index is taken, either way.

Vectors are stored in blocks of an Arrow batch each, together with that state and the sums
and counts of their parts by entry.  A round writes the blocks anew and then adds up the
sums; what reaches Spark's driver has the size of the codebooks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.work import remove_stored, stored_at
from feedpulse.operators.joins import broadcast_if_small
from feedpulse.session import ship_package

PARTS = 8
ENTRIES = 16
ROUNDS = 6
#: Components are multiplied by this and cut to whole numbers.
SCALE = 4096
#: Whole numbers beyond this count as it, so that sums of squares fit 64 bits.
MOST = 1 << 28

_BLOCK = "ids {ids}, labels {labels}, size int, numbers binary, codes binary, errors binary, sums array<long>, counts array<long>"


def is_finite(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.col(vector).isNotNull() & ~F.coalesce(F.exists(vector, bad), F.lit(False))


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers in as few bytes each as the largest needs."""
    peak = int(np.abs(values).max(initial=0))
    return values.astype("<i2" if peak < 1 << 15 else "<i4" if peak < 1 << 31 else "<i8").tobytes()


def _unpacked(data: bytes, n: int) -> np.ndarray:
    return np.frombuffer(data, f"<i{len(data) // n}" if n else "<i8").astype(np.int64)


def _distances(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of parts to entries."""
    if max(np.abs(x).max(initial=0), np.abs(entries).max(initial=0)) < 1 << 20:  # exact in floating point, and faster
        x, entries = x.astype(float), entries.astype(float)
    found = (x * x).sum(axis=1)[:, None] - 2 * (x @ entries.T) + (entries * entries).sum(axis=1)
    return found.astype(np.int64)


def assign(x: np.ndarray, book: np.ndarray, moved: np.ndarray, codes: np.ndarray, errors: np.ndarray) -> None:
    """Bring the nearest entries of the parts ``x``, and the distances to them, up to date with a codebook.

    ``moved`` tells which entries changed since ``codes`` and ``errors`` were right.
    """
    settled = ~moved[codes]
    rest = np.flatnonzero(~settled)
    if len(rest):
        found = _distances(x[rest], book)
        codes[rest], errors[rest] = found.argmin(axis=1), found.min(axis=1)
    settled, others = np.flatnonzero(settled), np.flatnonzero(moved)
    if len(settled) and len(others):
        found = _distances(x[settled], book[others])
        near, code = found.min(axis=1), others[found.argmin(axis=1)]
        nearer = (near < errors[settled]) | (near == errors[settled]) & (code < codes[settled])
        codes[settled[nearer]], errors[settled[nearer]] = code[nearer], near[nearer]


@dataclass
class Compressed:
    """Rows ``<id_col>, code, error, label_error`` and the codebooks, by part, entry and position."""

    rows: DataFrame
    codebooks: np.ndarray

    @property
    def digest(self) -> str:
        """SHA-256 of all numbers in the codebooks, comma-joined."""
        return hashlib.sha256(",".join(map(str, self.codebooks.ravel().tolist())).encode()).hexdigest()


def compress(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
             parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Compressed:
    """Codes of all vectors but those that are null or hold null or non-finite components.

    ``code`` has two hexadecimal digits for each part, ``error`` is the squared distance to
    the entries in whole numbers, and ``label_error`` its sum over all rows with the same
    label, null included.  Codebooks begin with the vectors of the smallest ids; with fewer
    vectors than entries they are smaller.  Repeated rows each return a row; other columns
    are ignored, whatever their names.  All vectors must have one length, a multiple of ``parts``.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.where(is_finite(vector_col)).select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
    block = _BLOCK.format(ids=f"array<{rows.schema['id'].dataType.simpleString()}>",
                          labels=f"array<{rows.schema['label'].dataType.simpleString()}>")
    whole = lambda x: np.clip(np.floor(x * SCALE), -MOST, MOST).astype(np.int64)
    first = [whole(np.array(r.vector)) for r in rows.orderBy("id", "vector").limit(entries).collect()]
    if len({len(v) for v in first}) > 1 or first and len(first[0]) % parts:
        raise ValueError(f"vectors must have one length, a multiple of {parts}")
    width = len(first[0]) // parts if first else 0
    books = np.array(first, np.int64).reshape(len(first), parts, width).transpose(1, 0, 2)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if n := batch.num_rows:
                numbers = whole(batch.column(2).flatten().to_numpy(zero_copy_only=False))
                if len(numbers) != n * parts * width:
                    raise ValueError("vectors must have one length")
                values = [[batch.column(0)], [batch.column(1)], [n], [_packed(numbers)], [bytes(n * parts)], [bytes(2 * n * parts)], [[]], [[]]]
                types = [pa.list_(batch.schema.types[0]), pa.list_(batch.schema.types[1]), pa.int32(), *[pa.binary()] * 3, *[pa.list_(pa.int64())] * 2]
                yield pa.RecordBatch.from_arrays([pa.array([v[0].to_pylist()] if i < 2 else v, t) for i, (v, t) in enumerate(zip(values, types))],
                                                 ["ids", "labels", "size", "numbers", "codes", "errors", "sums", "counts"])

    def assigned(books: np.ndarray, moved: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(batch.num_rows):
                    held = batch.slice(at, 1)
                    n = held.column("size")[0].as_py()
                    numbers, errors = (_unpacked(held.column(c)[0].as_py(), n * parts * w).reshape(n, parts, w)
                                       for c, w in (("numbers", width), ("errors", 1)))
                    codes = np.frombuffer(held.column("codes")[0].as_py(), np.uint8).reshape(n, parts).astype(np.int64)
                    errors, sums, counts = errors[:, :, 0].copy(), np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
                    for p in range(parts):
                        x, code, error = numbers[:, p], codes[:, p], errors[:, p]
                        assign(x, books[p], moved[p], code, error)
                        counts[p] = np.bincount(code, minlength=len(books[p]))
                        np.add.at(sums[p], code, x)
                    new = {"codes": [codes.astype(np.uint8).tobytes()], "errors": [_packed(errors)],
                           "sums": [sums.ravel()], "counts": [counts.ravel()]}
                    yield pa.RecordBatch.from_arrays([pa.array(new[f.name], f.type) if f.name in new else held.column(f.name)
                                                      for f in held.schema], schema=held.schema)

        return run

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                n = batch.column("size")[at].as_py()
                digits = batch.column("codes")[at].as_py().hex()
                errors = _unpacked(batch.column("errors")[at].as_py(), n * parts).reshape(n, parts).sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("ids")[at].values, batch.column("labels")[at].values,
                     pa.array([digits[i:i + 2 * parts] for i in range(0, len(digits), 2 * parts)], pa.string()), pa.array(errors)],
                    ["id", "label", "code", "error"])

    state, path = stored_at(rows.mapInArrow(blocks, block), "vector-blocks")
    moved = np.ones(books.shape[:2], bool)
    for turn in range(rounds + 1 if len(first) else 0):
        before = path
        state, path = stored_at(state.mapInArrow(assigned(books, moved), block), "vector-blocks")
        remove_stored(spark, before)  # all of it is in the new table
        if turn < rounds:
            total = {c: np.zeros(size, np.int64) for c, size in (("sums", books.size), ("counts", moved.size))}
            for c, found in total.items():
                for row in state.select(F.posexplode(c)).groupBy("pos").agg(F.sum("col").alias("total")).collect():
                    found[row.pos] = row.total
            counts = total["counts"].reshape(moved.shape)
            means = total["sums"].reshape(books.shape) // np.maximum(counts, 1)[:, :, None]
            new = np.where(counts[:, :, None] > 0, means, books)
            books, moved = new, (new != books).any(axis=2)
    found = state.mapInArrow(codes, f"id {rows.schema['id'].dataType.simpleString()}, label {rows.schema['label'].dataType.simpleString()}, "
                                    "code string, error long")
    by_label = found.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    summed = found.join(broadcast_if_small(by_label), F.col("label").eqNullSafe(F.col("of_label")))
    return Compressed(summed.select(F.col("id").alias(id_col), "code", "error", "label_error"), books)


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of every vector, its error, and a digest of the codebooks."""
    found = compress(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return found.rows.withColumn("codebooks_sha256", F.lit(found.digest))
