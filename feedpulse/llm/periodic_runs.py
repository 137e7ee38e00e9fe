"""Stretches of text that repeat themselves over and over, and texts with the repeats cut out.

A run is a stretch of consecutive words that are the same a period apart, at least
:data:`LEAST_REPEATS` periods and :data:`LEAST_WORDS` words long, and no longer stretch
around it has that period.  Its period is its smallest.

Short periods are found by comparing the text with itself moved by each of them.  Longer
ones would take too many such scans, so they are looked for by scale, one for each
doubling.  At a scale, sequences of as many words as its longest period are hashed, and
the least hashes of every window of half that length are picked out.  Inside a run, windows
a period apart hold the same sequences and so the same least hash, and no two places less
than a period apart hold the same sequence.  The next place with an equal least hash is
then exactly a period away; such pairs are the seeds that are extended, word by word, to
whole runs.  The work grows with the text's length times the number of scales squared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.session import ship_package

LEAST_WORDS = 6
LEAST_REPEATS = 4

#: Periods up to this are found by scanning the text at each lag.
_SHORT = 8
#: Bytes of text searched at once; a longer text is searched alone.
_AT_ONCE = 4 << 20


def _least_length(period: int) -> int:
    return max(LEAST_WORDS, LEAST_REPEATS * period)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ x >> np.uint64(29)


def _over_windows(choose: np.ufunc, x: np.ndarray, half: int) -> np.ndarray:
    """The least or greatest of every ``half + 1`` values in a row; ``half`` is a power of two."""
    width = 1
    while width < half:
        x = choose(x[:-width], x[width:])
        width *= 2
    return choose(x[:-1], x[1:])


def _seeds(words: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Places and periods over :data:`_SHORT` at which words may begin to repeat.

    ``words`` holds texts of the given sizes in a row, each ended by a number of its own.
    """
    place, hashes, length = np.arange(len(words)), _mixed(words.view(np.uint64)), 1
    while True:
        hashes = _mixed(hashes[:-length] * np.uint64(0xD6E8FEB86659FD93) + hashes[length:])
        place, length = place[:len(hashes)], 2 * length
        if length <= _SHORT:
            continue
        half = length // 2
        long = sizes > _least_length(half + 1)
        if not long.any():
            return
        if not long.all():  # short texts have no runs at this scale, nor at the next
            kept = np.repeat(long, sizes)[:len(hashes)]
            place, hashes, sizes = place[kept], hashes[kept], sizes[long]
        if len(hashes) <= 2 * length:
            hashes = np.r_[hashes, np.arange(2 * length, dtype=np.uint64)]  # so that windows fit; these match nothing
            place = np.r_[place, np.full(2 * length, len(words))]
        least = np.pad(_over_windows(np.minimum, hashes, half), half)
        picked = np.flatnonzero(_over_windows(np.maximum, least, half) == hashes)
        picked = picked[np.argsort(hashes[picked], kind="stable")]
        apart = np.diff(picked)
        pairs = np.flatnonzero((hashes[picked[1:]] == hashes[picked[:-1]]) & (apart > half) & (apart <= length))
        yield from zip(place[picked[pairs]].tolist(), apart[pairs].tolist())


def _alike(a: np.ndarray, b: np.ndarray) -> int:
    """How many values the two begin with in common."""
    size, at, step = min(len(a), len(b)), 0, 64
    while at < size:
        differ = np.flatnonzero(a[at:min(size, at + step)] != b[at:min(size, at + step)])
        if len(differ):
            return at + int(differ[0])
        at, step = at + step, 2 * step
    return size


def _is_smallest(run: np.ndarray, period: int) -> bool:
    """Whether a run has no smaller period; it would divide this one, as the run holds both of them in full."""
    return not any(period % part == 0 and np.array_equal(run[period // part:], run[:-(period // part)])
                   for part in range(2, period + 1))


def find_runs(words: np.ndarray, sizes: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run, in order.

    ``words`` holds equal numbers for equal words of some texts in a row, each text ended by
    a number of its own, which ``sizes`` counts.
    """
    found = []
    for period in range(1, min(_SHORT, len(words) - 1) + 1):
        edges = np.flatnonzero(np.diff(words[period:] == words[:-period], prepend=False, append=False))
        starts, lengths = edges[::2], edges[1::2] - edges[::2] + period
        long = lengths >= _least_length(period)
        found += zip(starts[long].tolist(), lengths[long].tolist(), [period] * int(long.sum()))
    ends: dict[int, int] = {}  # of the last run of each period
    for at, period in sorted(_seeds(words, sizes)):
        if at < ends.get(period, 0):
            continue
        start = at - _alike(words[:at][::-1], words[:at + period][::-1])
        end = at + period + _alike(words[at:], words[at + period:])
        ends[period] = end - period
        if end - start >= _least_length(period):
            found.append((start, end - start, period))
    return sorted(r for r in found if _is_smallest(words[r[0]:r[0] + r[1]], r[2]))


def _searched(texts: list[bytes | None]) -> Iterator[tuple[list[tuple[int, int, int]], bytes]]:
    """The runs of each text, and the text without their repeats."""
    split = [(t or b"").split() for t in texts]
    sizes = np.array([len(w) + 1 for w in split])
    starts = np.cumsum(sizes) - sizes
    flat = pa.array([word for words in split for word in (*words, None)], pa.binary()).dictionary_encode().indices
    words = flat.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    words[starts + sizes - 1] = -1 - np.arange(len(texts))
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, length, period in find_runs(words, sizes):
        text = int(np.searchsorted(starts, start, "right")) - 1
        runs[text].append((start - int(starts[text]), length, period))
    for words, own in zip(split, runs):
        if own:
            dropped = np.zeros(len(words) + 1, np.int64)
            for start, length, period in own:
                dropped[start + period] += 1
                dropped[start + length] -= 1
            words = [w for w, d in zip(words, np.cumsum(dropped)) if not d]
        yield own, b" ".join(words)


def _in_parts(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in slices of about :data:`_AT_ONCE` bytes."""
    sizes = np.array([len(t.as_buffer() or b"") if t.is_valid else 0 for t in texts])
    part = np.cumsum(sizes) // _AT_ONCE
    bounds = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    for a, b in zip(bounds, bounds[1:]):
        yield texts.slice(a, b - a)


def repeated_stretches(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows ``<id_col>, runs, collapsed``, one per row of ``docs``.

    ``runs`` lists start, length and period of every run, in words numbered from 0, by start
    and then period.  ``collapsed`` is the text's words joined by single spaces, without those
    that follow the first period of a run.  Words are separated by ASCII white space.

    Null, empty and blank texts have no runs and collapse to an empty text.  Repeated rows
    each return a row; other columns are ignored, whatever their names.
    """
    ship_package(docs.sparkSession)
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in _in_parts(batch.column(1)):
                found = list(_searched(texts.to_pylist()))
                runs = pa.array([[dict(zip(("start", "length", "period"), r)) for r in own] for own, _ in found], run_type)
                collapsed = pa.array([text for _, text in found], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), runs, collapsed], ["id", "runs", "collapsed"])
                at += len(texts)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    found = rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, "
                                 "runs array<struct<start: long, length: long, period: long>>, collapsed binary")
    return found.select(F.col("id").alias(id_col), "runs", F.col("collapsed").cast("string").alias("collapsed"))


def summarised_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: how many runs it has, the strongest of them, and digests of all runs and of the collapsed text.

    The strongest run has the most periods; of equals, the first and then the one with the
    smallest period counts.  Without runs its columns are null.
    """
    found = repeated_stretches(docs, id_col, text_col)
    order = lambda r: F.struct((-r["length"] / r["period"]).alias("periods"), r["start"].alias("start"), r["period"].alias("period"),
                               r["length"].alias("length"))
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    return found.withColumn("best", F.array_min(F.transform("runs", order))).select(
        id_col, F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length DIV best.period").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
