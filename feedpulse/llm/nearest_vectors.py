"""Nearest vectors, found in neighbouring windows of several space-filling curves.

For each of :data:`ORDERINGS` orderings, vectors are projected to a few dimensions, shifted,
and put in the order in which a Hilbert curve passes them.  Vectors close to each other are
then often, but not always, close in that order; another projection and shift separates
other pairs.  An ordering is cut into :data:`SLOTS` slots with as many rows each, found from a
sample.  A query meets the rows of its own slot and of the slots around it in every
ordering; the nearest of each are merged, and ranked by their distance in full.

How many slots around it a query needs depends on the vectors.  The nearest of a few sample
queries are therefore looked for among all rows, and the window is made as wide as needed to
meet :data:`RECALL` of them.  Clustered vectors have narrow windows; vectors without any
structure have no order that keeps neighbours together, and their windows cover much of the table.

Ranges of slots are tasks of their own.  Of equal vectors only as many as can be among the
nearest are kept as candidates, those with the smallest ids, and equal queries are searched
once, so a vector that many rows share fills no task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.llm.samples import at_most
from feedpulse.llm.vector_codes import is_finite
from feedpulse.llm.work import stored
from feedpulse.session import ship_package

NEAREST = 10
ORDERINGS = 3
SLOTS = 256
#: Share of the true nearest that windows are widened to meet, over the sample queries.
RECALL = 0.95
#: Rows that orderings are fitted to, and queries whose nearest are looked for among all rows.
FIT_ROWS = 8192
SAMPLE_QUERIES = 64

_DIMENSIONS, _BITS = 7, 8
#: Candidates that a task holds, and distances computed at once.
_TASK_ROWS, _AT_ONCE = 100_000, 1 << 21


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places along a Hilbert curve of grid cells, given as rows of coordinates below ``2 ** bits``.

    Follows the published transform of coordinates by exchanges and inversions of low bits,
    the highest bit first, and a Gray code at the end.
    """
    x = cells.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for row in x:
            inverts = row >> bit & 1 == 1
            swap = np.where(inverts, 0, (x[0] ^ row) & low)
            x[0] ^= np.where(inverts, low, swap)
            row ^= swap
    for one, other in zip(x[1:], x):
        one ^= other
    flips = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= flips
    key = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for row in x:
            key = key << 1 | row >> bit & 1
    return key


@dataclass
class Orderings:
    """Projections, with the grid and the slots' first keys of each."""

    projections: list[np.ndarray]
    origins: list[np.ndarray]
    widths: list[np.ndarray]
    starts: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, seed: int = 7) -> Orderings:
        rng, out = np.random.default_rng(seed), cls([], [], [], [])
        for _ in range(ORDERINGS):
            size = sample.shape[1]
            turn = np.linalg.qr(rng.normal(size=(size, min(_DIMENSIONS, size))))[0]
            seen = sample @ turn
            spread = np.maximum(seen.std(axis=0), 1e-300)
            # a grid of eight deviations, shifted by up to one; what lies beyond is in its outer cells
            out.projections.append(turn)
            out.widths.append(8 * spread / (1 << _BITS))
            out.origins.append(seen.mean(axis=0) - spread * (4 - rng.uniform(-1, 1, turn.shape[1])))
            out.starts.append(np.zeros(0, np.int64))
            keys = np.sort(out._keys(sample, len(out.starts) - 1))
            out.starts[-1] = keys[[len(keys) * s // SLOTS for s in range(1, SLOTS)]]
        return out

    def _keys(self, x: np.ndarray, ordering: int) -> np.ndarray:
        cells = np.floor((x @ self.projections[ordering] - self.origins[ordering]) / self.widths[ordering])
        return hilbert_keys(np.clip(cells, 0, (1 << _BITS) - 1), _BITS)

    def slots(self, x: np.ndarray) -> np.ndarray:
        """Each vector's slot in every ordering, one ordering a row."""
        return np.stack([np.searchsorted(starts, self._keys(x, n), "right") for n, starts in enumerate(self.starts)])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _nearest_of(queries: np.ndarray, candidates: np.ndarray, ids: np.ndarray, most: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query, the places of its nearest candidates and their exact distances; ties go to smaller ids."""
    squares, step = (candidates * candidates).sum(axis=1), max(1, _AT_ONCE // max(1, len(candidates)))
    for at in range(0, len(queries), step):
        some = queries[at:at + step]
        rough = squares - 2 * (some @ candidates.T)  # the squared distance, less the query's own square
        last = np.partition(rough, most - 1, axis=1)[:, most - 1] if len(candidates) > most else np.full(len(some), np.inf)
        slack = 1e-9 * ((some * some).sum(axis=1) + squares.max(initial=0))
        for n, query in enumerate(some):
            near = np.flatnonzero(rough[n] <= last[n] + slack[n])
            far = np.sqrt(((candidates[near] - query) ** 2).sum(axis=1))
            first = np.lexsort((ids[near], far))[:most]
            yield at + n, near[first], far[first]


def _ranked(hits: DataFrame, most: int) -> DataFrame:
    """The nearest ``most`` rows of each query, once each."""
    once = hits.groupBy("query", "id").agg(F.min("score").alias("score"))
    return once.withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy("score", "id"))).where(F.col("place") <= most)


def window_for(orderings: Orderings, queries: list[np.ndarray], nearest: list[np.ndarray]) -> int:
    """How many slots on either side of a query's hold :data:`RECALL` of its nearest, in some ordering."""
    apart = [np.abs(orderings.slots(near) - orderings.slots(query[None])).min(axis=0) for query, near in zip(queries, nearest) if len(near)]
    return int(np.quantile(np.concatenate(apart), RECALL, method="higher")) if apart else 0


def search(vectors: DataFrame, queries: DataFrame, most: int = NEAREST, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``most`` nearest rows of ``vectors`` found for each row of ``queries``, by Euclidean distance.

    A query's own id is not among its nearest.  Vectors that are null, zero or of another length
    than most, or hold null or non-finite components, take no part on either side.  Repeated
    rows of ``vectors`` count once, and those of ``queries`` each return their rows; other
    columns are ignored, whatever their names.

    Returns ``query_id, rank`` (from 1), ``vec_id, score``.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    usable = lambda df: df.where(is_finite(vector_col) & F.exists(vector_col, lambda x: x != 0)).select(
        F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    id_type = vectors.schema[id_col].dataType.simpleString()
    output = f"query_id {queries.schema[id_col].dataType.simpleString()}, rank int, vec_id {id_type}, score double"
    equal = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    # one more than wanted, since a query may be among them
    rows = stored(usable(vectors).withColumn("equal", equal).where(F.col("equal") <= most + 1).distinct().drop("equal"), "vectors")
    total = rows.count()
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if not sizes:
        return spark.createDataFrame([], output)
    rows = rows.where(F.size("vector") == sizes.size)
    # equal queries share a number, and are searched as one
    asked = stored(usable(queries).where(F.size("vector") == sizes.size).withColumn(
        "query", F.concat(F.hex(F.xxhash64("vector")), F.hex(F.hash("vector")))), "queries")
    once = asked.groupBy("query").agg(F.first("vector").alias("vector"))

    orderings = Orderings.fit(np.array([r.vector for r in at_most(rows.select("vector"), FIT_ROWS).collect()], float))
    sample = once.orderBy("query").limit(SAMPLE_QUERIES).collect()  # in the order of hashes, so at random
    if not sample:
        return spark.createDataFrame([], output)
    sampled = np.array([r.vector for r in sample], float)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ids, x = batch.column(0), _matrix(batch.column(1))
                for n, near, far in _nearest_of(sampled, x, ids.to_numpy(zero_copy_only=False), most + 1):
                    yield pa.RecordBatch.from_arrays([pa.array([n] * len(near), pa.int32()), ids.take(near), pa.array(far), batch.column(1).take(near)],
                                                     ["query", "id", "score", "vector"])

    found = rows.mapInArrow(scan, f"query int, id {id_type}, score double, vector {rows.schema['vector'].dataType.simpleString()}")
    near: list[list] = [[] for _ in sample]
    place = F.row_number().over(Window.partitionBy("query").orderBy("score", "id"))
    for r in found.withColumn("place", place).where(F.col("place") <= most + 1).collect():
        if r.score > 0:
            near[r.query].append(r.vector)
    around = window_for(orderings, list(sampled), [np.array(v, float) for v in near])

    ranges = min(SLOTS, max(-(-int(spark.conf.get("spark.sql.shuffle.partitions")) // ORDERINGS), -(-total // _TASK_ROWS)))
    range_of = np.arange(SLOTS) * ranges // SLOTS

    def placed(asks: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                for n, slots in enumerate(orderings.slots(_matrix(batch.column(1)))):
                    wide = around if asks else 0
                    first, last = (range_of[np.clip(slots + side, 0, SLOTS - 1)] for side in (-wide, wide))
                    for step in range(int((last - first).max()) + 1):  # every range that the window reaches into
                        own = np.flatnonzero(first + step <= last)
                        some = batch.take(pa.array(own))
                        keys = [some.column(0), pa.nulls(len(own), batch.schema.types[0])]
                        task = n * ranges + first[own] + step
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(task, pa.int32()), pa.array([asks] * len(own)), pa.array(slots[own], pa.int32()),
                             pa.nulls(len(own), id_arrow) if asks else keys[0], keys[0] if asks else pa.nulls(len(own), pa.string()), some.column(1)],
                            ["task", "asks", "slot", "id", "query", "vector"])

        return run

    id_arrow = pa.int64() if id_type == "bigint" else pa.int32() if id_type == "int" else pa.string()
    shape = f"task int, asks boolean, slot int, id {id_type}, query string, vector {rows.schema['vector'].dataType.simpleString()}"

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, held, index = None, [], None  # candidates come before the queries of a task, both by slot
        for batch in batches:
            tasks = batch.column("task").to_numpy()
            asks = batch.column("asks").to_numpy(zero_copy_only=False)
            bounds = [0, *(np.flatnonzero((np.diff(tasks) != 0) | np.diff(asks)) + 1).tolist(), len(tasks)]
            for a, b in zip(bounds, bounds[1:]):
                if a == b:
                    continue
                part = batch.slice(a, b - a)
                if tasks[a] != task:
                    task, held, index = tasks[a], [], None
                if not asks[a]:
                    held.append(part)
                    continue
                if not held:
                    continue
                if index is None:
                    ids = pa.chunked_array([h.column("id") for h in held]).combine_chunks()
                    index = ids, ids.to_numpy(zero_copy_only=False), np.concatenate([_matrix(h.column("vector")) for h in held]), \
                        np.concatenate([h.column("slot").to_numpy() for h in held])
                ids, numbers, x, slots = index
                asked_at, queries = part.column("slot").to_numpy(), _matrix(part.column("vector"))
                windows = np.stack([np.searchsorted(slots, asked_at - around), np.searchsorted(slots, asked_at + around, "right")], axis=1)
                for low, high in np.unique(windows, axis=0):
                    own = np.flatnonzero((windows == (low, high)).all(axis=1))
                    hits = list(_nearest_of(queries[own], x[low:high], numbers[low:high], most + 1)) if high > low else []
                    if hits:
                        which = np.repeat(own[[n for n, _, _ in hits]], [len(near) for _, near, _ in hits])
                        yield pa.RecordBatch.from_arrays(
                            [part.column("query").take(pa.array(which)), ids.take(pa.array(low + np.concatenate([near for _, near, _ in hits]))),
                             pa.array(np.concatenate([far for _, _, far in hits]))], ["query", "id", "score"])

    both = rows.mapInArrow(placed(False), shape).unionByName(once.mapInArrow(placed(True), shape))
    hits = (both.repartitionById(ORDERINGS * ranges, "task").sortWithinPartitions("task", "asks", "slot")
            .mapInArrow(meet, f"query string, id {id_type}, score double"))
    lists = _ranked(hits, most + 1).groupBy("query").agg(F.sort_array(F.collect_list(F.struct("score", "id"))).alias("near"))
    others = F.slice(F.filter("near", lambda n: ~n["id"].eqNullSafe(F.col("query_id"))), 1, most)
    named = asked.select("query", F.col("id").alias("query_id")).join(lists, "query").select("query_id", F.posexplode(others).alias("at", "found"))
    return named.select("query_id", (F.col("at") + 1).alias("rank"), F.col("found.id").alias("vec_id"), F.col("found.score").alias("score"))


def nearest_of_every_hundredth(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest of every hundredth vector."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return search(vectors, vectors.where(F.col("vec_id") % 100 == 0))
