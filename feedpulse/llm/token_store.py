"""Token ids stored in directly addressable codes.

An id is cut into bytes, the lowest first.  Level 0 holds the first byte of every
id, and a bitmap says which ids go on; level 1 holds the next byte of those ids
only, and so on.  A rank directory beside each bitmap counts the ids that went on
before each block of 512, so the place of any id's next byte is one look-up and one
count of bits away.  Any token is read without decoding those around it.

Documents are written in ascending order of their identifiers, in segments of
about a million tokens.  Segments are rows of a Parquet table, so that they can be
written to and read from any store that Spark reaches, and a failed task leaves none.

A segment's bytes are, all little-endian: the number of levels (uint32); for each
level the number of its ids (uint64), their bytes, the bitmap (least significant bit
first) and the directory (uint32 for each 512 ids).
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.llm.word_ids import worker_word_ids
from feedpulse.session import new_work_path, ship_package

END_ID = 2
SEGMENT_TOKENS = 1 << 20
_BLOCK = 512
#: Documents encoded at once.
_AT_ONCE = 256


def pack(ids: np.ndarray) -> bytes:
    """The segment that holds unsigned 32-bit ``ids``."""
    levels, rest = [], ids.astype(np.uint32)
    while True:
        goes_on = rest > 0xFF
        counts = np.add.reduceat(goes_on, np.arange(0, len(rest), _BLOCK), dtype=np.uint32) if len(rest) else np.zeros(0, np.uint32)
        before = (np.cumsum(counts) - counts).astype("<u4")
        levels.append(b"".join([np.uint64(len(rest)).astype("<u8").tobytes(), (rest & 0xFF).astype(np.uint8).tobytes(),
                                np.packbits(goes_on, bitorder="little").tobytes(), before.tobytes()]))
        rest = rest[goes_on] >> 8
        if not len(rest):
            return np.uint32(len(levels)).astype("<u4").tobytes() + b"".join(levels)


class Segment:
    """Reads tokens from the bytes that :func:`pack` returns."""

    def __init__(self, data: bytes) -> None:
        self.levels, at = [], 4
        for _ in range(int(np.frombuffer(data, "<u4", 1)[0])):
            size = int(np.frombuffer(data, "<u8", 1, at)[0])
            bits, blocks = -(-size // 8), -(-size // _BLOCK)
            at += 8
            self.levels.append((np.frombuffer(data, np.uint8, size, at), np.frombuffer(data, np.uint8, bits, at + size),
                                np.frombuffer(data, "<u4", blocks, at + size + bits)))
            at += size + bits + 4 * blocks

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, place: int) -> int:
        """One id, by its place in the segment."""
        value = 0
        for level, (chunks, bitmap, before) in enumerate(self.levels):
            value |= int(chunks[place]) << 8 * level
            if not bitmap[place >> 3] >> (place & 7) & 1:
                return value
            block = place // _BLOCK
            bits = np.unpackbits(bitmap[block * _BLOCK >> 3:(place >> 3) + 1], bitorder="little")
            place = int(before[block]) + int(bits[:place % _BLOCK].sum())
        return value

    def ids(self) -> np.ndarray:
        """All ids."""
        out = np.zeros(len(self), np.uint32)
        places = np.arange(len(self))
        for level, (chunks, bitmap, _) in enumerate(self.levels):
            out[places] |= chunks.astype(np.uint32) << np.uint32(8 * level)
            places = places[np.unpackbits(bitmap, count=len(chunks), bitorder="little").astype(bool)]
        return out


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 end_id: int = END_ID) -> None:
    """Encode every text and write the ids to a new table at ``path``.

    Null counts as the empty text, which has ``end_id`` only.  Repeated
    identifiers are stored once for each row, ordered by their text.

    The table's rows are segments: ``part`` and ``first`` order them (``first``
    counts the part's earlier tokens), ``ids`` and ``ends`` say which documents a
    segment holds and where each ends, and ``codes`` holds the tokens.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = ["part", "first", "ids", "ends", "codes"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, first = worker_word_ids(definition), TaskContext.get().partitionId(), 0
        end = np.array([end_id], np.uint32)
        ids, tokens, size = [], [], 0

        def segment() -> pa.RecordBatch:
            ends = np.cumsum([len(t) for t in tokens])
            columns = [pa.array([part], pa.int32()), pa.array([first], pa.int64()), pa.array([pa.concat_arrays(ids).to_pylist()], pa.list_(ids[0].type)),
                       pa.array([ends.tolist()], pa.list_(pa.int64())), pa.array([pack(np.concatenate(tokens))], pa.binary())]
            return pa.RecordBatch.from_arrays(columns, names)

        for batch in batches:
            for at in range(0, batch.num_rows, _AT_ONCE):
                some = batch.slice(at, _AT_ONCE)
                ids.append(some.column(0))
                tokens += [np.concatenate([t, end]) for t in encoder.encode(some.column(1).to_pylist())]
                size = sum(map(len, tokens[-some.num_rows:])) + size
                if size >= SEGMENT_TOKENS:
                    yield segment()
                    ids, tokens, size, first = [], [], 0, first + size
        if tokens:
            yield segment()

    ordered = rows.repartitionByRange(partitions, "id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(run, f"part int, first long, ids array<{id_type}>, ends array<long>, codes binary").write.parquet(path)


def read_documents(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """One row per stored document: ``<id_col>, start, n_tokens, ids_crc32``.

    ``start`` counts the tokens of all documents before it.
    """
    ship_package(spark)
    segments = spark.read.parquet(path)
    id_type = segments.schema["ids"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, first, ids, ends, codes in zip(*batch.columns):
                tokens, stops = Segment(codes.as_py()).ids().astype("<u4"), ends.values.to_numpy()
                starts = np.r_[0, stops[:-1]]
                crcs = [zlib.crc32(tokens[a:b]) for a, b in zip(starts, stops)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(stops), part.as_py(), np.int32)), ids.values, pa.array(starts + first.as_py()),
                     pa.array(stops - starts), pa.array(crcs, pa.int64())], ["part", "id", "start", "n_tokens", "ids_crc32"])

    found = segments.select("part", "first", "ids", "ends", "codes").mapInArrow(
        run, f"part int, id {id_type}, start long, n_tokens long, ids_crc32 long")
    sizes = segments.groupBy("part").agg(F.max(F.col("first") + F.element_at("ends", -1)).alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each part
    before = sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    return found.join(F.broadcast(before), "part").select(
        F.col("id").alias(id_col), (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def stored_documents(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where each document's tokens lie in a token store of all documents."""
    path = new_work_path(spark, "tokens")
    write_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), path,
                 tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_documents(spark, path)
