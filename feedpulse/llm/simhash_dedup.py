"""Near copies by SimHash fingerprints, linked through a covering code.

A fingerprint has 64 bits; bit ``b`` is set if it is set in more than half of the
hashes of the document's word shingles.  Two documents are linked when their
fingerprints differ in at most ``distance`` bits, and linked documents form groups.

Comparing all fingerprints is out of the question, so they meet at anchors.  The
64 bits are cut into :data:`SECTIONS` sections; two linked fingerprints differ in
at most ``distance // SECTIONS`` bits in one of them.  The anchors of a section are
the words of a covering code: a Hamming code on its low 15 bits, with the other
bits free, so that every section value lies within one bit of an anchor.  Each
fingerprint is sent to every anchor within that radius plus the section's share
of the distance.  The anchor nearest to one of two linked fingerprints is then
reached by both, so no link is lost, and fingerprints are compared per anchor only.

An anchor's fingerprints are reduced to groups where they meet: each returns one
link to the smallest of its group, so a large group of near copies gives as many
links as it has fingerprints, not all its pairs.  Equal fingerprints meet once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.work import smallest_reachable, stored
from feedpulse.session import ship_package

SHINGLE_WORDS = 4
DISTANCE = 4
SEED = 42

SECTIONS = 3
_HAMMING_BITS = 15
#: Shingles whose bits are counted at once, which bounds the memory of very long texts.
_AT_ONCE = 1 << 16
#: Parts that a group's fingerprints are split into where they learn its least id.
_SPLITS = 16
#: Anchors with at most so many fingerprints are first searched for any link all together.
_SMALL = 48


def simhash(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a UTF-8 text; zero if it has no words.

    Words are separated by ASCII white space, and only A-Z are lower-cased.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(lengths)
    starts, size = (ends - lengths).tolist(), max(1, len(words) - shingle_words + 1)
    stops = (ends - 1)[min(shingle_words, len(words)) - 1:].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, size, _AT_ONCE):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[at:at + _AT_ONCE], stops[at:at + _AT_ONCE])], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > size, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Rows ``id, fingerprint`` (the 64 bits as a signed long), one per row of ``docs``."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((simhash(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long")


def _syndromes(values: np.ndarray) -> np.ndarray:
    """Which Hamming coset each section value is in; code words, the anchors, are in coset 0."""
    out = np.zeros(len(values), np.int64)
    for bit in range(_HAMMING_BITS):
        out ^= np.where(values >> bit & 1, bit + 1, 0)
    return out


def _flips(width: int, radius: int) -> list[np.ndarray]:
    """For each coset, the changes of at most ``radius`` bits that lead to an anchor."""
    masks = np.array([sum(1 << b for b in bits) for n in range(radius + 1) for bits in combinations(range(width), n)], np.int64)
    cosets = _syndromes(masks)
    return [masks[cosets == c] for c in range(_HAMMING_BITS + 1)]


def anchors_of(values: np.ndarray, distance: int = DISTANCE) -> tuple[np.ndarray, np.ndarray]:
    """Every anchor that each fingerprint is sent to, and the fingerprint's position in ``values``."""
    bits, anchors, places = values.view(np.uint64), [], []
    low = 0
    for section in range(SECTIONS):
        width = (64 - low) // (SECTIONS - section)
        part = (bits >> np.uint64(low) & np.uint64((1 << width) - 1)).astype(np.int64)
        cosets, flips = _syndromes(part), _flips(width, 1 + distance // SECTIONS)
        for coset, masks in enumerate(flips):
            own = np.flatnonzero(cosets == coset)
            anchors.append((part[own, None] ^ masks | section << 40).ravel())
            places.append(np.repeat(own, len(masks)))
        low += width
    return np.concatenate(anchors), np.concatenate(places)


def _group(members: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, int]]:
    """Groups of linked fingerprints among distinct ``members``, each with its smallest member."""
    left = members
    while len(left) > 1:
        reached, left = [left[:1]], left[1:]
        at = 0
        while at < len(reached) and len(left):
            for one in reached[at]:
                near = np.bitwise_count(left ^ one) <= distance
                if near.any():
                    reached.append(left[near])
                    left = left[~near]
                    if not len(left):
                        break
            at += 1
        if len(reached) > 1:
            group = np.concatenate(reached)
            yield group.view(np.int64), group.view(np.int64).min()


def _links_at_anchors(anchor: np.ndarray, member: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, int]]:
    """Links among rows sorted by anchor."""
    member = member.view(np.uint64)  # bits are counted in unsigned numbers
    starts = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    sizes = np.diff(np.r_[starts, len(anchor)])
    linked = sizes > _SMALL
    group = np.repeat(np.arange(len(starts)), sizes)
    for step in range(1, min(_SMALL, int(sizes.max(initial=0)))):
        near = (group[step:] == group[:-step]) & (np.bitwise_count(member[step:] ^ member[:-step]) <= distance)
        linked[group[step:][near]] = True
    for g in np.flatnonzero(linked):
        yield from _group(np.unique(member[starts[g]:starts[g] + sizes[g]]), distance)


def fingerprint_links(distinct: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Rows ``a, b`` that join all fingerprints within ``distance`` bits into groups.

    ``distinct`` has one column of distinct fingerprints.
    """
    ship_package(distinct.sparkSession)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            for at in range(0, len(values), 4096):
                part = values[at:at + 4096]
                anchor, place = anchors_of(part, distance)
                yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(part[place])], ["anchor", "member"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(anchor: np.ndarray, member: np.ndarray) -> Iterator[pa.RecordBatch]:
            for group, least in _links_at_anchors(anchor, member, distance):
                yield pa.RecordBatch.from_arrays([pa.array(group), pa.array(np.full(len(group), least))], ["a", "b"])

        held: list[tuple[np.ndarray, np.ndarray]] = []  # the rows of an anchor that may go on in the next batch
        for batch in batches:
            anchor, member = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            if not len(anchor):
                continue
            if held and anchor[0] == anchor[-1] == held[0][0][0]:
                held.append((anchor, member))
                continue
            last = int(np.searchsorted(anchor, anchor[-1]))
            rows = [*held, (anchor[:last], member[:last])]
            if held and held[0][0][0] == anchor[-1]:
                held = [*rows, (anchor[last:], member[last:])]
                continue
            yield from links(*(np.concatenate(x) for x in zip(*rows)))
            held = [(anchor[last:], member[last:])]
        if held:
            yield from links(*(np.concatenate(x) for x in zip(*held)))

    met = distinct.mapInArrow(spread, "anchor long, member long")
    return met.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "a long, b long").where("a <> b").distinct()


def group_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """One row per row of ``docs`` with its fingerprint and the smallest id of its group.

    Null, empty and blank texts have fingerprint zero and are linked like any
    other.  A text of fewer than ``shingle_words`` words is one shingle.  Repeated
    rows each return a row; other columns are ignored, whatever their names.

    Returns ``<id_col>, fingerprint`` (16 hexadecimal digits) and ``component_id``.
    """
    marked = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    named = _least_of_groups(marked, F.col("id"), distance)
    return marked.join(named, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("least").alias("component_id"))


def _least_of_groups(marked: DataFrame, value: Column, distance: int) -> DataFrame:
    """Rows ``fingerprint, least``: the least ``value`` among all rows of ``marked`` whose fingerprints are linked to this one.

    A group may hold most fingerprints, so its least value is repeated for :data:`_SPLITS`
    parts of it, which are joined apart.
    """
    distinct = marked.groupBy("fingerprint").agg(F.min(value).alias("least"))
    roots = smallest_reachable(fingerprint_links(distinct.select("fingerprint"), distance))
    rooted = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("least").alias("of_group"), F.count(F.lit(1)).alias("n")).where("n > 1")
    parts = groups.select("root", "of_group", F.explode(F.sequence(F.lit(0), F.lit(_SPLITS - 1))).alias("part"))
    named = rooted.withColumn("part", F.pmod("fingerprint", F.lit(_SPLITS)).cast("int")).join(parts, ["root", "part"], "left")
    return named.select("fingerprint", F.coalesce("of_group", "least").alias("least"))


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """One row of ``docs``, all columns, of each group of near copies: that with the smallest id, null last.

    Of rows that share the smallest id, the one with the least text hash stays, and one of
    equal ones; rows that only share their id with a near copy are not touched.
    """
    own = F.struct(F.col(id_col).isNull().alias("none"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash"))
    marked = stored(fingerprints(docs.select(own.alias("own"), F.col(text_col).alias("text")), "own", "text", shingle_words), "fingerprints")
    rated = marked.join(_least_of_groups(marked, F.col("id"), distance), "fingerprint")
    same = lambda rows: docs[id_col].eqNullSafe(rows["id.id"]) & (F.xxhash64(docs[text_col]) == rows["id.hash"])
    later = rated.where("id <> least").select("id").distinct()
    kept = docs.join(later, same(later), "left_anti")
    again = rated.where("id = least").groupBy("id").count().where("count > 1").select("id")
    if again.isEmpty():
        return kept
    return kept.join(again, same(again), "left_anti").unionByName(
        kept.join(again, same(again), "left_semi").dropDuplicates([id_col, text_col]))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near copies of each other."""
    return group_near_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
