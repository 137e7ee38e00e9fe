"""Benchmark passages inside documents, found by winnowing.

A contaminated span is any run of :data:`SPAN` consecutive words of a benchmark
item; an item with fewer words counts as a whole.  Winnowing hashes every run of
``GRAM`` words and keeps, of each ``SPAN - GRAM + 1`` consecutive hashes, the
smallest.  The choice depends only on the words of the span, so a span that a
document and an item share has the same fingerprint on both sides.  Document
fingerprints are joined with those of the benchmark's spans, and each hit is
extended to the whole span and compared word by word.

Fingerprints are looked up where the document is read: unless the benchmark is
too large to broadcast, a document's words are never shuffled, only its hits are.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPAN = 10
GRAM = 4

#: A benchmark of at most so many characters is broadcast; the marks of documents are shuffled to a larger one.
BROADCAST_CHARS = 4_000_000

#: Words of a document that are searched at once, which bounds the memory of very long texts.
CHUNK_WORDS = 8192

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Low bits of a fingerprint that hold its word position; the rest hold the hash.
_PLACE_BITS = 30


def words(text: Column) -> Column:
    """Runs of digits, ASCII letters in lower case and non-ASCII characters."""
    known = F.coalesce(text, F.lit(""))
    lower = F.when(F.octet_length(known) == F.length(known), F.lower(known)).otherwise(
        F.translate(known, _UPPER, _UPPER.lower()))
    return F.array_remove(F.split(lower, _SEPARATORS), "")


def _combine_runs(df: DataFrame, name: str, run: int, join: Callable[[Column, Column], Column]) -> DataFrame:
    """Replace each element of array ``name`` by ``join`` over the ``run`` elements that start there."""
    covered = 1
    while covered < run:
        step = min(covered, run - covered)
        left = F.greatest(F.size(name) - step, F.lit(0))
        df = df.withColumn(name, F.zip_with(F.slice(name, F.lit(1), left), F.slice(name, F.lit(step + 1), left), join))
        covered += step
    return df


def _winnow(df: DataFrame, name: str, gram: int, span: int) -> DataFrame:
    """Add array ``name``: for each ``span`` consecutive ``words``, the fingerprint chosen for it.

    A fingerprint holds the hash of ``gram`` words above and their position
    below, so that the smallest is also the leftmost of equal hashes.
    """
    df = df.withColumn(name, F.transform("words", lambda w: F.xxhash64(w)))
    df = _combine_runs(df, name, gram, lambda a, b: F.xxhash64(a, b))
    kind = F.lit(gram * 1_000_003 + span)
    df = df.withColumn(name, F.transform(name, lambda h, i: F.shiftleft(h.bitwiseXOR(kind), _PLACE_BITS).bitwiseOR(i.cast("long"))))
    return _combine_runs(df, name, span - gram + 1, lambda a, b: F.least(a, b))


def _hash(fingerprint: Column) -> Column:
    return F.shiftright(fingerprint, _PLACE_BITS)


def _place(fingerprint: Column) -> Column:
    return fingerprint.bitwiseAND(F.lit((1 << _PLACE_BITS) - 1)).cast("int")


def _item_spans(items: DataFrame, lengths: list[int]) -> DataFrame:
    """Rows ``item_hash, lead, span_words, item_id``: each span of each item, and the words before its fingerprint."""
    parts = []
    for span in lengths:
        own = items.where(F.size("words") >= SPAN) if span == SPAN else items.where(F.size("words") == span)
        chosen = _winnow(own, "chosen", min(GRAM, span) if span == SPAN else span, span)
        # split up before they are exploded: of a plain column Spark first filters out empty lists, and repeats
        # all steps that made the column for that, in a plan that takes hundreds of megabytes to make
        marks = F.transform("chosen", lambda mark: F.struct(_hash(mark).alias("hash"), _place(mark).alias("place")))
        parts.append(chosen.select("item_id", "words", F.posexplode(marks).alias("at", "mark")).select(
            F.col("mark.hash").alias("item_hash"), (F.col("mark.place") - F.col("at")).alias("lead"),
            F.slice("words", F.col("at") + 1, F.lit(span)).alias("span_words"), "item_id"))
    return reduce(DataFrame.unionByName, parts).distinct()


def shared_spans(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_id_col: str = "item_id", item_text_col: str = "text", all_docs: bool = False) -> DataFrame:
    """Rows ``row, id, text_hash, n_words, hit, item_id``: each span of an item in a row of ``docs``.

    ``hit`` has the words where the span starts and ends.  With ``all_docs`` every
    row of ``docs`` also has rows without a hit.
    """
    known = items.select(F.col(item_id_col).cast("string").alias("item_id"), F.col(item_text_col).alias("text"))
    known = known.select("item_id", F.length("text").alias("chars"), words(F.col("text")).alias("words")).where("size(words) > 0")
    facts = known.agg(F.sum("chars").alias("chars"), F.collect_set(F.least(F.size("words"), F.lit(SPAN))).alias("lengths")).first()
    lengths = sorted(facts.lengths)  # at most SPAN values

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                       F.xxhash64(text_col).alias("text_hash"), words(F.col(text_col)).alias("words"))
    # chunks overlap by less than a span, so that each span lies in one of them
    chunk = lambda at: F.struct(at.alias("offset"), F.slice("words", at + 1, F.lit(CHUNK_WORDS + SPAN - 1)).alias("words"))
    chunks = F.transform(F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(CHUNK_WORDS)), chunk)
    rows = rows.select("row", "id", "text_hash", F.size("words").alias("n_words"), F.explode(chunks).alias("chunk"))
    rows = rows.select("row", "id", "text_hash", "n_words", "chunk.*")
    marks = [F.array().cast("array<long>")]
    for span in lengths:
        rows = _winnow(rows, f"marks{span}", GRAM if span == SPAN else span, span)
        marks.append(F.array_distinct(f"marks{span}"))
    # each mark takes along the few words that a span through it can cover
    first = lambda mark: F.greatest(_place(mark) - (SPAN - GRAM), F.lit(0))
    around = lambda mark: F.struct(_hash(mark).alias("hash"), _place(mark).alias("place"), first(mark).alias("first"),
                                   F.slice("words", first(mark) + 1, F.lit(2 * SPAN - GRAM)).alias("near"))
    seen = F.transform(F.concat(*marks), around)
    if all_docs:  # a null closes each chunk
        seen = F.concat(seen, F.array(F.lit(None)))
    marked = rows.select("row", "id", "text_hash", "n_words", "offset", F.explode(seen).alias("seen")).select(
        "row", "id", "text_hash", "n_words", "offset", F.coalesce("seen.hash", F.xxhash64("row")).alias("hash"),
        "seen.place", "seen.first", "seen.near")

    if lengths:
        spans = _item_spans(known, lengths)
        start = F.col("place") - F.col("lead")
        same = (F.col("hash") == F.col("item_hash")) & (start >= F.col("first")) & (
            F.slice("near", F.greatest(start - F.col("first"), F.lit(0)) + 1, F.size("span_words")) == F.col("span_words"))
        marked = marked.join(F.broadcast(spans) if facts.chars <= BROADCAST_CHARS else spans, same, "left" if all_docs else "inner")
        start = F.col("offset") + start
        hit = F.when(F.col("item_id").isNotNull(), F.struct(start.alias("start"), (start + F.size("span_words")).alias("end")))
    else:
        marked = marked.withColumn("item_id", F.lit(None).cast("string"))
        hit = F.lit(None).cast("struct<start:int,end:int>")

    return marked.where("near IS NULL OR item_id IS NOT NULL").select(
        "row", "id", "text_hash", "n_words", hit.alias("hit"), "item_id")


def find_benchmark_text(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per row of ``docs`` with the benchmark text found in it.

    Null and empty texts have no words, on either side.  Repeated rows each
    return a row, items with equal text are all reported, and other columns are
    ignored, whatever their names.

    Returns ``<id_col>, n_words, n_hit, n_items, items_sha256, contaminated,
    text_hash, item_ids``: ``n_hit`` counts words inside any shared span,
    ``items_sha256`` is the digest of the sorted, comma-joined item ids.
    """
    per_doc = (shared_spans(docs, items, id_col, text_col, item_id_col, item_text_col, all_docs=True)
               .groupBy("row", "id", "text_hash", "n_words")
               .agg(F.array_sort(F.collect_set("hit")).alias("hits"), F.array_sort(F.collect_set("item_id")).alias("item_ids")))
    n_hit = F.aggregate(
        "hits", F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda seen, hit: F.struct(F.greatest(seen["end"], hit["end"]).alias("end"),
                                   (seen["n"] + F.greatest(hit["end"] - F.greatest(hit["start"], seen["end"]), F.lit(0))).alias("n")),
        lambda seen: seen["n"].cast("long"))
    return per_doc.select(
        F.col("id").alias(id_col), F.col("n_words").cast("long").alias("n_words"), n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"),
        "text_hash", "item_ids")


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, whose text shares no span with the benchmark.

    Null and empty texts stay, repeated rows stay or go together, and rows that only
    share an id with a contaminated one stay.
    """
    found = shared_spans(docs, items, id_col, text_col).where("item_id IS NOT NULL")
    found = found.select(F.col("id").alias("found_id"), F.col("text_hash").alias("found_hash")).distinct()
    return docs.join(found, docs[id_col].eqNullSafe(found.found_id)
                     & (F.xxhash64(docs[text_col]) == found.found_hash), "left_anti")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much benchmark text each document holds, and from which items."""
    return find_benchmark_text(spark.read.parquet(f"{data_dir}/documents.parquet"),
                               spark.read.parquet(f"{data_dir}/benchmark.parquet")).drop("item_ids")
