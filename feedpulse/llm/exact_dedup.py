"""Exact duplicates by sorting documents by content.

Texts are normalised by deleting ASCII white space.  Spark samples splitters
and range-partitions the rows by how the normalised text begins, an external sort
places equal texts next to each other, and a window over the sorted rows compares
neighbours in full.  Splitters hold the first characters and a hash, which tells
texts with a common beginning apart, so the sample stays small however long the
texts are.  Nothing relies on a hash or digest being unique: they only decide how
rows are spread over tasks.

A text that holds a large share of all rows would fill one range.  Such texts
are recognised in a bounded sample and dealt over many ranges by a hash of the
identifier; the few partial results for each are then combined.  A hot text
that the sample misses costs balance, never correctness.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"

#: Rows sampled to recognise texts that are repeated very often.
SAMPLE_ROWS = 20_000

#: Characters of a text that rows are first sorted by.
START_CHARS = 32


def without_white_space(text: Column) -> Column:
    """``text`` without any of :data:`WHITE_SPACE`; null becomes the empty string."""
    out = F.coalesce(text, F.lit(""))
    for char in WHITE_SPACE:
        out = F.replace(out, F.lit(char), F.lit(""))
    return out


def _hot_digests(texts: DataFrame, partitions: int) -> list[str]:
    """Digests of texts that hold more than a quarter of one partition's share of the rows."""
    total = texts.count()
    wanted = max(SAMPLE_ROWS, 64 * partitions)
    sample = texts if total <= wanted else texts.sample(wanted / total, seed=7)
    least = max(8, min(total, wanted) / (4 * partitions))
    rows = (sample.groupBy(F.sha2(without_white_space(F.col("text")), 256).alias("digest"))
            .count().where(F.col("count") >= least).select("digest").collect())
    return [r.digest for r in rows]


def _sorted_by_content(docs: DataFrame, id_col: str, text_col: str, carried: Column) -> tuple[DataFrame, list[str]]:
    """Rows ``id, chars, content, carried`` in ranges of ``content``, and the hot digests."""
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot = _hot_digests(docs.select(F.col(text_col).alias("text")), partitions)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.length(text_col), F.lit(0)).alias("chars"),
                       without_white_space(F.col(text_col)).alias("content"), carried.alias("carried"))
    rows = rows.withColumns({"start": F.left("content", F.lit(START_CHARS)), "hash": F.xxhash64("content")})
    if hot:
        rows = rows.withColumn("spread", F.when(F.sha2("content", 256).isin(hot), F.pmod(F.xxhash64("id"), F.lit(4 * partitions)))
                               .otherwise(0).cast("int"))
    return rows.repartitionByRange(partitions, *_keys(hot)), hot


def _keys(hot: list[str]) -> list[str]:
    """What rows are ranged by; equal for equal texts, but for the parts of a hot one."""
    return ["start", "hash", "spread"] if hot else ["start", "hash"]


def _equal(hot: list[str]) -> WindowSpec:
    """Rows of one text (and, if it is hot, one part of it), the row that stays first."""
    return Window.partitionBy(*_keys(hot), "content").orderBy(F.col("chars").desc(), F.col("id"))


def _rank() -> Column:
    return F.struct((-F.col("chars")).alias("short"), F.col("id").alias("id"))


def mark_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row, saying which row of its group of equal texts stays.

    Of equal texts the longest original stays, then the smallest identifier;
    of rows repeated with the same identifier and text, one is marked kept.
    Null counts as the empty text, an empty table gives an empty result, and
    other columns of ``docs`` are ignored, whatever their names.

    Returns ``<id_col>, keep_id, group_size, kept, text_sha256``.
    """
    ranged, hot = _sorted_by_content(docs, id_col, text_col, F.lit(None))
    whole = _equal(hot).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    marked = ranged.select(
        "id", F.sha2("content", 256).alias("text_sha256"), F.first(_rank()).over(whole).alias("best"),
        F.count(F.lit(1)).over(whole).alias("size"), (F.row_number().over(_equal(hot)) == 1).alias("leads"))
    if hot:  # few rows: one for each hot text
        totals = (marked.where(F.col("text_sha256").isin(hot)).groupBy("text_sha256")
                  .agg(F.min("best").alias("all_best"), F.count(F.lit(1)).alias("all_size")))
        marked = (marked.join(F.broadcast(totals), "text_sha256", "left")
                  .withColumns({"best": F.coalesce("all_best", "best"), "size": F.coalesce("all_size", "size")}))
    return marked.select(
        F.col("id").alias(id_col), F.col("best.id").alias("keep_id"), F.col("size").alias("group_size"),
        (F.col("leads") & F.col("id").eqNullSafe(F.col("best.id"))).alias("kept"), "text_sha256")


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, that :func:`mark_duplicates` marks kept."""
    ranged, hot = _sorted_by_content(docs, id_col, text_col, F.struct(*[F.col(f"`{c}`") for c in docs.columns]))
    leads = ranged.withColumn("place", F.row_number().over(_equal(hot))).where("place = 1")
    if hot:
        leads = leads.withColumn("digest", F.sha2("content", 256)).drop("content")
        totals = leads.where(F.col("digest").isin(hot)).groupBy("digest").agg(F.min(_rank()).alias("best"))
        leads = (leads.join(F.broadcast(totals), "digest", "left")
                 .where(F.col("best").isNull() | F.col("id").eqNullSafe(F.col("best.id"))))
    return leads.select("carried.*")


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another document's text, and which copy stays."""
    return mark_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
