"""Audit lines lost on the way from a snapshot to the raw table, restored from archived bodies.

The n-th entity of an archived body belongs to line n of its file.  Loaded lines are
reduced to one row per file, with the numbers of its lines, before they meet the bodies, so
neither lines nor entities are shuffled one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.plans.tables import table_exists
from feedpulse.sources.snapshots import decode_snapshots, decoded_ok


def decode_archive(archive: DataFrame) -> DataFrame:
    """Decoded bodies with ``archive_id`` and ``filename``; see :func:`~feedpulse.sources.snapshots.decode_snapshots`."""
    named = archive.withColumnRenamed("archive_id", "fetch_id").withColumn("fetch_error", F.lit(None).cast("string"))
    return decode_snapshots(named).join(named.select("fetch_id", "filename"), "fetch_id").withColumnRenamed("fetch_id", "archive_id")


def lost_lines(decoded: DataFrame, parsed: DataFrame) -> DataFrame:
    """One row per archived entity whose line is not among the good lines of ``parsed``, with the reason.

    ``parsed`` are all loaded lines, as :func:`~feedpulse.operators.canonical.parse_audit_lines` returns them.
    """
    line = F.col("file_row_number")
    files = parsed.groupBy("filename").agg(F.collect_set(F.when(F.col("reason").isNull(), line)).alias("good"), F.collect_set(line).alias("there"))
    entities = decoded.where(decoded_ok(decoded) & (F.size("entities") > 0)).join(files, "filename", "left")
    none = F.array().cast("array<bigint>")
    lost = F.array_except(F.sequence(F.lit(1).cast("bigint"), F.col("entity_count")), F.coalesce("good", none))
    rows = entities.withColumn("file_row_number", F.explode(lost)).withColumn("entity", F.expr("entities[int(file_row_number) - 1]"))
    reason = (F.when(F.col("there").isNull(), "missing_file").when(F.array_contains("there", line), "unreadable_line").otherwise("missing_line"))
    return rows.select("archive_id", "filename", "file_row_number", F.col("run_ts").alias("fetch_ts"), "feed_type",
                       F.col("header_ts").alias("source_header_ts"), "entity.entity_id", F.col("entity.line").alias("raw"), reason.alias("reason"))


def undecodable(decoded: DataFrame) -> DataFrame:
    """Archived bodies that restore nothing because they can't be read."""
    return decoded.where("decode_error IS NOT NULL").select("archive_id", "filename", F.col("decode_error").alias("error"))


def append_restored(raw: DataFrame, lost: DataFrame, path: str) -> None:
    """Add lost lines to the copy of ``raw`` stored at ``path``, which is made first if there is none.

    Lines that an earlier run restored are not added again.  Of bodies archived for one file,
    the one with the smallest id restores a line.
    """
    spark = raw.sparkSession
    if not table_exists(spark, f"{path}/part=loaded/_SUCCESS"):
        raw.write.mode("overwrite").parquet(f"{path}/part=loaded")
    lines = lost.groupBy("filename", "file_row_number").agg(F.min_by("raw", "archive_id").alias("raw"))
    if table_exists(spark, f"{path}/part=restored"):
        lines = lines.join(spark.read.parquet(f"{path}/part=restored").select("filename", "file_row_number"), ["filename", "file_row_number"], "left_anti")
    lines.select("raw", "filename", "file_row_number", F.current_timestamp().alias("load_ts")).write.mode("append").parquet(f"{path}/part=restored")
