"""Parquet tables of a data folder.

A data folder holds one Parquet file or folder per table, named
``<table>.parquet``.  Each reader selects the documented columns with their
documented types, so later operators never depend on what else the files hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

AUDIT_LINES = "audit_lines"
FETCH_SNAPSHOTS = "fetch_snapshots"
FEED_THRESHOLDS = "feed_thresholds"
BUILD_SCHEDULE = "build_schedule"
ALERT_LINES = "alert_lines"
SNAPSHOT_ARCHIVE = "snapshot_archive"

COLUMNS: dict[str, list[tuple[str, str]]] = {
    AUDIT_LINES: [("raw", "string"), ("filename", "string"),
                  ("file_row_number", "bigint"), ("load_ts", "timestamp")],
    ALERT_LINES: [("raw", "string"), ("filename", "string"), ("file_row_number", "bigint"), ("load_ts", "timestamp")],
    SNAPSHOT_ARCHIVE: [("archive_id", "bigint"), ("filename", "string"), ("run_ts", "string"),
                       ("feed_type", "string"), ("body", "binary")],
    FETCH_SNAPSHOTS: [("fetch_id", "bigint"), ("run_ts", "string"), ("feed_type", "string"),
                      ("body", "binary"), ("fetch_error", "string")],
    FEED_THRESHOLDS: [("feed_type", "string"), ("max_ingestion_staleness_s", "bigint"),
                      ("max_source_staleness_s", "bigint"), ("max_ingestion_lag_s", "bigint")],
    BUILD_SCHEDULE: [("build_id", "bigint"), ("build_ts", "timestamp_ntz"), ("kind", "string")],
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_files(spark, name, [table_path(data_dir, name)])


def read_files(spark: SparkSession, name: str, files: list[str]) -> DataFrame:
    """Some files of a table; no files give no rows."""
    cols = COLUMNS.get(name)
    if not files:
        return spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in cols))
    df = spark.read.parquet(*files)
    if not cols:
        return df
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in cols])


def audit_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, AUDIT_LINES)


def fetch_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FETCH_SNAPSHOTS)


def feed_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FEED_THRESHOLDS)


def build_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, BUILD_SCHEDULE)
