"""Shared, persisted inputs of the jobs over one data folder.

Raw audit lines are parsed once and stored as a Parquet table that outlives the
session, partitioned by ``quarantined`` and fetch date; canonical rows and the
quarantine are the two sides of it, and later sessions parse only new files.
Minute facts over all canonical rows are stored once per session.  Every job reads these tables, so the JSON
parse and the minute rollup run once however many reports are built.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.operators.canonical import CANONICAL_COLUMNS, QUARANTINE_COLUMNS
from feedpulse.operators.facts import FACT_COLUMNS, minute_facts
from feedpulse.plans.parsed_log import ParsedLog, stored_name
from feedpulse.plans.store import fingerprint, persist, persisted_once
from feedpulse.session import ensure_utc, work_root
from feedpulse.sources import tables


def spread_for_parse(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when its files give fewer splits than that.

    Large inputs already have many splits and are left alone; only a small
    input stored in one row group pays this round-robin exchange.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


class Inputs:
    """Tables of one data folder, with the shared persisted derivations."""

    def __init__(self, spark: SparkSession, data_dir: str):
        ensure_utc(spark)
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")

    # raw tables -----------------------------------------------------------
    def audit_lines(self) -> DataFrame:
        return tables.audit_lines(self.spark, self.data_dir)

    def thresholds(self) -> DataFrame:
        return tables.feed_thresholds(self.spark, self.data_dir)

    def schedule(self) -> DataFrame:
        return tables.build_schedule(self.spark, self.data_dir)

    def snapshots(self) -> DataFrame:
        return tables.fetch_snapshots(self.spark, self.data_dir)

    def clock(self) -> _dt.datetime:
        """The time that reports are as of: the last scheduled build, or now if there is none."""
        last = self.schedule().agg(F.max("build_ts")).first()[0]
        return last or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)

    # persisted derivations ------------------------------------------------
    def parsed(self, table: str = tables.AUDIT_LINES) -> DataFrame:
        """The parsed lines of a table of landed lines, good and bad."""
        path = tables.table_path(self.data_dir, table)

        def build() -> DataFrame:
            read = lambda files: spread_for_parse(tables.read_files(self.spark, table, files))
            log = ParsedLog(self.spark, path, f"{work_root(self.spark)}/{stored_name(path)}", read)
            log.refresh()
            return log.read()

        return persisted_once(self.spark, ("parsed",), path, build)

    def canonical(self, table: str = tables.AUDIT_LINES) -> DataFrame:
        """Canonical rows (11 columns), each load counted."""
        return self.parsed(table).where(~F.col("quarantined")).select(*CANONICAL_COLUMNS)

    def canonical_dated(self) -> DataFrame:
        """Canonical rows plus the ``fetch_date`` partition column, for pruning."""
        return self.parsed().where(~F.col("quarantined")).select(*CANONICAL_COLUMNS, "fetch_date")

    def quarantine(self) -> DataFrame:
        return self.parsed().where(F.col("quarantined")).select(*QUARANTINE_COLUMNS)

    def facts(self) -> DataFrame:
        """Minute facts over all canonical rows (no stamps)."""
        path = tables.table_path(self.data_dir, tables.AUDIT_LINES)

        def build() -> DataFrame:
            facts = minute_facts(self.canonical()).withColumn("minute_date", F.to_date("minute_utc"))
            return persist(facts, "minute_facts_all", partition_by=("minute_date",))

        return persisted_once(self.spark, ("facts",), path, build).select(*FACT_COLUMNS)

    def replayed(self, kind: str, replay):
        """Targets of a build replay, run once per session and input version."""
        audit = tables.table_path(self.data_dir, tables.AUDIT_LINES)
        others = [tables.table_path(self.data_dir, t) for t in (tables.BUILD_SCHEDULE, tables.FEED_THRESHOLDS)]
        key = ("replay", kind, *[(p, fingerprint(self.spark, p)) for p in others])
        return persisted_once(self.spark, key, audit, replay)

    def decoded(self, include_entities: bool = True) -> DataFrame:
        """Decoded snapshots (one row per fetch), stored once per session."""
        from feedpulse.sources.snapshots import decode_snapshots

        path = tables.table_path(self.data_dir, tables.FETCH_SNAPSHOTS)

        def build() -> DataFrame:
            return persist(decode_snapshots(spread_for_parse(self.snapshots()), include_entities),
                           "decoded_snapshots")

        return persisted_once(self.spark, ("decoded", include_entities), path, build)
