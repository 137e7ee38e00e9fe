"""Polled snapshots carried all the way to rated health, each stage reading what the one before stored.

Snapshots are decoded and landed as audit lines, landed files are loaded into a raw table,
its lines are parsed, and canonical rows become minute facts and five-minute health.  The
tables lie below one folder and outlive the process: a chain that stops anywhere is run
again, takes up what is not done yet, and ends with the same tables.

Each fetch is landed under a name of its own, so two fetches of a feed in one run do not
replace each other.  Before anything is rated, the lines loaded for each fetch are
counted against its decoded entities.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.config import AUDIT_PREFIX, BUCKET_MINUTES
from feedpulse.inputs import spread_for_parse
from feedpulse.operators.canonical import CANONICAL_COLUMNS, QUARANTINE_COLUMNS
from feedpulse.operators.facts import FACT_COLUMNS, minute_facts
from feedpulse.operators.health import ASOF_COLUMNS, health_asof
from feedpulse.plans.parsed_log import ParsedLog
from feedpulse.plans.store import persist
from feedpulse.plans.tables import table_exists
from feedpulse.sources.audit_files import RAW_SCHEMA, object_name, write_audit_jsonl
from feedpulse.sources.snapshots import decode_snapshots, ingest_outcomes
from feedpulse.streaming.audit_stream import load_audit_files, read_raw_table


def next_bucket(latest: _dt.datetime, minutes: int = BUCKET_MINUTES) -> _dt.datetime:
    """The first clock multiple of ``minutes`` after a time."""
    midnight, width = _dt.datetime.combine(latest.date(), _dt.time()), _dt.timedelta(minutes=minutes)
    return midnight + ((latest - midnight) // width + 1) * width


class SnapshotChain:
    """The chain's tables below ``root``."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = AUDIT_PREFIX) -> None:
        self.spark, self.root, self.prefix = spark, root.rstrip("/"), prefix
        self.landing, self.raw = f"{self.root}/landing", f"{self.root}/raw"
        self.parsed = ParsedLog(spark, self.raw, f"{self.root}/parsed", self._raw_lines)

    def _raw_lines(self, files: list[str]) -> DataFrame:
        return spread_for_parse(self.spark.read.schema(RAW_SCHEMA).parquet(*files)) if files else self.spark.createDataFrame([], RAW_SCHEMA)

    def outcomes(self) -> DataFrame | None:
        """What became of each fetch so far, None before the first."""
        path = f"{self.root}/outcomes"
        return self.spark.read.parquet(path) if table_exists(self.spark, path) else None

    def land(self, snapshots: DataFrame) -> None:
        """Decode and land the fetches that have no outcome yet; a fetch whose outcome was not stored is landed again in its place."""
        done = self.outcomes()
        new = snapshots if done is None else snapshots.join(done.select("fetch_id"), "fetch_id", "left_anti")
        decoded = persist(decode_snapshots(spread_for_parse(new)), "decoded")
        if decoded.isEmpty():
            return
        write_audit_jsonl(decoded, self.landing, by_fetch=True)
        ingest_outcomes(decoded, self.prefix).withColumn("object", object_name(by_fetch=True)).write.mode("append").parquet(f"{self.root}/outcomes")

    def load(self) -> None:
        """Load landed files into the raw table, once each, and parse what is new there."""
        if table_exists(self.spark, self.landing):
            load_audit_files(self.spark, self.landing, self.raw, f"{self.root}/load-progress")
        if table_exists(self.spark, self.raw):
            self.parsed.refresh()

    def miscounted(self) -> DataFrame:
        """Fetches whose loaded lines are not as many as their decoded entities."""
        loaded = read_raw_table(self.spark, self.raw).groupBy(F.substring_index("filename", "/", -1).alias("object")).agg(
            F.count(F.lit(1)).alias("loaded"))
        both = self.outcomes().where("ok").select("fetch_id", "object", "entities").join(loaded, "object", "left")
        return both.select("fetch_id", "entities", F.coalesce("loaded", F.lit(0)).alias("loaded")).where("entities <> loaded")

    def canonical(self) -> DataFrame:
        return self.parsed.read().where(~F.col("quarantined")).select(*CANONICAL_COLUMNS)

    def quarantine(self) -> DataFrame:
        return self.parsed.read().where("quarantined").select(*QUARANTINE_COLUMNS)

    def rate(self, thresholds: DataFrame, now: _dt.datetime | None = None) -> DataFrame:
        """Store minute facts and health as of ``now``, by default the first five minutes that end after the latest fetch."""
        facts = persist(minute_facts(self.canonical()), "facts", path=f"{self.root}/minute_facts").select(*FACT_COLUMNS)
        latest = self.canonical().agg(F.max("fetch_ts_utc")).first()[0]
        at = now or next_bucket(latest or _dt.datetime(1970, 1, 1))  # without any fetch there is nothing to rate, at any time
        return persist(health_asof(self.spark, facts, thresholds, at), "health", path=f"{self.root}/health").select(*ASOF_COLUMNS)

    def run(self, snapshots: DataFrame, thresholds: DataFrame, now: _dt.datetime | None = None) -> DataFrame:
        """All stages; returns the stored health."""
        self.land(snapshots)
        self.load()
        if table_exists(self.spark, self.raw) and (wrong := self.miscounted().head(5)):
            raise RuntimeError(f"loaded lines differ from decoded entities, first for {wrong}")
        return self.rate(thresholds, now)
