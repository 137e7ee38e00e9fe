"""Named jobs over a data folder.

Each job takes ``(spark, data_dir)`` – the folder holding the input tables
(``audit_lines``, ``fetch_snapshots``, ``feed_thresholds``, ``build_schedule``)
– plus keyword parameters with production defaults, and returns a DataFrame.
Jobs measured against a clock take ``now``, by default the folder's last scheduled
build, or the current time where nothing is scheduled.
Jobs that the pipeline stores (canonical rows, minute facts, health tables,
build targets) write them below ``spark.checkpoint.dir`` and return the
stored table.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable, Sequence
from functools import wraps
from inspect import signature

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.config import (
    ACCEPTED_ISSUES, AUDIT_PREFIX, BUCKET_MINUTES, EXPECTED_FEEDS, REBUILD_HOURS,
    RECENT_MINUTES,
)
from feedpulse.inputs import Inputs, spread_for_parse
from feedpulse.operators import alerts as al
from feedpulse.operators import canonical as canon
from feedpulse.operators import health as hl
from feedpulse.operators import metrics as mt
from feedpulse.operators import monitoring as mon
from feedpulse.operators import payloads as pl
from feedpulse.operators import quality as qc
from feedpulse.operators.facts import FACT_COLUMNS, bucket_rollup as _bucket_rollup, stamp_build
from feedpulse.plans import builds as bl
from feedpulse.plans import recovery as rec
from feedpulse.plans.history import HealthHistory
from feedpulse.plans.quality_history import QualityHistory, persist_tested_lines
from feedpulse.plans.snapshot_chain import SnapshotChain
from feedpulse.sources import audit_files as af
from feedpulse.sources import snapshots as sn
from feedpulse.sources import tables
from feedpulse.plans.store import persist
from feedpulse.session import new_work_path


def _at_a_time(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let a job's ``now`` default to :meth:`~feedpulse.inputs.Inputs.clock`."""
    @wraps(job)
    def run(*args, **named) -> DataFrame:
        given = signature(job).bind(*args, **named)
        if given.arguments.get("now") is None:
            given.arguments["now"] = Inputs(*given.args[:2]).clock()
        return job(**given.arguments)

    return run


def _build_stamp() -> tuple[_dt.datetime, str]:
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    return now, uuid.uuid4().hex


# ---------------------------------------------------------------- canonical layer

def canonical_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical rows of every good audit line (stored table; bad lines quarantined)."""
    return Inputs(spark, data_dir).canonical()


def bad_audit_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit lines that fail the canonical contract, with a reason."""
    return Inputs(spark, data_dir).quarantine()


def staging_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six-column staging projection of canonical rows."""
    return canon.staging_entities(Inputs(spark, data_dir).canonical())


# ---------------------------------------------------------------- live

@_at_a_time
def ingestion_freshness(spark: SparkSession, data_dir: str, now: _dt.datetime | None = None) -> DataFrame:
    return hl.ingestion_freshness(Inputs(spark, data_dir).canonical(), now)


@_at_a_time
def source_freshness(spark: SparkSession, data_dir: str, now: _dt.datetime | None = None) -> DataFrame:
    return hl.source_freshness(Inputs(spark, data_dir).canonical(), now)


def ingestion_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return hl.ingestion_lag(Inputs(spark, data_dir).canonical())


@_at_a_time
def feed_health_live(spark: SparkSession, data_dir: str, now: _dt.datetime | None = None) -> DataFrame:
    """Current status of each configured feed at ``now``."""
    inp = Inputs(spark, data_dir)
    return hl.health_live(inp.canonical(), inp.thresholds(), now)


# ---------------------------------------------------------------- facts and buckets

def minute_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute facts over all canonical rows, stored as a table keyed by minute and feed."""
    built, run_id = _build_stamp()
    facts = stamp_build(Inputs(spark, data_dir).facts(), built, run_id)
    stored = persist(facts.withColumn("minute_date", F.to_date("minute_utc")), "minute_facts",
                     partition_by=("minute_date",))
    return stored.select(*FACT_COLUMNS, "model_built_ts_utc", "run_id")


def bucket_rollup(spark: SparkSession, data_dir: str, minutes: int = BUCKET_MINUTES) -> DataFrame:
    return _bucket_rollup(Inputs(spark, data_dir).facts(), minutes)


def _observed(inp: Inputs, built: _dt.datetime | None = None, run_id: str | None = None) -> DataFrame:
    return hl.health_observed(inp.facts(), inp.thresholds(), built, run_id)


def health_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed five-minute health, stored as a table keyed by bucket start and feed."""
    built, run_id = _build_stamp()
    rows = _observed(Inputs(spark, data_dir), built, run_id)
    stored = persist(rows.withColumn("bucket_date", F.to_date("bucket_start_utc")), "health_observed",
                     partition_by=("bucket_date",))
    return stored.select(*hl.OBSERVED_COLUMNS)


@_at_a_time
def asof_state(spark: SparkSession, data_dir: str, now: _dt.datetime | None = None,
               feeds: Sequence[str] = EXPECTED_FEEDS) -> DataFrame:
    return hl.asof_state(spark, Inputs(spark, data_dir).facts(), now, feeds)


def _asof(inp: Inputs, now: _dt.datetime) -> DataFrame:
    return hl.health_asof(inp.spark, inp.facts(), inp.thresholds(), now)


@_at_a_time
def health_asof(spark: SparkSession, data_dir: str, now: _dt.datetime | None = None) -> DataFrame:
    """As-of health of every bucket of the 48 hours before ``now``."""
    return _asof(Inputs(spark, data_dir), now)


# ---------------------------------------------------------------- metrics

def _metric(spark: SparkSession, data_dir: str, name: str, now: _dt.datetime, variant: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    rows = _asof(inp, now) if variant == "asof" else _observed(inp)
    return mt.metrics_by(rows, ["feed_type"], [name])


@_at_a_time
def bucket_count(spark: SparkSession, data_dir: str, now: _dt.datetime | None = None,
                 variant: str = "asof") -> DataFrame:
    return _metric(spark, data_dir, "bucket_count", now, variant)


@_at_a_time
def avg_fetch_freshness_s(spark: SparkSession, data_dir: str, now: _dt.datetime | None = None,
                          variant: str = "asof") -> DataFrame:
    return _metric(spark, data_dir, "avg_fetch_freshness_s", now, variant)


@_at_a_time
def avg_ingestion_lag_s(spark: SparkSession, data_dir: str, now: _dt.datetime | None = None,
                        variant: str = "asof") -> DataFrame:
    return _metric(spark, data_dir, "avg_ingestion_lag_s", now, variant)


@_at_a_time
def fail_buckets(spark: SparkSession, data_dir: str, now: _dt.datetime | None = None,
                 variant: str = "asof") -> DataFrame:
    return _metric(spark, data_dir, "fail_buckets", now, variant)


@_at_a_time
def warn_buckets(spark: SparkSession, data_dir: str, now: _dt.datetime | None = None,
                 variant: str = "asof") -> DataFrame:
    return _metric(spark, data_dir, "warn_buckets", now, variant)


@_at_a_time
def semantic_metric_query(spark: SparkSession, data_dir: str, metrics: Sequence[str] | None = tuple(mt.METRIC_ORDER),
                          by: Sequence[str] = ("feed_type", "health_status"), where=None,
                          now: _dt.datetime | None = None) -> DataFrame:
    """Any of the six metrics by any of the five dimensions, with an optional filter."""
    return mt.metric_query(_asof(Inputs(spark, data_dir), now), metrics, by, where)


@_at_a_time
def metrics_last_n_hours(spark: SparkSession, data_dir: str, hours: int = 24,
                         now: _dt.datetime | None = None) -> DataFrame:
    rows = mt.filter_rolling(_asof(Inputs(spark, data_dir), now), now, hours)
    return mt.metrics_by(rows, ["feed_type"])


@_at_a_time
def metrics_calendar_day(spark: SparkSession, data_dir: str, day: _dt.date | None = None,
                         now: _dt.datetime | None = None) -> DataFrame:
    rows = mt.filter_calendar_day(_asof(Inputs(spark, data_dir), now), day or now.date() - _dt.timedelta(days=1))
    return mt.metrics_by(rows, ["feed_type"])


@_at_a_time
def metrics_excluding_time_of_day(spark: SparkSession, data_dir: str, hours: int = 24,
                                  start: str = "07:00", end: str = "10:00",
                                  now: _dt.datetime | None = None) -> DataFrame:
    rows = mt.filter_rolling(_asof(Inputs(spark, data_dir), now), now, hours)
    return mt.metrics_by(mt.exclude_time_of_day(rows, start, end), ["feed_type"])


# ---------------------------------------------------------------- data quality

def check_not_null(spark: SparkSession, data_dir: str, column: str = "seconds_source_stale") -> DataFrame:
    rows = qc.check_not_null(_observed(Inputs(spark, data_dir)), column)
    return rows.select("bucket_start_utc", "feed_type", column)


def check_accepted_values(spark: SparkSession, data_dir: str, column: str = "primary_issue",
                          values: Sequence[str] = ACCEPTED_ISSUES) -> DataFrame:
    return qc.check_accepted_values(_observed(Inputs(spark, data_dir)), column, values)


@_at_a_time
def check_recent(spark: SparkSession, data_dir: str, now: _dt.datetime | None = None,
                 minutes: int = RECENT_MINUTES) -> DataFrame:
    return qc.check_recent(_observed(Inputs(spark, data_dir)), now, minutes)


@_at_a_time
def contract_report(spark: SparkSession, data_dir: str, now: _dt.datetime | None = None) -> DataFrame:
    """All twenty declared checks over staging, minute facts and observed health."""
    inp = Inputs(spark, data_dir)
    return qc.contract_report(canon.staging_entities(inp.canonical()), inp.facts(), _observed(inp), now)


# ---------------------------------------------------------------- monitoring reports




def duplicate_audit_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.duplicate_audit_lines(Inputs(spark, data_dir).audit_lines())


def entities_per_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.entities_per_fetch(Inputs(spark, data_dir).canonical())


def duplicate_entity_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.duplicate_entity_ids(Inputs(spark, data_dir).canonical())


def vehicle_position_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.vehicle_position_lag(Inputs(spark, data_dir).canonical())


def load_latency_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.load_latency_hourly(Inputs(spark, data_dir).canonical())


def ingest_volume_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.ingest_volume_hourly(Inputs(spark, data_dir).canonical())


def approx_distinct_entities_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.approx_distinct_entities_hourly(Inputs(spark, data_dir).canonical())


def approx_lag_quantiles_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.approx_lag_quantiles_hourly(Inputs(spark, data_dir).canonical())


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.schema_drift_report(Inputs(spark, data_dir).canonical())


def fetch_gaps(spark: SparkSession, data_dir: str, gap_s: int = 120) -> DataFrame:
    return mon.fetch_gaps(Inputs(spark, data_dir).canonical(), gap_s)


def frozen_producer_periods(spark: SparkSession, data_dir: str, min_s: int = 300) -> DataFrame:
    return mon.frozen_producer_periods(Inputs(spark, data_dir).canonical(), min_s)


@_at_a_time
def feed_uptime_daily(spark: SparkSession, data_dir: str, now: _dt.datetime | None = None) -> DataFrame:
    return mon.feed_uptime_daily(_asof(Inputs(spark, data_dir), now))


def feed_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each feed's live status changed across the scheduled builds, and for how long."""
    return mon.feed_status_transitions(live_status_at_schedule(spark, data_dir))


@_at_a_time
def outage_episodes(spark: SparkSession, data_dir: str, now: _dt.datetime | None = None) -> DataFrame:
    return mon.outage_episodes(_asof(Inputs(spark, data_dir), now))


@_at_a_time
def health_variant_comparison(spark: SparkSession, data_dir: str, now: _dt.datetime | None = None) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return mon.health_variant_comparison(_observed(inp), _asof(inp, now), now)


@_at_a_time
def threshold_sweep(spark: SparkSession, data_dir: str, now: _dt.datetime | None = None) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return mon.threshold_sweep(_asof(inp, now), inp.thresholds())


@_at_a_time
def suggest_thresholds(spark: SparkSession, data_dir: str, now: _dt.datetime | None = None) -> DataFrame:
    return mon.suggest_thresholds(_asof(Inputs(spark, data_dir), now))


def lag_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.lag_anomaly_scores(Inputs(spark, data_dir).facts())


def live_status_at_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live status view as each scheduled build would have seen it."""
    inp = Inputs(spark, data_dir)
    return hl.live_status_at_builds(inp.canonical(), inp.thresholds(), inp.schedule())


# ---------------------------------------------------------------- scheduled builds

def _incremental_targets(inp: Inputs):
    """The targets after replaying every incremental build (facts, then health),
    built once per session and input version and then reused."""
    return inp.replayed("incremental", lambda: bl.replay_incremental(
        inp.spark, inp.canonical(), inp.schedule(), inp.thresholds()))


def _rebuilt_targets(inp: Inputs):
    """The targets after replaying every 48-hour rebuild, built once per session."""
    return inp.replayed("rebuild", lambda: bl.replay_rebuilds(
        inp.spark, inp.canonical(), inp.schedule(), inp.thresholds()))


def minute_facts_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute facts after replaying every incremental (high-water-mark) build."""
    facts, _ = _incremental_targets(Inputs(spark, data_dir))
    return facts.read()


def health_observed_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed health after replaying every incremental build (facts, then health)."""
    _, health = _incremental_targets(Inputs(spark, data_dir))
    return health.read()


def observed_build_and_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the modelled build, then run all declared checks on its targets."""
    inp = Inputs(spark, data_dir)
    facts, health = _incremental_targets(inp)
    builds = bl.schedule_of(inp.schedule(), "incremental")
    now = builds[-1].build_ts if builds else inp.clock()
    staging = canon.staging_entities(inp.canonical())
    return qc.contract_report(staging, facts.read(), health.read(), now)


def minute_facts_rebuild_48h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute facts after replaying every scheduled 48-hour rebuild."""
    facts, _ = _rebuilt_targets(Inputs(spark, data_dir))
    return facts.read()


def health_asof_rebuild_48h(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of health after replaying every rebuild (facts window, then health window)."""
    _, health = _rebuilt_targets(Inputs(spark, data_dir))
    return health.read()


def incremental_vs_rebuild_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where high-water-mark minute facts differ from a full recomputation."""
    inp = Inputs(spark, data_dir)
    facts, _ = _incremental_targets(inp)
    return bl.incremental_vs_full(facts.read(), inp.facts())


@_at_a_time
def rebuild_window_rows(spark: SparkSession, data_dir: str, now: _dt.datetime | None = None,
                        hours: int = REBUILD_HOURS) -> DataFrame:
    """Canonical rows with a header time inside the 48-hour window ending at ``now``."""
    rows = bl.rebuild_window(Inputs(spark, data_dir).canonical_dated(), now, hours)
    return rows.select("feed_type", "entity_id", "fetch_ts_utc", "source_header_ts_utc", "load_ts",
                       "filename", "file_row_number")


def _loaded_by(canonical: DataFrame, ts: _dt.datetime) -> DataFrame:
    from feedpulse.functions.timeutil import ntz_lit
    return canonical.where(F.col("load_ts_utc") <= ntz_lit(ts))


def _loaded_after(canonical: DataFrame, ts: _dt.datetime) -> DataFrame:
    from feedpulse.functions.timeutil import ntz_lit
    return canonical.where(F.col("load_ts_utc") > ntz_lit(ts))


def rows_after_high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical rows after the newest minute of the target built at the first incremental build."""
    from feedpulse.operators.facts import minute_facts as facts_of
    inp = Inputs(spark, data_dir)
    canonical = inp.canonical()
    builds = bl.schedule_of(inp.schedule(), "incremental")
    target = facts_of(_loaded_by(canonical, builds[0].build_ts)) if builds else facts_of(canonical.limit(0))
    mark = bl.high_water_mark(target)
    rows = bl.after_high_water_mark(inp.canonical_dated(), mark)
    return rows.select("feed_type", "entity_id", "fetch_ts_utc", "source_header_ts_utc", "load_ts",
                       "filename", "file_row_number")


def _median_incremental_build(inp: Inputs) -> _dt.datetime:
    builds = bl.schedule_of(inp.schedule(), "incremental")
    if not builds:
        return inp.clock()
    times = sorted(b.build_ts for b in builds)
    return times[(len(times) - 1) // 2]


def merge_minute_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late minute facts into a stored minute-facts table, in place."""
    from feedpulse.operators.facts import minute_facts as facts_of
    from feedpulse.plans.tables import KeyedTable
    from feedpulse.session import new_work_path
    inp = Inputs(spark, data_dir)
    canonical = inp.canonical()
    cut = _median_incremental_build(inp)
    built, run_id = _build_stamp()
    table = KeyedTable(spark, new_work_path(spark, "minute_facts_merge"), bl.FACT_KEYS, "minute_utc")
    table.write_all(stamp_build(facts_of(_loaded_by(canonical, cut)), built, run_id))
    updates = stamp_build(facts_of(_loaded_after(canonical, cut)), built, uuid.uuid4().hex)
    table.upsert(updates)
    return table.read().select(*FACT_COLUMNS, "model_built_ts_utc", "run_id")


def replace_health_window(spark: SparkSession, data_dir: str, hi: _dt.datetime | None = None,
                          hours: int = 6) -> DataFrame:
    """Replace the last ``hours`` of a stored observed-health table with as-of rows."""
    from feedpulse.plans.tables import KeyedTable
    from feedpulse.session import new_work_path
    from feedpulse.operators.metrics import filter_rolling
    inp = Inputs(spark, data_dir)
    hi = hi or inp.clock()
    lo = hi - _dt.timedelta(hours=hours)
    table = KeyedTable(spark, new_work_path(spark, "health_window"), bl.HEALTH_KEYS, "bucket_start_utc")
    built, run_id = _build_stamp()
    table.write_all(_observed(inp, built, run_id))
    asof = filter_rolling(_asof(inp, hi), hi, hours)
    new_rows = asof.select(
        *hl.BUCKET_STATE, *hl.METRIC_COLUMNS,
        *[F.lit(None).cast("bigint").alias(c) for c in hl.LIMIT_COLUMNS],
        "health_status", "primary_issue",
        F.col("created_ts_utc").alias("model_built_ts_utc"),
        F.lit(None).cast("string").alias("run_id"),
    )
    table.replace_window(new_rows, lo, hi)
    return table.read().select(*hl.OBSERVED_COLUMNS)


def revised_health_history(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The health history after all scheduled builds, with the ratings that were revised.

    The history at ``path`` is continued; by default a new one is begun.
    """
    inp = Inputs(spark, data_dir)
    history = HealthHistory(spark, path or new_work_path(spark, "health_history"))
    history.replay(_all_builds(inp), bl.persist_deltas(inp.canonical()), inp.thresholds())
    return history.read()


def _all_builds(inp: Inputs) -> list[bl.Build]:
    return [b for kind in ("incremental", "rebuild") for b in bl.schedule_of(inp.schedule(), kind)]


def quality_history_daily(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The declared data tests' results for each day, after all scheduled builds.

    The results at ``path`` are continued; by default new ones are begun.
    """
    inp = Inputs(spark, data_dir)
    history = QualityHistory(spark, path or new_work_path(spark, "quality_history"))
    history.replay(_all_builds(inp), persist_tested_lines(inp.canonical()), inp.thresholds())
    return history.read()


# ---------------------------------------------------------------- payloads

def payload_rule_checks(spark: SparkSession, data_dir: str, evidence: str | None = None) -> DataFrame:
    """How many landed entities were checked against each rule per feed and day, and how many broke it.

    The offending lines are stored at ``evidence``, by default below the work folder.
    """
    checked = persist(pl.checked_payloads(Inputs(spark, data_dir).canonical()), "checked_payloads")
    persist(pl.offending_lines(checked), "offending_lines", partition_by=("fetch_date",), path=evidence)
    return pl.rule_counts(checked)


def service_alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each service alert was published, revised and withdrawn, and what it said."""
    return al.alert_history(Inputs(spark, data_dir).canonical(tables.ALERT_LINES))


def latest_stop_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest predicted arrival for each trip, service day and stop."""
    return pl.latest_stop_predictions(pl.stop_predictions(Inputs(spark, data_dir).canonical()))


# ---------------------------------------------------------------- snapshot ingestion

def restore_lost_lines(spark: SparkSession, data_dir: str, raw_table: str | None = None) -> DataFrame:
    """Entities of archived snapshots whose audit line was never landed, was cut short or can't be read.

    They are added to a copy of the raw table at ``raw_table``, and bodies that don't decode are
    listed beside it, both by default below the work folder.
    """
    inp = Inputs(spark, data_dir)
    path = raw_table or new_work_path(spark, "raw_restored")
    decoded = persist(rec.decode_archive(spread_for_parse(tables.read_table(spark, data_dir, tables.SNAPSHOT_ARCHIVE))), "archive_decoded")
    lost = persist(rec.lost_lines(decoded, inp.parsed()), "lost_lines")
    rec.append_restored(inp.audit_lines(), lost, path)
    persist(rec.undecodable(decoded), "undecodable", path=f"{path}-undecodable")
    return lost


def snapshots_to_health(spark: SparkSession, data_dir: str, root: str | None = None, now: _dt.datetime | None = None) -> DataFrame:
    """Health of the polled feeds, from raw snapshots through every stored stage.

    The chain at ``root`` is continued; by default a new one is begun.
    """
    inp = Inputs(spark, data_dir)
    return SnapshotChain(spark, root or new_work_path(spark, "snapshot_chain")).run(inp.snapshots(), inp.thresholds(), now)


def decode_snapshot_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """One audit record per entity of every decodable snapshot."""
    recs = sn.audit_records(Inputs(spark, data_dir).decoded())
    return recs.select("fetch_id", "entity_index", "fetch_ts", "feed_type", "source_header_ts",
                       "entity_id", "payload")


def snapshot_header_ts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sn.snapshot_header_ts(Inputs(spark, data_dir).decoded(include_entities=False))


def audit_object_keys(spark: SparkSession, data_dir: str, prefix: str = AUDIT_PREFIX) -> DataFrame:
    return sn.audit_object_keys(Inputs(spark, data_dir).snapshots(), prefix)


def fetch_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sn.fetch_error_summary(Inputs(spark, data_dir).decoded(include_entities=False))


def ingest_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    decoded = Inputs(spark, data_dir).decoded(include_entities=False)
    return sn.ingest_run_status(sn.ingest_outcomes(decoded))


def ingest_snapshots(spark: SparkSession, data_dir: str, landing: str | None = None,
                     prefix: str = AUDIT_PREFIX) -> DataFrame:
    """Decode every snapshot, land its audit lines by feed and day, report each outcome."""
    from feedpulse.session import new_work_path
    decoded = Inputs(spark, data_dir).decoded()
    af.write_audit_jsonl(decoded, landing or new_work_path(spark, "landing"))
    return sn.ingest_outcomes(decoded, prefix)
