"""Every job with a DuckDB statement of its result returns exactly the rows DuckDB computes."""

from __future__ import annotations

import pytest

from feedpulse import jobs
from feedpulse.operators import canonical, facts, health, metrics, monitoring, payloads, quality
from feedpulse.plans import builds, history, quality_history
from feedpulse.sources import snapshots
from tests.compare import assert_same_rows
from tests.conftest import duck

STAMPS = ("model_built_ts_utc", "run_id")
# jobs whose DuckDB statement also gives the build stamps
STAMPED = {"minute_facts_incremental", "health_observed_incremental"}

CASES = {
    "canonical_entities": canonical.CANONICAL_ENTITIES_SQL,
    "bad_audit_lines": canonical.BAD_AUDIT_LINES_SQL,
    "staging_entities": canonical.STAGING_ENTITIES_SQL,
    "minute_facts": facts.MINUTE_FACTS_SQL,
    "bucket_rollup": facts.BUCKET_ROLLUP_SQL,
    "health_observed": health.HEALTH_OBSERVED_SQL,
    "asof_state": health.ASOF_STATE_SQL,
    "health_asof": health.HEALTH_ASOF_SQL,
    "ingestion_freshness": health.INGESTION_FRESHNESS_SQL,
    "source_freshness": health.SOURCE_FRESHNESS_SQL,
    "ingestion_lag": health.INGESTION_LAG_SQL,
    "feed_health_live": health.FEED_HEALTH_LIVE_SQL,
    "live_status_at_schedule": health.LIVE_STATUS_AT_SCHEDULE_SQL,
    "health_variant_comparison": health.HEALTH_VARIANT_COMPARISON_SQL,
    "bucket_count": metrics.BUCKET_COUNT_SQL,
    "avg_fetch_freshness_s": metrics.AVG_FETCH_FRESHNESS_S_SQL,
    "avg_ingestion_lag_s": metrics.AVG_INGESTION_LAG_S_SQL,
    "fail_buckets": metrics.FAIL_BUCKETS_SQL,
    "warn_buckets": metrics.WARN_BUCKETS_SQL,
    "semantic_metric_query": metrics.SEMANTIC_METRIC_QUERY_SQL,
    "metrics_last_n_hours": metrics.METRICS_LAST_N_HOURS_SQL,
    "metrics_calendar_day": metrics.METRICS_CALENDAR_DAY_SQL,
    "metrics_excluding_time_of_day": metrics.METRICS_EXCLUDING_TIME_OF_DAY_SQL,
    "check_not_null": quality.CHECK_NOT_NULL_SQL,
    "check_accepted_values": quality.CHECK_ACCEPTED_VALUES_SQL,
    "check_recent": quality.CHECK_RECENT_SQL,
    "contract_report": quality.CONTRACT_REPORT_SQL,
    "duplicate_audit_lines": monitoring.DUPLICATE_AUDIT_LINES_SQL,
    "entities_per_fetch": monitoring.ENTITIES_PER_FETCH_SQL,
    "duplicate_entity_ids": monitoring.DUPLICATE_ENTITY_IDS_SQL,
    "load_latency_hourly": monitoring.LOAD_LATENCY_HOURLY_SQL,
    "vehicle_position_lag": monitoring.VEHICLE_POSITION_LAG_SQL,
    "ingest_volume_hourly": monitoring.INGEST_VOLUME_HOURLY_SQL,
    "fetch_gaps": monitoring.FETCH_GAPS_SQL,
    "frozen_producer_periods": monitoring.FROZEN_PRODUCER_PERIODS_SQL,
    "feed_uptime_daily": monitoring.FEED_UPTIME_DAILY_SQL,
    "outage_episodes": monitoring.OUTAGE_EPISODES_SQL,
    "feed_status_transitions": monitoring.FEED_STATUS_TRANSITIONS_SQL,
    "threshold_sweep": monitoring.THRESHOLD_SWEEP_SQL,
    "suggest_thresholds": monitoring.SUGGEST_THRESHOLDS_SQL,
    "schema_drift_report": monitoring.SCHEMA_DRIFT_REPORT_SQL,
    "lag_anomaly_scores": monitoring.LAG_ANOMALY_SCORES_SQL,
    "minute_facts_incremental": builds.MINUTE_FACTS_INCREMENTAL_SQL,
    "health_observed_incremental": builds.HEALTH_OBSERVED_INCREMENTAL_SQL,
    "minute_facts_rebuild_48h": builds.MINUTE_FACTS_REBUILD_48H_SQL,
    "health_asof_rebuild_48h": builds.HEALTH_ASOF_REBUILD_48H_SQL,
    "incremental_vs_rebuild_diff": builds.INCREMENTAL_VS_REBUILD_DIFF_SQL,
    "rebuild_window_rows": builds.REBUILD_WINDOW_ROWS_SQL,
    "rows_after_high_water_mark": builds.ROWS_AFTER_HIGH_WATER_MARK_SQL,
    "audit_object_keys": snapshots.AUDIT_OBJECT_KEYS_SQL,
    "payload_rule_checks": payloads.PAYLOAD_RULE_CHECKS_SQL,
    "latest_stop_predictions": payloads.LATEST_STOP_PREDICTIONS_SQL,
    "revised_health_history": history.REVISED_HEALTH_HISTORY_SQL,
    "quality_history_daily": quality_history.QUALITY_HISTORY_DAILY_SQL,
}


def _check(spark, data_dir: str, name: str) -> None:
    got = getattr(jobs, name)(spark, data_dir)
    expected = duck(data_dir).execute(CASES[name]).df()
    cols = [c for c in got.columns if name in STAMPED or c not in STAMPS]
    assert_same_rows(got, expected, cols)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_sql(spark, sf001, name):
    _check(spark, sf001, name)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_sql_on_odd_rows(spark, odd_dir, name):
    _check(spark, odd_dir, name)


def test_rebuilt_health_over_several_misaligned_rebuilds(spark, sf001, tmp_path):
    """Rebuilds whose 48-hour windows overlap on misaligned five-minute grids:
    the first sees no loads yet, the third misses the latest loads, and the
    last window starts inside the data, so rows of two builds survive side by
    side.  The replay equals the brute force."""
    con = duck(sf001)
    for t in ("audit_lines", "fetch_snapshots", "feed_thresholds"):
        con.execute(f"COPY (SELECT * FROM {t}) TO '{tmp_path}/{t}.parquet' (FORMAT parquet)")
    minutes = con.execute(facts.MINUTE_FACTS_SQL).df()["minute_utc"]
    # the last window below starts at 23:33 on this day, inside the data
    assert str(minutes.min()) < "2025-03-05 23:33:00" < str(minutes.max())
    con.execute(f"""COPY (SELECT * FROM (VALUES
        (1, TIMESTAMP '2025-03-05 20:02:13', 'rebuild'),
        (2, TIMESTAMP '2025-03-05 23:41:17', 'rebuild'),
        (3, TIMESTAMP '2025-03-06 12:07:41', 'rebuild'),
        (4, TIMESTAMP '2025-03-07 23:33:27', 'rebuild'),
        (5, TIMESTAMP '2025-03-06 12:00:00', 'incremental')) v(build_id, build_ts, kind))
        TO '{tmp_path}/build_schedule.parquet' (FORMAT parquet)""")
    data_dir = str(tmp_path)
    for name in ("minute_facts_rebuild_48h", "health_asof_rebuild_48h"):
        got = getattr(jobs, name)(spark, data_dir)
        expected = duck(data_dir).execute(CASES[name]).df()
        assert expected["created_ts_utc"].nunique() == 2
        assert_same_rows(got, expected, got.columns)
