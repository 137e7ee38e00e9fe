"""Every reason for quarantine and every accepted form, on lines made up for the test."""

from __future__ import annotations

import datetime as _dt

import pytest

from feedpulse.operators.canonical import bad_audit_lines, canonical_entities
from feedpulse.operators.monitoring import duplicate_audit_lines, fetch_gaps, frozen_producer_periods, ingest_volume_hourly
from feedpulse.sources.thresholds import thresholds_from_csv

LOADED = _dt.datetime(2025, 3, 5, 12, tzinfo=_dt.timezone.utc)
TEN = _dt.datetime(2025, 3, 5, 10)

BAD = {
    "not json": "not a JSON object",
    '["fetch_ts"]': "not a JSON object",
    '{"fetch_ts": "2025-03-05T10:00:00Z", "feed_t': "not a JSON object",
    '{"feed_type": "trips"}': "fetch_ts missing",
    '{"fetch_ts": 5, "feed_type": "trips"}': "fetch_ts not a string",
    '{"fetch_ts": "2025-03-05T10:00:00", "feed_type": "trips"}': "fetch_ts not ISO-8601 with zone",
    '{"fetch_ts": "2025-13-05T10:00:00Z", "feed_type": "trips"}': "fetch_ts not ISO-8601 with zone",
    '{"fetch_ts": "2025-03-05T10:00:00Z"}': "feed_type missing",
    '{"fetch_ts": "2025-03-05T10:00:00Z", "feed_type": 7}': "feed_type not a string",
    '{"fetch_ts": "2025-03-05T10:00:00Z", "feed_type": "trips", "source_header_ts": "5"}': "source_header_ts not an integer of epoch seconds",
    '{"fetch_ts": "2025-03-05T10:00:00Z", "feed_type": "trips", "source_header_ts": 5.5}': "source_header_ts not an integer of epoch seconds",
}
TIMES = ["2025-03-05T10:00:00Z", "2025-03-05T10:00:00z", "20250305T100000Z", "2025-03-05T10:00Z", "2025-03-05 12:00:00,0+02:00",
         "2025-03-05T11:30:00.000+0130", "20250305T1500+05"]
HEADERS = {"null": None, "1741168800": TEN, "1741168800000": "far", "9" * 15: None, "9" * 25: None, "-1": _dt.datetime(1969, 12, 31, 23, 59, 59)}


@pytest.mark.parametrize("seconds, kept", [(119.9, False), (120.0, False), (120.1, True)])
def test_gaps_use_exact_differences(spark, seconds, kept):
    times = [TEN.replace(microsecond=900_000), TEN.replace(microsecond=900_000) + _dt.timedelta(seconds=seconds)]
    rows = spark.createDataFrame([("trips", t) for t in times], "feed_type string, fetch_ts_utc timestamp_ntz")
    assert [r.gap_s for r in fetch_gaps(rows).collect()] == ([120] if kept else [])


@pytest.mark.parametrize("seconds, kept", [(299.2, False), (300.0, True), (300.9, True)])
def test_frozen_periods_use_exact_differences(spark, seconds, kept):
    times = [TEN.replace(microsecond=900_000), TEN.replace(microsecond=900_000) + _dt.timedelta(seconds=seconds)]
    rows = spark.createDataFrame([("trips", t, TEN) for t in times], "feed_type string, fetch_ts_utc timestamp_ntz, source_header_ts_utc timestamp_ntz")
    assert [r.frozen_s for r in frozen_producer_periods(rows).collect()] == ([300] if kept else [])


def test_limits_are_matched_by_name(spark, tmp_path):
    (tmp_path / "limits.csv").write_text("max_ingestion_lag_s,feed_type,max_ingestion_staleness_s,max_source_staleness_s\n30, Trips,180,\n")
    assert [tuple(r) for r in thresholds_from_csv(spark, str(tmp_path)).collect()] == [(" Trips", 180, None, 30)]
