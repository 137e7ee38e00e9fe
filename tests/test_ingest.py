"""Snapshot decoding, outcomes, run status and the landing round trip.

The snapshots here are invented: a few vehicles with made-up ids, an empty
body, an HTML error page and a message cut short.
"""

from __future__ import annotations

import json
import os
import tempfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedpulse.sources import snapshots as sn
from feedpulse.sources.gtfs_realtime import feed_message_class

SNAPSHOT_SCHEMA = "fetch_id bigint, run_ts string, feed_type string, body binary, fetch_error string"


def _message(header_ts: int, ids: list[str]) -> bytes:
    msg = feed_message_class()()
    msg.header.gtfs_realtime_version = "2.0"
    if header_ts is not None:
        msg.header.timestamp = header_ts
    for i, entity_id in enumerate(ids):
        ent = msg.entity.add()
        ent.id = entity_id
        ent.vehicle.position.latitude = 45.5
        ent.vehicle.position.longitude = -73.5
        ent.vehicle.timestamp = 1735725600 + i
    return msg.SerializeToString()


@pytest.fixture(scope="module")
def snapshots(spark):
    good = _message(1735725600, ["v1", "v2", "v2"])
    rows = [
        (1, "2025-01-01T10:00:10Z", "vehicles", good, None),
        (2, "2025-01-01T10:00:10Z", "trips", _message(0, ["t1"]), None),          # header time 0
        (3, "2025-01-01T10:00:10Z", "alerts", b"", None),                          # empty body
        (4, "2025-01-01T10:00:40Z", "vehicles", b"<html><body>502</body></html>", None),
        (5, "2025-01-01T10:00:40Z", "trips", good[: len(good) - 7], None),         # cut short
        (6, "2025-01-01T10:00:40Z", "alerts", None, "TimeoutError: timed out"),
        (7, "2025-01-01T10:01:10Z", "vehicles", None, "HTTPError: HTTP Error 503"),
        (8, "2025-01-01T10:01:10Z", "trips", None, "URLError"),
        (9, "2025-01-01T10:01:10Z", "alerts", None, "HTTPError: HTTP Error 429"),
    ]
    return spark.createDataFrame(rows, SNAPSHOT_SCHEMA)


@pytest.fixture(scope="module")
def decoded(snapshots):
    return sn.decode_snapshots(snapshots).cache()


def test_header_time(decoded):
    got = {r.fetch_id: r.source_header_ts for r in sn.snapshot_header_ts(decoded).collect()}
    assert got == {1: 1735725600, 2: None, 3: None, 4: None, 5: None, 6: None, 7: None, 8: None, 9: None}


def test_audit_records_keep_repeats_and_order(decoded):
    recs = sn.audit_records(decoded).orderBy("fetch_id", "entity_index").collect()
    assert [(r.fetch_id, r.entity_index, r.entity_id) for r in recs] == [
        (1, 0, "v1"), (1, 1, "v2"), (1, 2, "v2"), (2, 0, "t1")]
    payload = json.loads(recs[0].payload)
    assert payload["vehicle"]["timestamp"] == "1735725600"          # 64-bit integers as strings
    line = json.loads(recs[3].line)
    assert line["source_header_ts"] is None and line["fetch_ts"] == "2025-01-01T10:00:10Z"


def test_outcomes(decoded):
    out = {r.fetch_id: r for r in sn.ingest_outcomes(decoded).collect()}
    assert out[1].ok and out[1].entities == 3 and out[1].object_key == \
        "gtfsrt/vehicles/dt=2025-01-01/vehicles_2025-01-01T10:00:10Z.jsonl"
    assert out[3].ok and out[3].entities == 0 and out[3].jsonl_bytes == 1 and out[3].pb_bytes == 0
    assert not out[4].ok and out[4].error.startswith("DecodeError") and out[4].object_key is None
    assert not out[5].ok and out[5].entities is None
    assert out[6].error == "TimeoutError: timed out"


def test_run_status_codes(decoded):
    got = {r.run_ts: (r.status_code, r.feeds_ok, r.feeds_failed, dict(r.errors))
           for r in sn.ingest_run_status(sn.ingest_outcomes(decoded)).collect()}
    assert got["2025-01-01T10:00:10Z"] == (200, 3, 0, {})
    code, ok, failed, errors = got["2025-01-01T10:00:40Z"]
    assert (code, ok, failed) == (500, 0, 3) and set(errors) == {"vehicles", "trips", "alerts"}
    assert got["2025-01-01T10:01:10Z"][0] == 500


def test_partial_failure_is_207(spark, snapshots):
    mixed = snapshots.where("fetch_id in (1, 4, 6)").withColumn("run_ts", F.lit("r"))
    got = sn.ingest_run_status(sn.ingest_outcomes(sn.decode_snapshots(mixed))).collect()[0]
    assert (got.status_code, got.feeds_ok, got.feeds_failed) == (207, 1, 2)


def test_error_summary(decoded):
    got = {(r.feed_type, r.error_type): r.fetches for r in sn.fetch_error_summary(decoded).collect()}
    assert got == {("vehicles", "DecodeError"): 1, ("trips", "DecodeError"): 1, ("alerts", "TimeoutError"): 1,
                   ("vehicles", "HTTPError"): 1, ("trips", "URLError"): 1, ("alerts", "HTTPError"): 1}


def test_decoded_text_is_handed_on_before_it_piles_up():
    rows = pa.RecordBatch.from_pylist([{"fetch_id": n, "run_ts": "2025-01-01T10:00:10Z", "feed_type": "vehicles", "fetch_error": None,
                                        "body": _message(1735725600, ["v1", "v2"])} for n in range(100)])  # made up for the test
    parts = list(sn._decode_batches(iter([rows]), True, batch_chars=1000))
    assert max(part.num_rows for part in parts) < 10
    assert [n for part in parts for n in part["fetch_id"].to_pylist()] == list(range(100))
