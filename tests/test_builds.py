"""Scheduled builds and table maintenance on the invented rows of ``tests.golden``."""

from __future__ import annotations

import datetime as _dt

import pytest
from feedpulse.operators.canonical import canonical_entities
from feedpulse.session import new_work_path


def _schedule(spark, *times, kind="incremental"):
    rows = [(i + 1, t, kind) for i, t in enumerate(times)]
    return spark.createDataFrame(rows, "build_id bigint, build_ts timestamp_ntz, kind string")


def test_fingerprint_changes_when_a_folder_gains_a_file(spark):
    from feedpulse.plans.store import fingerprint

    root = new_work_path(spark, "fingerprinted")
    spark.range(3).write.parquet(root)
    before = fingerprint(spark, root)
    assert before and fingerprint(spark, root) == before
    spark.range(2).write.mode("append").parquet(root)
    assert fingerprint(spark, root) != before
    before = fingerprint(spark, root)
    spark.range(2).write.parquet(f"{root}/day=1/hour=2")
    within = fingerprint(spark, root)
    spark.range(2).write.mode("append").parquet(f"{root}/day=1/hour=2")
    assert len({before, within, fingerprint(spark, root)}) == 3
    # what cannot be looked at never counts as unchanged
    assert fingerprint(spark, root + "-missing") != fingerprint(spark, root + "-missing")
