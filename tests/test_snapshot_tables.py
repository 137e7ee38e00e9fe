"""Snapshots carried through to health, and lost lines restored, on bodies made up for the tests."""

from __future__ import annotations

import datetime as _dt
import json

import pytest

from feedpulse.operators.canonical import canonical_entities
from feedpulse.operators.facts import minute_facts
from feedpulse.operators.health import health_asof
from feedpulse.plans.snapshot_chain import next_bucket
from feedpulse.session import new_work_path
from feedpulse.sources import tables
SCHEMA = ", ".join(f"{c} {t}" for c, t in tables.COLUMNS[tables.FETCH_SNAPSHOTS])


def test_next_bucket():
    day = _dt.datetime(2025, 1, 1)
    assert next_bucket(day) == day.replace(minute=5) and next_bucket(day.replace(minute=4, second=59)) == day.replace(minute=5)
    assert next_bucket(day.replace(hour=23, minute=57)) == _dt.datetime(2025, 1, 2)
