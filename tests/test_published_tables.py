"""Tables that outlive the process: the parsed audit log and the revised health history."""

from __future__ import annotations

import datetime as _dt

import pytest

from feedpulse.operators.canonical import canonical_entities
from feedpulse.plans import history
from feedpulse.plans.builds import Build
from feedpulse.session import new_work_path


# ---------------------------------------------------------------- parsed log


# ---------------------------------------------------------------- health history


_revise = history.revise


def test_revisions_are_counted(spark):
    at = lambda minute: _dt.datetime(2025, 1, 1, 10, minute)
    rated = lambda fetch, source: spark.createDataFrame(
        [(at(0), at(5), "trips", at(fetch), at(source), 1, 1, 1, "OK", None)],
        history.T.StructType(history.SCHEMA.fields[:10]))
    rows = spark.createDataFrame([], history.SCHEMA)
    for build, times in ((4, (1, 1)), (5, (1, 1)), (6, (2, 1)), (7, (2, 2)), (8, (2, 2))):
        rows = history.revise(rows, rated(*times), build)
    row = rows.collect()[0]
    assert (row.first_build_id, row.last_change_build_id, row.revisions) == (4, 7, 2)
