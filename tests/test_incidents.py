"""The incident log equals ratings of every minute, however its lines arrive."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import functions as F

from feedpulse.plans.incidents import FEED_INCIDENTS_SQL, IncidentLog
from feedpulse.session import new_work_path
from feedpulse.sources import tables
from tests.compare import assert_same_rows
from tests.conftest import duck

END = _dt.datetime(2025, 3, 6)


def _loaded_by_end(spark, data_dir):
    return tables.audit_lines(spark, data_dir).where(F.col("load_ts") <= F.lit(END.replace(tzinfo=_dt.timezone.utc)))


def test_equals_ratings_of_every_minute(spark, sf001):
    lines, expected = _loaded_by_end(spark, sf001), duck(sf001).execute(FEED_INCIDENTS_SQL).df()
    assert len(expected) > 3
    loads = sorted(r[0] for r in lines.select("load_ts").distinct().collect())
    log = IncidentLog(spark, new_work_path(spark, "log"), tables.feed_thresholds(spark, sf001))
    first, second = (F.lit(loads[len(loads) * n // 4]) for n in (1, 2))
    load, even = F.col("load_ts"), F.col("file_row_number") % 2 == 0
    parts = [lines.where(part) for part in (  # the lines of one load arrive in two batches
        load < first, (load == first) & even, (load == first) & ~even, (load > first) & (load <= second), load > second)]
    for n, part in enumerate(parts):
        log.add(part, n)
        log.add(part, n)  # repeated after a stop
    log.advance(END)
    assert_same_rows(log.read(), expected)


def test_odd_rows(spark, odd_dir):
    log = IncidentLog(spark, new_work_path(spark, "log"), tables.feed_thresholds(spark, odd_dir))
    log.add(_loaded_by_end(spark, odd_dir), 0)
    log.advance(END)
    assert_same_rows(log.read(), duck(odd_dir).execute(FEED_INCIDENTS_SQL).df())
