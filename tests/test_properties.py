"""Properties: the as-of rewrite equals a brute-force range join; block-wise
scans equal plain per-key windows; the recency check's boundaries."""

from __future__ import annotations

import datetime as _dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedpulse.inputs import Inputs
from feedpulse.operators import health as hl
from feedpulse.operators.quality import check_recent
from feedpulse.operators.sequence import with_previous, with_running_count
from feedpulse.sources.thresholds import default_thresholds

END = _dt.datetime(2025, 3, 6)


def brute_force_asof(spark, facts, now, feeds=("vehicles", "trips", "alerts")):
    start, _ = hl.spine_bounds(now)
    spine = hl.bucket_spine(spark, now)
    f = spark.createDataFrame([(x,) for x in feeds], "feed_type string")
    grid = spine.crossJoin(f)
    m = facts.alias("m")
    joined = grid.join(m, (m.feed_type == grid.feed_type) & (m.minute_utc < grid.bucket_end_utc), "left")
    return (joined.groupBy(grid.bucket_start_utc, grid.bucket_end_utc, grid.feed_type)
            .agg(F.max(m.latest_fetch_ts_utc).alias("latest_fetch_ts_utc"),
                 F.max(m.latest_source_ts_utc).alias("latest_source_ts_utc"))
            .where(F.col("latest_fetch_ts_utc").isNotNull()))


@pytest.mark.parametrize("now", [_dt.datetime(2025, 3, 6), _dt.datetime(2025, 3, 5, 23, 43, 17)])
def test_asof_equals_brute_force_range_join(spark, sf001, now):
    facts = Inputs(spark, sf001).facts()
    fast = hl.asof_state(spark, facts, now).collect()
    slow = brute_force_asof(spark, facts, now).collect()
    assert sorted(map(tuple, fast)) == sorted(map(tuple, slow))


def test_asof_plan_has_no_range_join(spark, sf001):
    facts = Inputs(spark, sf001).facts()
    plan = hl.health_asof(spark, facts, default_thresholds(spark), END)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_block_scans_equal_plain_windows(spark):
    base = _dt.datetime(2025, 1, 1)
    rows = [("a" if i % 3 else "b", base + _dt.timedelta(minutes=7 * i), i % 4 == 0) for i in range(400)]
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, flag boolean")
    w = Window.partitionBy("k").orderBy("t")
    plain = df.select("k", "t", F.lag("t").over(w).alias("prev_t"),
                      F.sum(F.col("flag").cast("bigint")).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("n"))
    blocked = with_running_count(with_previous(df, ["k"], "t", ["t"]), ["k"], "t", "flag", out="n")
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, blocked.select("k", "t", "prev_t", "n").collect()))


def test_recent_check_boundaries(spark):
    end = _dt.datetime(2025, 1, 1, 10, 20)
    health = spark.createDataFrame([(end,)], "bucket_end_utc timestamp_ntz")
    assert check_recent(health, _dt.datetime(2025, 1, 1, 10, 35, 0)).count() == 0
    assert check_recent(health, _dt.datetime(2025, 1, 1, 10, 35, 1)).count() == 1
    assert check_recent(health.limit(0), end).count() == 1


def test_window_filter_prunes_date_partitions(spark, sf001):
    from feedpulse.plans.builds import rebuild_window
    rows = rebuild_window(Inputs(spark, sf001).canonical_dated(), _dt.datetime(2025, 3, 6))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "fetch_date" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_live_status_scans_once(spark, sf001):
    inp = Inputs(spark, sf001)
    plan = hl.health_live(inp.canonical(), inp.thresholds(), END)._jdf.queryExecution().executedPlan().toString()
    # one scan of the canonical rows and one of the limits
    assert plan.count("FileScan parquet") == 2
