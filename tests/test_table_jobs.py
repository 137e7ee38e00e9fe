"""Jobs that change stored tables or approximate, against plain recomputations of the same rows."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import functions as F

from feedpulse import jobs
from feedpulse.operators.facts import FACT_COLUMNS, minute_facts
from feedpulse.plans.builds import schedule_of
from feedpulse.sources import tables

END = _dt.datetime(2025, 3, 6)


def _rows(df, *columns):
    return sorted(tuple(map(str, r)) for r in df.select(*columns).collect())


def test_merge_replaces_matching_keys_only(spark, sf0001):
    builds = sorted(b.build_ts for b in schedule_of(tables.build_schedule(spark, sf0001), "incremental"))
    cut, canonical = builds[(len(builds) - 1) // 2], jobs.canonical_entities(spark, sf0001)
    facts = lambda rows: {(r.minute_utc, r.feed_type): tuple(map(str, r)) for r in minute_facts(rows).select(*FACT_COLUMNS).collect()}
    late = facts(canonical.where(F.col("load_ts_utc") > F.lit(cut)))
    expected = facts(canonical.where(F.col("load_ts_utc") <= F.lit(cut))) | late
    assert late and _rows(jobs.merge_minute_facts(spark, sf0001), *FACT_COLUMNS) == sorted(expected.values())


def test_replaced_window_holds_the_new_rows_only(spark, sf0001):
    columns = ["bucket_start_utc", "feed_type", "latest_fetch_ts_utc", "seconds_since_last_fetch", "health_status", "primary_issue"]
    inside = F.col("bucket_start_utc").between(F.lit(END - _dt.timedelta(hours=6)), F.lit(END - _dt.timedelta(microseconds=1)))
    expected = jobs.health_observed(spark, sf0001).where(~inside).select(*columns).unionByName(
        jobs.health_asof(spark, sf0001).where(inside).select(*columns))
    got = jobs.replace_health_window(spark, sf0001)
    assert _rows(got, *columns) == _rows(expected, *columns)
    assert got.where(inside & (F.col("run_id").isNotNull() | F.col("max_ingestion_lag_s").isNotNull())).count() == 0


def test_approximate_distinct_ids_are_close(spark, sf001):
    hour = F.date_trunc("hour", "fetch_ts_utc").cast("timestamp_ntz").alias("hour_utc")
    exact = jobs.canonical_entities(spark, sf001).groupBy("feed_type", hour).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("entity_id").alias("ids"))
    both = jobs.approx_distinct_entities_hourly(spark, sf001).join(exact, ["feed_type", "hour_utc"], "full").collect()
    assert both and all(r.rows == r.n and abs(r.distinct_entities - r.ids) <= (0.05 * r.ids if r.ids >= 100 else 0) for r in both)


def test_approximate_quantiles_have_close_ranks(spark, sf001):
    second = lambda c: F.unix_timestamp(F.col(c).cast("timestamp"))
    lags = {}
    rows = jobs.canonical_entities(spark, sf001).where("source_header_ts_utc IS NOT NULL").select(
        "feed_type", F.date_trunc("hour", "fetch_ts_utc").cast("timestamp_ntz"), second("fetch_ts_utc") - second("source_header_ts_utc"))
    for feed, hour, lag in rows.collect():
        lags.setdefault((feed, hour), []).append(lag)
    got = jobs.approx_lag_quantiles_hourly(spark, sf001).collect()
    assert {(r.feed_type, r.hour_utc): r.n for r in got} == {k: len(v) for k, v in lags.items()}
    for r in got:
        own = lags[r.feed_type, r.hour_utc]
        for q, value in ((0.5, r.p50_lag_s), (0.95, r.p95_lag_s), (0.99, r.p99_lag_s)):
            below, upto = sum(x < value for x in own), sum(x <= value for x in own)
            assert below < upto and below + 1 - max(1, 0.01 * r.n) <= q * r.n <= upto + max(1, 0.01 * r.n)


def test_build_is_checked_on_its_own_targets(spark, sf0001):
    from feedpulse.operators import quality
    expected = quality.contract_report(jobs.staging_entities(spark, sf0001), jobs.minute_facts_incremental(spark, sf0001),
                                       jobs.health_observed_incremental(spark, sf0001), END)
    got = jobs.observed_build_and_test(spark, sf0001)
    assert got.count() > 0 and _rows(got, *got.columns) == _rows(expected, *got.columns)
