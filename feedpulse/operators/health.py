"""The three health variants.

* ``live``     (:func:`health_live`)     – one row per configured feed, ages at ``now``.
* ``observed`` (:func:`health_observed`) – one row per clock-aligned bucket that has
  data, ages at the bucket end, limits matched on normalised names.
* ``asof``     (:func:`health_asof`)     – one row per bucket of a 48-hour spine that
  ends at ``now`` cut to the minute, for each expected feed, with state carried
  forward through quiet buckets.

They differ on purpose; see the README for a side-by-side table.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.config import BUCKET_MINUTES, EXPECTED_FEEDS, REBUILD_HOURS
from feedpulse.functions import rating
from feedpulse.functions.timeutil import add_minutes, floor_minute, ntz_lit, seconds_between
from feedpulse.operators.canonical import AUDIT_PARSED_SQL
from feedpulse.operators.facts import BUCKET_ROLLUP_CTE, MINUTE_FACTS_CTE, bucket_rollup, stamp_build
from feedpulse.operators.joins import join_thresholds_exact, join_thresholds_normalized

METRIC_COLUMNS = ["seconds_since_last_fetch", "seconds_source_stale", "seconds_ingestion_lag"]
LIMIT_COLUMNS = list(rating.LIMIT_COLUMNS)
BUCKET_STATE = ["bucket_start_utc", "bucket_end_utc", "feed_type", "latest_fetch_ts_utc",
                "latest_source_ts_utc"]
OBSERVED_COLUMNS = BUCKET_STATE + METRIC_COLUMNS + LIMIT_COLUMNS + [
    "health_status", "primary_issue", "model_built_ts_utc", "run_id"]
ASOF_COLUMNS = BUCKET_STATE + METRIC_COLUMNS + ["health_status", "primary_issue", "created_ts_utc"]
LIVE_COLUMNS = ["feed_type", "latest_fetch_ts_utc", "seconds_since_last_fetch", "latest_source_ts_utc",
                "seconds_source_stale", "seconds_ingestion_lag", "evaluated_ts_utc"] + LIMIT_COLUMNS + [
    "health_status", "primary_issue"]


def health_metrics(state: DataFrame, at: str = "bucket_end_utc") -> DataFrame:
    """Fetch age and source age at ``at``, and lag = fetch minus source.

    Negative values are kept (producer clocks can run ahead).
    """
    return state.withColumns({
        "seconds_since_last_fetch": seconds_between("latest_fetch_ts_utc", at),
        "seconds_source_stale": seconds_between("latest_source_ts_utc", at),
        "seconds_ingestion_lag": seconds_between("latest_source_ts_utc", "latest_fetch_ts_utc"),
    })


def rate(df: DataFrame, variant: str) -> DataFrame:
    return df.withColumns({
        "health_status": rating.health_status(variant),
        "primary_issue": rating.primary_issue(variant),
    })


# ---------------------------------------------------------------- observed

def health_observed_from_rollup(rollup: DataFrame, thresholds: DataFrame,
                                built_ts: _dt.datetime | None = None,
                                run_id: str | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Rate buckets; the columns ``by`` are kept."""
    rated = rate(join_thresholds_normalized(health_metrics(rollup), thresholds), "observed")
    return stamp_build(rated, built_ts, run_id).select(*OBSERVED_COLUMNS, *by)


def health_observed(facts: DataFrame, thresholds: DataFrame, built_ts: _dt.datetime | None = None,
                    run_id: str | None = None, minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Rate every clock-aligned bucket that has data.

    A feed with no matching limits row, or with a null limit, is FAIL with the
    issue ``missing_thresholds`` (checked after the three ordinary issues).
    """
    return health_observed_from_rollup(bucket_rollup(facts, minutes), thresholds, built_ts, run_id)


# ---------------------------------------------------------------- as-of

def spine_bounds(now: _dt.datetime, hours: int = REBUILD_HOURS) -> tuple[_dt.datetime, _dt.datetime]:
    """``[end - hours, end)`` with ``end`` = ``now`` cut to the minute."""
    end = floor_minute(now)
    return end - _dt.timedelta(hours=hours), end


def bucket_grid(spark: SparkSession, now: _dt.datetime, feeds: Sequence[str] = EXPECTED_FEEDS,
                hours: int = REBUILD_HOURS, minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Every ``(bucket, feed)`` of the spine, generated directly (no join).

    Columns: ``bucket_idx, bucket_start_utc, bucket_end_utc, feed_type``.
    """
    start, end = spine_bounds(now, hours)
    n_buckets = (hours * 60) // minutes
    feeds = list(feeds)
    n_feeds = len(feeds)
    feed_array = F.array(*[F.lit(f) for f in feeds])
    grid = spark.range(n_buckets * n_feeds).select(
        (F.col("id") / n_feeds).cast("bigint").alias("bucket_idx"),
        F.element_at(feed_array, (F.col("id") % n_feeds + 1).cast("int")).alias("feed_type"),
    )
    return grid.select(
        "bucket_idx",
        add_minutes(ntz_lit(start), (F.col("bucket_idx") * minutes).cast("int")).alias("bucket_start_utc"),
        add_minutes(ntz_lit(start), ((F.col("bucket_idx") + 1) * minutes).cast("int")).alias("bucket_end_utc"),
        "feed_type",
    )


def bucket_spine(spark: SparkSession, now: _dt.datetime, hours: int = REBUILD_HOURS,
                 minutes: int = BUCKET_MINUTES) -> DataFrame:
    """The half-open buckets of the window, aligned on ``now`` cut to the minute."""
    start, _ = spine_bounds(now, hours)
    n = (hours * 60) // minutes
    return spark.range(n).select(
        add_minutes(ntz_lit(start), (F.col("id") * minutes).cast("int")).alias("bucket_start_utc"),
        add_minutes(ntz_lit(start), ((F.col("id") + 1) * minutes).cast("int")).alias("bucket_end_utc"),
    )


def asof_state(spark: SparkSession, facts: DataFrame, now: _dt.datetime,
               feeds: Sequence[str] = EXPECTED_FEEDS, hours: int = REBUILD_HOURS,
               minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Latest fetch and header time known before each bucket ends.

    Equivalent to joining every bucket with all of the feed's earlier facts
    (``minute_utc < bucket_end_utc``, no lower bound) and taking both maxima,
    but computed without a range join: facts are first reduced to one row per
    ``(feed, bucket index)`` – history older than the window folds into bucket
    0 – and a running maximum over the spine carries state forward.  The
    running window sees at most ``hours * 60 / minutes`` rows per feed.
    """
    start, end = spine_bounds(now, hours)
    feed_list = list(feeds)
    idx = F.greatest(
        F.lit(0).cast("bigint"),
        F.floor(F.timestamp_diff("MINUTE", ntz_lit(start), F.col("minute_utc")) / minutes).cast("bigint"),
    )
    per_bucket = (
        facts.where(F.col("feed_type").isin(feed_list) & (F.col("minute_utc") < ntz_lit(end)))
        .groupBy("feed_type", idx.alias("bucket_idx"))
        .agg(F.max("latest_fetch_ts_utc").alias("_fetch"),
             F.max("latest_source_ts_utc").alias("_source"))
    )
    grid = bucket_grid(spark, now, feed_list, hours, minutes)
    joined = grid.join(per_bucket, on=["feed_type", "bucket_idx"], how="left")
    running = (Window.partitionBy("feed_type").orderBy("bucket_idx")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = joined.select(
        "bucket_start_utc", "bucket_end_utc", "feed_type",
        F.max("_fetch").over(running).alias("latest_fetch_ts_utc"),
        F.max("_source").over(running).alias("latest_source_ts_utc"),
    )
    return carried.where(F.col("latest_fetch_ts_utc").isNotNull())


def health_asof(spark: SparkSession, facts: DataFrame, thresholds: DataFrame,
                now: _dt.datetime, feeds: Sequence[str] = EXPECTED_FEEDS,
                hours: int = REBUILD_HOURS, minutes: int = BUCKET_MINUTES,
                created_ts: _dt.datetime | None = None) -> DataFrame:
    """Rate every bucket of the spine for each expected feed, outages included.

    Limits are matched on the exact feed name (feeds without limits vanish) and
    are not part of the output.
    """
    state = asof_state(spark, facts, now, feeds, hours, minutes)
    rated = rate(join_thresholds_exact(health_metrics(state), thresholds), "asof")
    stamp = created_ts if created_ts is not None else now
    return rated.withColumn("created_ts_utc", ntz_lit(stamp)).select(*ASOF_COLUMNS)


def health_asof_at_builds(loads: DataFrame, thresholds: DataFrame, builds: DataFrame,
                          feeds: Sequence[str] = EXPECTED_FEEDS, minutes: int = BUCKET_MINUTES) -> DataFrame:
    """:func:`health_asof` for several builds at once, each from what was loaded by then.

    ``builds`` has a row for each build: its number ``step``, its time ``build_ts``, and the
    full minutes ``start`` and ``end`` between which it rates buckets.  ``loads`` are maxima by minute,
    feed and load time.  They are reduced to one row for each minute, feed and build that first
    sees them, so what the builds are matched with does not grow with the number of files.
    """
    from feedpulse.plans.schedule import build_times, match_builds

    newest = ["latest_fetch_ts_utc", "latest_source_ts_utc"]
    maxima = [F.max(c).alias(c) for c in newest]
    earliest, latest = builds.agg(F.min("start"), F.max("end")).first()
    # what is older than all windows counts in the first bucket of each
    minute = F.greatest("minute_utc", ntz_lit(earliest))
    known = loads.where(F.col("feed_type").isin(list(feeds)) & (F.col("minute_utc") < ntz_lit(latest)))
    known = match_builds(known, "load_ts_utc", build_times(builds)).groupBy(
        "feed_type", minute.alias("minute_utc"), F.col("build_ts").alias("seen_from")).agg(*maxima)
    bucket = F.greatest(F.lit(0), F.floor(F.timestamp_diff("MINUTE", F.col("start"), F.col("minute_utc")) / minutes)).cast("int")
    seen = known.join(F.broadcast(builds), (F.col("seen_from") <= F.col("build_ts")) & (F.col("minute_utc") < F.col("end"))).select(
        "step", "build_ts", "start", "feed_type", bucket.alias("bucket"), *newest)
    buckets = F.floor(F.timestamp_diff("MINUTE", F.col("start"), F.col("end")) / minutes).cast("int")
    grid = builds.withColumn("bucket", F.explode(F.sequence(F.lit(0), buckets - 1))).select(
        "step", "build_ts", "start", F.explode(F.array(*[F.lit(f) for f in feeds])).alias("feed_type"), "bucket",
        *[F.lit(None).cast("timestamp_ntz").alias(c) for c in newest])
    so_far = Window.partitionBy("step", "feed_type").orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = seen.unionByName(grid).groupBy("step", "build_ts", "start", "feed_type", "bucket").agg(*maxima).select(
        "step", F.col("build_ts").alias("created_ts_utc"), "feed_type",
        add_minutes("start", F.col("bucket") * minutes).alias("bucket_start_utc"),
        add_minutes("start", (F.col("bucket") + 1) * minutes).alias("bucket_end_utc"),
        *[F.max(c).over(so_far).alias(c) for c in newest]).where(F.col("latest_fetch_ts_utc").isNotNull())
    return rate(join_thresholds_exact(health_metrics(state), thresholds), "asof").select("step", *ASOF_COLUMNS)


# ---------------------------------------------------------------- live

def feed_snapshot(canonical: DataFrame, now: _dt.datetime) -> DataFrame:
    """Latest fetch, latest header and lag per feed, from one scan.

    The lag uses only rows with a header time: latest such fetch minus latest
    header time.  A feed whose rows never carry a header keeps null source
    metrics.
    """
    has_header = F.col("source_header_ts_utc").isNotNull()
    agg = canonical.groupBy("feed_type").agg(
        F.max("fetch_ts_utc").alias("latest_fetch_ts_utc"),
        F.max("source_header_ts_utc").alias("latest_source_ts_utc"),
        F.max(F.when(has_header, F.col("fetch_ts_utc"))).alias("_fetch_with_header"),
    )
    at = ntz_lit(now)
    return agg.select(
        "feed_type", "latest_fetch_ts_utc",
        seconds_between("latest_fetch_ts_utc", at).alias("seconds_since_last_fetch"),
        "latest_source_ts_utc",
        seconds_between("latest_source_ts_utc", at).alias("seconds_source_stale"),
        seconds_between("latest_source_ts_utc", "_fetch_with_header").alias("seconds_ingestion_lag"),
        at.alias("evaluated_ts_utc"),
    )


def health_live(canonical: DataFrame, thresholds: DataFrame, now: _dt.datetime) -> DataFrame:
    """Current status per configured feed (exact name match; others vanish)."""
    snap = feed_snapshot(canonical, now)
    return rate(join_thresholds_exact(snap, thresholds), "live").select(*LIVE_COLUMNS)


def ingestion_freshness(canonical: DataFrame, now: _dt.datetime) -> DataFrame:
    """Per feed, the latest fetch (rows with or without a header) and its age."""
    at = ntz_lit(now)
    return canonical.groupBy("feed_type").agg(F.max("fetch_ts_utc").alias("latest_fetch_ts_utc")).select(
        "feed_type", "latest_fetch_ts_utc",
        seconds_between("latest_fetch_ts_utc", at).alias("seconds_since_last_fetch"),
        at.alias("evaluated_ts_utc"),
    )


def source_freshness(canonical: DataFrame, now: _dt.datetime) -> DataFrame:
    """Per feed with header times, the latest header time and its age."""
    at = ntz_lit(now)
    rows = canonical.where(F.col("source_header_ts_utc").isNotNull())
    return rows.groupBy("feed_type").agg(F.max("source_header_ts_utc").alias("latest_source_ts_utc")).select(
        "feed_type", "latest_source_ts_utc",
        seconds_between("latest_source_ts_utc", at).alias("seconds_source_stale"),
        at.alias("evaluated_ts_utc"),
    )


def ingestion_lag(canonical: DataFrame) -> DataFrame:
    """Per feed, latest fetch minus latest header time, over rows with a header."""
    rows = canonical.where(F.col("source_header_ts_utc").isNotNull())
    return rows.groupBy("feed_type").agg(
        F.max("fetch_ts_utc").alias("latest_fetch_ts_utc"),
        F.max("source_header_ts_utc").alias("latest_source_ts_utc"),
    ).withColumn("seconds_ingestion_lag", seconds_between("latest_source_ts_utc", "latest_fetch_ts_utc"))


def live_status_at_builds(canonical: DataFrame, thresholds: DataFrame, schedule: DataFrame) -> DataFrame:
    """The live status view replayed at every scheduled build.

    Build ``b`` sees the rows loaded at or before ``build_ts`` and is evaluated
    at ``now = build_ts``.  Rows are first reduced to one per feed and load
    time; the per-build state is a running maximum over build order.
    """
    from feedpulse.plans.schedule import build_times, carry_to_builds, match_builds

    has_header = F.col("source_header_ts_utc").isNotNull()
    loads = canonical.groupBy("feed_type", "load_ts_utc").agg(
        F.max("fetch_ts_utc").alias("latest_fetch_ts_utc"),
        F.max("source_header_ts_utc").alias("latest_source_ts_utc"),
        F.max(F.when(has_header, F.col("fetch_ts_utc"))).alias("_fetch_with_header"),
    )
    times = build_times(schedule)
    matched = match_builds(loads, "load_ts_utc", times)
    values = ["latest_fetch_ts_utc", "latest_source_ts_utc", "_fetch_with_header"]
    state = carry_to_builds(matched.select("feed_type", "k", *values), ["feed_type"], values, times)
    builds = schedule.select("build_id", "build_ts")
    at_builds = state.join(builds, on="build_ts", how="inner")
    at = F.col("build_ts")
    snap = at_builds.select(
        "build_id", "feed_type", "latest_fetch_ts_utc",
        seconds_between("latest_fetch_ts_utc", at).alias("seconds_since_last_fetch"),
        "latest_source_ts_utc",
        seconds_between("latest_source_ts_utc", at).alias("seconds_source_stale"),
        seconds_between("latest_source_ts_utc", "_fetch_with_header").alias("seconds_ingestion_lag"),
        at.alias("evaluated_ts_utc"),
    )
    return rate(join_thresholds_exact(snap, thresholds), "live").select("build_id", *LIVE_COLUMNS)


# ---------------------------------------------------------------- the same results in DuckDB SQL
# Written the way the question is asked: the as-of state is a literal range
# join of every bucket with all earlier facts, the brute force that
# :func:`asof_state` must equal.  ``now`` is 2025-03-06 00:00:00.

def _rating_sql(variant: str) -> tuple[str, str]:
    fetch = "seconds_since_last_fetch > max_ingestion_staleness_s"
    source = "seconds_source_stale > max_source_staleness_s"
    lag = "seconds_ingestion_lag > max_ingestion_lag_s"
    missing = "max_ingestion_staleness_s IS NULL OR max_source_staleness_s IS NULL OR max_ingestion_lag_s IS NULL"
    status = f"WHEN {fetch} THEN 'FAIL' WHEN {source} THEN 'FAIL' WHEN {lag} THEN 'WARN' ELSE 'OK' END"
    issue = f"WHEN {fetch} THEN 'pipeline_stale' WHEN {source} THEN 'source_stale' WHEN {lag} THEN 'ingestion_lag_high'"
    if variant == "observed":
        status = f"CASE WHEN {missing} THEN 'FAIL' " + status
        issue = f"CASE {issue} WHEN {missing} THEN 'missing_thresholds' ELSE NULL END"
    elif variant == "live":
        status = "CASE " + status
        issue = f"CASE {issue} ELSE 'none' END"
    else:
        status = "CASE " + status
        issue = f"CASE {issue} ELSE NULL END"
    return status, issue


_OBS_STATUS, _OBS_ISSUE = _rating_sql("observed")
ASOF_RATING_SQL = _ASOF_STATUS, _ASOF_ISSUE = _rating_sql("asof")
_LIVE_STATUS, _LIVE_ISSUE = _rating_sql("live")

SECONDS_SQL = _SECS = "date_diff('second', date_trunc('second', {a}), date_trunc('second', {b}))"

OBSERVED_CTE = f"""
observed_metrics AS (
  SELECT s.*,
    {_SECS.format(a='latest_fetch_ts_utc', b='bucket_end_utc')} AS seconds_since_last_fetch,
    {_SECS.format(a='latest_source_ts_utc', b='bucket_end_utc')} AS seconds_source_stale,
    {_SECS.format(a='latest_source_ts_utc', b='latest_fetch_ts_utc')} AS seconds_ingestion_lag,
    t.max_ingestion_staleness_s, t.max_source_staleness_s, t.max_ingestion_lag_s
  FROM rollup s LEFT JOIN feed_thresholds t ON lower(trim(s.feed_type)) = lower(trim(t.feed_type))
),
observed AS (
  SELECT bucket_start_utc, bucket_end_utc, feed_type, latest_fetch_ts_utc, latest_source_ts_utc,
    seconds_since_last_fetch, seconds_source_stale, seconds_ingestion_lag,
    max_ingestion_staleness_s, max_source_staleness_s, max_ingestion_lag_s,
    {_OBS_STATUS} AS health_status, {_OBS_ISSUE} AS primary_issue
  FROM observed_metrics
)"""

ASOF_CTE = f"""
spine AS (
  SELECT TIMESTAMP '2025-03-04 00:00:00' + to_minutes(5 * i) AS bucket_start_utc,
         TIMESTAMP '2025-03-04 00:00:00' + to_minutes(5 * i + 5) AS bucket_end_utc
  FROM range(576) r(i)
),
expected_feeds AS (SELECT * FROM (VALUES ('vehicles'), ('trips'), ('alerts')) v(feed_type)),
asof_state AS (
  SELECT b.bucket_start_utc, b.bucket_end_utc, f.feed_type,
    max(m.latest_fetch_ts_utc) AS latest_fetch_ts_utc, max(m.latest_source_ts_utc) AS latest_source_ts_utc
  FROM spine b CROSS JOIN expected_feeds f
  LEFT JOIN facts m ON m.feed_type = f.feed_type AND m.minute_utc < b.bucket_end_utc
  GROUP BY 1, 2, 3
  HAVING max(m.latest_fetch_ts_utc) IS NOT NULL
),
asof_metrics AS (
  SELECT s.*,
    {_SECS.format(a='latest_fetch_ts_utc', b='bucket_end_utc')} AS seconds_since_last_fetch,
    {_SECS.format(a='latest_source_ts_utc', b='bucket_end_utc')} AS seconds_source_stale,
    {_SECS.format(a='latest_source_ts_utc', b='latest_fetch_ts_utc')} AS seconds_ingestion_lag,
    t.max_ingestion_staleness_s, t.max_source_staleness_s, t.max_ingestion_lag_s
  FROM asof_state s JOIN feed_thresholds t ON t.feed_type = s.feed_type
),
health AS (
  SELECT bucket_start_utc, bucket_end_utc, feed_type, latest_fetch_ts_utc, latest_source_ts_utc,
    seconds_since_last_fetch, seconds_source_stale, seconds_ingestion_lag,
    {_ASOF_STATUS} AS health_status, {_ASOF_ISSUE} AS primary_issue,
    TIMESTAMP '2025-03-06 00:00:00' AS created_ts_utc
  FROM asof_metrics
)"""

_BASE = "WITH " + AUDIT_PARSED_SQL + "," + MINUTE_FACTS_CTE
OBSERVED_SQL_BASE = _BASE + "," + BUCKET_ROLLUP_CTE + "," + OBSERVED_CTE
ASOF_SQL_BASE = _BASE + "," + ASOF_CTE

HEALTH_OBSERVED_SQL = OBSERVED_SQL_BASE + "\nSELECT * FROM observed"
ASOF_STATE_SQL = ASOF_SQL_BASE + "\nSELECT * FROM asof_state"
HEALTH_ASOF_SQL = ASOF_SQL_BASE + "\nSELECT * FROM health"

_NOW = "TIMESTAMP '2025-03-06 00:00:00'"

INGESTION_FRESHNESS_SQL = "WITH " + AUDIT_PARSED_SQL + f"""
SELECT feed_type, max(fetch_ts_utc) AS latest_fetch_ts_utc,
  {_SECS.format(a='max(fetch_ts_utc)', b=_NOW)} AS seconds_since_last_fetch,
  {_NOW} AS evaluated_ts_utc
FROM canonical GROUP BY feed_type"""

SOURCE_FRESHNESS_SQL = "WITH " + AUDIT_PARSED_SQL + f"""
SELECT feed_type, max(source_header_ts_utc) AS latest_source_ts_utc,
  {_SECS.format(a='max(source_header_ts_utc)', b=_NOW)} AS seconds_source_stale,
  {_NOW} AS evaluated_ts_utc
FROM canonical WHERE source_header_ts_utc IS NOT NULL GROUP BY feed_type"""

INGESTION_LAG_SQL = "WITH " + AUDIT_PARSED_SQL + f"""
SELECT feed_type, max(fetch_ts_utc) AS latest_fetch_ts_utc, max(source_header_ts_utc) AS latest_source_ts_utc,
  {_SECS.format(a='max(source_header_ts_utc)', b='max(fetch_ts_utc)')} AS seconds_ingestion_lag
FROM canonical WHERE source_header_ts_utc IS NOT NULL GROUP BY feed_type"""

LIVE_CTE = f"""
freshness AS (SELECT feed_type, max(fetch_ts_utc) AS latest_fetch_ts_utc FROM canonical GROUP BY feed_type),
source AS (SELECT feed_type, max(source_header_ts_utc) AS latest_source_ts_utc
           FROM canonical WHERE source_header_ts_utc IS NOT NULL GROUP BY feed_type),
lag AS (SELECT feed_type, {_SECS.format(a='max(source_header_ts_utc)', b='max(fetch_ts_utc)')} AS seconds_ingestion_lag
        FROM canonical WHERE source_header_ts_utc IS NOT NULL GROUP BY feed_type),
live_metrics AS (
  SELECT f.feed_type, f.latest_fetch_ts_utc,
    {_SECS.format(a='f.latest_fetch_ts_utc', b=_NOW)} AS seconds_since_last_fetch,
    s.latest_source_ts_utc,
    {_SECS.format(a='s.latest_source_ts_utc', b=_NOW)} AS seconds_source_stale,
    l.seconds_ingestion_lag, {_NOW} AS evaluated_ts_utc,
    t.max_ingestion_staleness_s, t.max_source_staleness_s, t.max_ingestion_lag_s
  FROM freshness f LEFT JOIN source s USING (feed_type) LEFT JOIN lag l USING (feed_type)
  JOIN feed_thresholds t ON t.feed_type = f.feed_type
)"""

FEED_HEALTH_LIVE_SQL = "WITH " + AUDIT_PARSED_SQL + "," + LIVE_CTE + f"""
SELECT *, {_LIVE_STATUS} AS health_status, {_LIVE_ISSUE} AS primary_issue FROM live_metrics"""

LIVE_STATUS_AT_SCHEDULE_SQL = "WITH " + AUDIT_PARSED_SQL + f""",
per_build AS (
  SELECT b.build_id, b.build_ts, c.feed_type,
    max(c.fetch_ts_utc) AS latest_fetch_ts_utc,
    max(c.source_header_ts_utc) AS latest_source_ts_utc,
    max(CASE WHEN c.source_header_ts_utc IS NOT NULL THEN c.fetch_ts_utc END) AS fetch_with_header
  FROM build_schedule b JOIN canonical c ON c.load_ts_utc <= b.build_ts
  GROUP BY 1, 2, 3
),
m AS (
  SELECT p.build_id, p.feed_type, p.latest_fetch_ts_utc,
    {_SECS.format(a='p.latest_fetch_ts_utc', b='p.build_ts')} AS seconds_since_last_fetch,
    p.latest_source_ts_utc,
    {_SECS.format(a='p.latest_source_ts_utc', b='p.build_ts')} AS seconds_source_stale,
    {_SECS.format(a='p.latest_source_ts_utc', b='p.fetch_with_header')} AS seconds_ingestion_lag,
    p.build_ts AS evaluated_ts_utc,
    t.max_ingestion_staleness_s, t.max_source_staleness_s, t.max_ingestion_lag_s
  FROM per_build p JOIN feed_thresholds t ON t.feed_type = p.feed_type
)
SELECT *, {_LIVE_STATUS} AS health_status, {_LIVE_ISSUE} AS primary_issue FROM m"""

HEALTH_VARIANT_COMPARISON_SQL = (
    "WITH " + AUDIT_PARSED_SQL + "," + MINUTE_FACTS_CTE + "," + BUCKET_ROLLUP_CTE + "," + OBSERVED_CTE + ","
    + ASOF_CTE + """
SELECT coalesce(o.bucket_start_utc, a.bucket_start_utc) AS bucket_start_utc,
  coalesce(o.feed_type, a.feed_type) AS feed_type,
  o.health_status AS observed_status, o.primary_issue AS observed_issue,
  a.health_status AS asof_status, a.primary_issue AS asof_issue,
  coalesce(o.health_status = a.health_status, false) AS agree
FROM (SELECT * FROM observed WHERE bucket_start_utc >= TIMESTAMP '2025-03-04 00:00:00'
                              AND bucket_start_utc < TIMESTAMP '2025-03-06 00:00:00') o
FULL OUTER JOIN (SELECT * FROM health WHERE bucket_start_utc >= TIMESTAMP '2025-03-04 00:00:00'
                                       AND bucket_start_utc < TIMESTAMP '2025-03-06 00:00:00') a
ON o.bucket_start_utc = a.bucket_start_utc AND o.feed_type = a.feed_type""")
