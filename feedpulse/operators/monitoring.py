"""Operational reports over audit lines, canonical rows and health rows.

Each report is a short chain of grouped aggregates.  Where a report needs
the previous row of a feed (gaps, frozen header times) it uses the block-wise
scans of :mod:`feedpulse.operators.sequence`, so no task ever holds a whole feed.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.config import REBUILD_HOURS
from feedpulse.functions import rating
from feedpulse.functions.timeutil import ntz_lit, seconds_between, trunc_ntz
from feedpulse.operators.joins import join_thresholds_exact
from feedpulse.operators.sequence import with_previous, with_running_count

LINE_KEY = ["filename", "file_row_number"]


# ---------------------------------------------------------------- loads and files

def duplicate_audit_lines(audit: DataFrame) -> DataFrame:
    """File lines loaded more than once, with load count and first/last load.

    The texts of repeated lines are compared by their SHA-256, so no text is shuffled.
    """
    return (
        audit.select(*LINE_KEY, "load_ts", F.unhex(F.sha2("raw", 256)).alias("digest"))
        .groupBy(*LINE_KEY)
        .agg(F.count(F.lit(1)).cast("bigint").alias("loads"),
             F.size(F.collect_set("digest")).cast("bigint").alias("distinct_raw"),
             F.min("load_ts").alias("first_load_ts"),
             F.max("load_ts").alias("last_load_ts"))
        .where(F.col("loads") > 1)
        .select(*LINE_KEY, "loads", "distinct_raw", "first_load_ts", "last_load_ts")
    )


def _distinct_lines(canonical: DataFrame, *cols: str) -> DataFrame:
    """One row per file line (reloads are identical copies), clustered by file.

    Hash-partitioning by ``filename`` once lets every later aggregate keyed by
    the file (and anything finer) run without another exchange; a file is one
    snapshot, so no partition key grows without bound.
    """
    return (
        canonical.select(*LINE_KEY, *cols).repartition("filename")
        .groupBy(*LINE_KEY).agg(*[F.any_value(c).alias(c) for c in cols])
    )


def entities_per_fetch(canonical: DataFrame) -> DataFrame:
    """Per landed file: entities, distinct ids, repeated rows and rows with a header."""
    lines = _distinct_lines(canonical, "feed_type", "fetch_ts_utc", "entity_id", "source_header_ts_utc")
    per_id = lines.groupBy("filename", "entity_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count("source_header_ts_utc").alias("_hdr"),
        F.any_value("feed_type").alias("feed_type"),
        F.any_value("fetch_ts_utc").alias("fetch_ts_utc"),
    )
    per_file = per_id.groupBy("filename").agg(
        F.any_value("feed_type").alias("feed_type"),
        F.any_value("fetch_ts_utc").alias("fetch_ts_utc"),
        F.sum("_n").alias("entities"),
        F.count("entity_id").alias("distinct_ids"),
        F.sum(F.when(F.col("entity_id").isNull(), F.col("_n")).otherwise(0)).alias("_null_rows"),
        F.sum("_hdr").alias("with_header"),
    )
    return per_file.select(
        "filename", "feed_type", "fetch_ts_utc",
        F.col("entities").cast("bigint"), F.col("distinct_ids").cast("bigint"),
        (F.col("entities") - F.col("distinct_ids") - F.col("_null_rows")).cast("bigint").alias("repeated_rows"),
        F.col("with_header").cast("bigint"),
    )


def duplicate_entity_ids(canonical: DataFrame) -> DataFrame:
    """Entity ids repeated inside single snapshots, per feed and id.

    A hot placeholder id only ever appears as per-file counts, which the final
    aggregate combines map-side.
    """
    lines = _distinct_lines(canonical, "feed_type", "entity_id").where(F.col("entity_id").isNotNull())
    per_file = (
        lines.groupBy("filename", "feed_type", "entity_id").agg(F.count(F.lit(1)).alias("_occ"))
        .where(F.col("_occ") > 1)
    )
    return per_file.groupBy("feed_type", "entity_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("snapshots"),
        F.sum(F.col("_occ") - 1).cast("bigint").alias("extra_rows"),
        F.max("_occ").cast("bigint").alias("max_in_snapshot"),
    )


def vehicle_position_lag(canonical: DataFrame, stale_s: int = 300) -> DataFrame:
    """Per feed and fetch hour: how far vehicles' own timestamps trail the snapshot header.

    A fresh header over vehicles whose own reports trail far behind means stale
    vehicles, not a stale feed.  Lag is the header time minus the payload's
    vehicle timestamp in whole seconds (negative when a vehicle reports ahead
    of the header; a zero timestamp counts as unset).  Reloaded lines count
    once; only lines with both times are kept, before the dedup shuffle.
    """
    vts = F.expr("try_cast(get_json_object(raw, '$.payload.vehicle.timestamp') AS BIGINT)")
    header_s = F.unix_seconds(F.col("source_header_ts_utc").cast("timestamp"))
    rows = canonical.where(F.col("source_header_ts_utc").isNotNull()).select(
        *LINE_KEY, "feed_type", "fetch_ts_utc",
        (header_s - F.nullif(vts, F.lit(0))).alias("lag_s"),
        F.get_json_object("raw", "$.payload.vehicle.vehicle.id").alias("vehicle_id"),
    ).where(F.col("lag_s").isNotNull())
    lines = _distinct_lines(rows, "feed_type", "fetch_ts_utc", "lag_s", "vehicle_id")
    return lines.groupBy("feed_type", trunc_ntz("hour", "fetch_ts_utc").alias("hour_utc")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct("vehicle_id").cast("bigint").alias("vehicles"),
        F.percentile("lag_s", F.lit(0.5)).alias("p50_lag_s"),
        F.percentile("lag_s", F.lit(0.95)).alias("p95_lag_s"),
        F.max("lag_s").alias("max_lag_s"),
        F.count_if(F.col("lag_s") > stale_s).cast("bigint").alias("stale_rows"),
        F.count_if(F.col("lag_s") < 0).cast("bigint").alias("ahead_rows"),
    )


def load_latency_hourly(canonical: DataFrame) -> DataFrame:
    """Per feed and fetch hour: delay from fetch to load over file loads."""
    loads = canonical.groupBy("filename", "load_ts").agg(
        F.any_value("feed_type").alias("feed_type"),
        F.max("fetch_ts_tz").alias("fetch_ts_tz"),
        F.max("fetch_ts_utc").alias("fetch_ts_utc"),
    )
    delay = (F.unix_micros("load_ts") - F.unix_micros("fetch_ts_tz")) / F.lit(1_000_000.0)
    loads = loads.select("feed_type", trunc_ntz("hour", "fetch_ts_utc").alias("hour_utc"),
                         delay.alias("delay_s"))
    return loads.groupBy("feed_type", "hour_utc").agg(
        F.count(F.lit(1)).cast("bigint").alias("loads"),
        F.percentile("delay_s", F.lit(0.5)).cast("double").alias("p50_delay_s"),
        F.percentile("delay_s", F.lit(0.95)).cast("double").alias("p95_delay_s"),
        F.max("delay_s").cast("double").alias("max_delay_s"),
    )


def ingest_volume_hourly(canonical: DataFrame) -> DataFrame:
    """Hourly files, lines, rows, reload rows, distinct entities and lines without a header."""
    per_line = (
        canonical.select("feed_type", trunc_ntz("hour", "fetch_ts_utc").alias("hour_utc"),
                         *LINE_KEY, "source_header_ts_utc")
        .groupBy("feed_type", "hour_utc", *LINE_KEY)
        .agg(F.count(F.lit(1)).alias("_rows"),
             F.count_if(F.col("source_header_ts_utc").isNull()).alias("_nohdr"))
    )
    per_file = per_line.groupBy("feed_type", "hour_utc", "filename").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("_rows").alias("rows"), F.count_if(F.col("_nohdr") > 0).alias("no_header_lines"))
    agg = per_file.groupBy("feed_type", "hour_utc").agg(
        F.count(F.lit(1)).alias("files"), F.sum("lines").alias("lines"), F.sum("rows").alias("rows"),
        F.sum("no_header_lines").alias("no_header_lines"))
    ids = (canonical.select("feed_type", trunc_ntz("hour", "fetch_ts_utc").alias("hour_utc"), "entity_id").distinct()
           .groupBy("feed_type", "hour_utc").agg(F.count("entity_id").alias("distinct_entities")))
    same_hour = F.col("a.feed_type").eqNullSafe(F.col("b.feed_type")) & (F.col("a.hour_utc") == F.col("b.hour_utc"))
    agg = agg.alias("a").join(ids.alias("b"), same_hour).select("a.*", "b.distinct_entities")
    return agg.select(
        "feed_type", "hour_utc", F.col("files").cast("bigint"), F.col("lines").cast("bigint"),
        F.col("rows").cast("bigint"), (F.col("rows") - F.col("lines")).cast("bigint").alias("reload_rows"),
        F.col("distinct_entities").cast("bigint"), F.col("no_header_lines").cast("bigint"),
    )


def approx_distinct_entities_hourly(canonical: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Rows (exact) and approximate distinct entity ids per feed and fetch hour.

    Ids are hashed to 64 bits before the HLL sketch, so the empty id counts as
    a value; small groups stay in the sketch's exact list mode.
    """
    h = F.when(F.col("entity_id").isNotNull(), F.xxhash64("entity_id"))
    return (
        canonical.groupBy("feed_type", trunc_ntz("hour", "fetch_ts_utc").alias("hour_utc"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
             F.hll_sketch_estimate(F.hll_sketch_agg(h, lg_config_k)).cast("bigint").alias("distinct_entities"))
    )


def approx_lag_quantiles_hourly(canonical: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p95/p99 of per-line lag per feed and fetch hour."""
    rows = canonical.where(F.col("source_header_ts_utc").isNotNull()).select(
        "feed_type", trunc_ntz("hour", "fetch_ts_utc").alias("hour_utc"),
        seconds_between("source_header_ts_utc", "fetch_ts_utc").alias("lag_s"))
    q = F.percentile_approx("lag_s", [0.5, 0.95, 0.99], accuracy)
    agg = rows.groupBy("feed_type", "hour_utc").agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("_q"))
    return agg.select("feed_type", "hour_utc", "n",
                      F.col("_q")[0].cast("bigint").alias("p50_lag_s"),
                      F.col("_q")[1].cast("bigint").alias("p95_lag_s"),
                      F.col("_q")[2].cast("bigint").alias("p99_lag_s"))


def schema_drift_report(canonical: DataFrame) -> DataFrame:
    """Record keys and payload keys carried per feed name and fetch day."""
    v = F.parse_json("raw")
    keys = F.map_keys(F.try_variant_get(v, "$", "map<string,variant>"))
    pkeys = F.map_keys(F.try_variant_get(v, "$.payload", "map<string,variant>"))
    rows = canonical.select(
        "feed_type", F.to_date("fetch_ts_utc").alias("fetch_date"),
        F.array_sort(F.array_distinct(keys)).alias("record_keys"),
        F.coalesce(F.array_sort(F.array_distinct(pkeys)), F.array().cast("array<string>")).alias("payload_keys"),
    )
    return rows.groupBy("feed_type", "fetch_date", "record_keys", "payload_keys").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"))


# ---------------------------------------------------------------- sequences

def _micros_between(earlier: str, later: str) -> Column:
    micros = lambda c: F.unix_micros(F.col(c).cast("timestamp"))
    return micros(later) - micros(earlier)


def _whole_seconds(earlier: str, later: str) -> Column:
    return F.floor(_micros_between(earlier, later) / 1_000_000).cast("bigint")



def fetch_gaps(canonical: DataFrame, gap_s: int = 120) -> DataFrame:
    """Gaps longer than ``gap_s`` between consecutive distinct fetch times of a feed."""
    fetches = canonical.select("feed_type", "fetch_ts_utc").distinct()
    prev = with_previous(fetches, ["feed_type"], "fetch_ts_utc", ["fetch_ts_utc"])
    # the limit holds for the exact difference; the column has its whole seconds
    gaps = prev.where(_micros_between("prev_fetch_ts_utc", "fetch_ts_utc") > gap_s * 1_000_000)
    return gaps.select("feed_type", F.col("prev_fetch_ts_utc").alias("gap_start_utc"), F.col("fetch_ts_utc").alias("gap_end_utc"),
                       _whole_seconds("prev_fetch_ts_utc", "fetch_ts_utc").alias("gap_s"))


def frozen_producer_periods(canonical: DataFrame, min_s: int = 300) -> DataFrame:
    """Runs of consecutive fetches whose header time stayed the same for ``min_s``+ seconds."""
    fetches = (
        canonical.where(F.col("source_header_ts_utc").isNotNull())
        .groupBy("feed_type", "fetch_ts_utc").agg(F.max("source_header_ts_utc").alias("h"))
    )
    prev = with_previous(fetches, ["feed_type"], "fetch_ts_utc", ["h"])
    flagged = prev.withColumn("_new", F.col("prev_h").isNull() | (F.col("prev_h") != F.col("h")))
    runs = with_running_count(flagged, ["feed_type"], "fetch_ts_utc", "_new", out="_run")
    periods = runs.groupBy("feed_type", "_run").agg(
        F.any_value("h").alias("header_ts_utc"),
        F.min("fetch_ts_utc").alias("first_fetch_utc"),
        F.max("fetch_ts_utc").alias("last_fetch_utc"),
        F.count(F.lit(1)).cast("bigint").alias("fetches"),
    ).withColumn("frozen_s", _whole_seconds("first_fetch_utc", "last_fetch_utc"))
    return periods.where(F.col("frozen_s") >= min_s).select(
        "feed_type", "header_ts_utc", "first_fetch_utc", "last_fetch_utc", "fetches", "frozen_s")


# ---------------------------------------------------------------- over health rows

def feed_uptime_daily(health: DataFrame, buckets_per_day: int = 288) -> DataFrame:
    """Share of a full day's buckets rated OK, per feed and UTC day."""
    agg = health.groupBy("feed_type", F.to_date("bucket_start_utc").alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("buckets"),
        F.count_if(F.col("health_status") == "OK").cast("bigint").alias("ok_buckets"),
        F.count_if(F.col("health_status") == "WARN").cast("bigint").alias("warn_buckets"),
        F.count_if(F.col("health_status") == "FAIL").cast("bigint").alias("fail_buckets"),
    )
    return agg.withColumn("ok_share", (F.col("ok_buckets") / F.lit(float(buckets_per_day))).cast("double"))


ISSUE_RANK = {"pipeline_stale": 0, "source_stale": 1, "ingestion_lag_high": 2}


def outage_episodes(health: DataFrame) -> DataFrame:
    """Merge consecutive non-OK buckets of a feed into episodes.

    Health rows come from a fixed-length spine (at most ``hours * 12`` rows per
    feed), so the ordered window per feed is bounded by the spine, not the data.
    """
    w = Window.partitionBy("feed_type").orderBy("bucket_start_utc")
    rows = health.select("feed_type", "bucket_start_utc", "bucket_end_utc", "health_status", "primary_issue")
    rows = rows.withColumns({
        "_prev_end": F.lag("bucket_end_utc").over(w),
        "_prev_bad": F.lag(F.col("health_status") != "OK").over(w),
    })
    bad = F.col("health_status") != "OK"
    starts = bad & ~(F.coalesce(F.col("_prev_bad"), F.lit(False))
                     & (F.col("_prev_end") == F.col("bucket_start_utc")))
    rows = rows.withColumn("_start", starts.cast("int"))
    rows = rows.withColumn("_episode", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    bad_rows = rows.where(bad)
    episodes = bad_rows.groupBy("feed_type", "_episode").agg(
        F.min("bucket_start_utc").alias("start_utc"),
        F.max("bucket_end_utc").alias("end_utc"),
        F.count(F.lit(1)).cast("bigint").alias("buckets"),
        F.count_if(F.col("health_status") == "FAIL").cast("bigint").alias("fail_buckets"),
    )
    rank = F.coalesce(*[F.when(F.col("primary_issue") == k, F.lit(v)) for k, v in ISSUE_RANK.items()],
                      F.lit(len(ISSUE_RANK)))
    issues = (
        bad_rows.where(F.col("primary_issue").isNotNull())
        .groupBy("feed_type", "_episode", "primary_issue").agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_rank", rank)
    )
    best = issues.groupBy("feed_type", "_episode").agg(
        F.max_by("primary_issue", F.struct(F.col("_n"), -F.col("_rank"))).alias("main_issue"))
    return episodes.join(best, on=["feed_type", "_episode"], how="left").select(
        "feed_type", "start_utc", "end_utc", "buckets", "fail_buckets", "main_issue")


def health_variant_comparison(observed: DataFrame, asof: DataFrame, now: _dt.datetime,
                              hours: int = REBUILD_HOURS) -> DataFrame:
    """Observed and as-of ratings side by side per bucket and feed, inside the as-of window."""
    lo, hi = ntz_lit(now - _dt.timedelta(hours=hours)), ntz_lit(now)
    inside = (F.col("bucket_start_utc") >= lo) & (F.col("bucket_start_utc") < hi)
    o = observed.where(inside).select("bucket_start_utc", "feed_type",
                                      F.col("health_status").alias("observed_status"),
                                      F.col("primary_issue").alias("observed_issue"))
    a = asof.where(inside).select("bucket_start_utc", "feed_type",
                                  F.col("health_status").alias("asof_status"),
                                  F.col("primary_issue").alias("asof_issue"))
    both = o.join(a, on=["bucket_start_utc", "feed_type"], how="full_outer")
    agree = F.coalesce(F.col("observed_status") == F.col("asof_status"), F.lit(False))
    return both.select("bucket_start_utc", "feed_type", "observed_status", "observed_issue",
                       "asof_status", "asof_issue", agree.alias("agree"))


def feed_status_transitions(live_at_builds: DataFrame) -> DataFrame:
    """Per feed, the scheduled builds at which the live status changed.

    The first evaluation of a feed opens its first state (no ``from_status``);
    each state lasts until the build of the next change, or is still current.
    A feed has one row per build, so the ordered window per feed is bounded by
    the schedule, not the data.
    """
    order = ["evaluated_ts_utc", "build_id"]
    w = Window.partitionBy("feed_type").orderBy(*order)
    rows = live_at_builds.select("feed_type", "build_id", "evaluated_ts_utc", "health_status", "primary_issue")
    rows = rows.withColumn("from_status", F.lag("health_status").over(w))
    changes = rows.where(F.col("from_status").isNull() | (F.col("from_status") != F.col("health_status")))
    changes = changes.withColumn("held_until_utc", F.lead("evaluated_ts_utc").over(w))
    return changes.select(
        "feed_type", "build_id", F.col("evaluated_ts_utc").alias("changed_at_utc"), "from_status",
        F.col("health_status").alias("to_status"), "primary_issue", "held_until_utc",
        seconds_between("evaluated_ts_utc", "held_until_utc").alias("held_s"))


LAG_CANDIDATES = (15, 30, 60, 120, 300, 600)


def threshold_sweep(health: DataFrame, thresholds: DataFrame,
                    lag_limits: Sequence[int] = LAG_CANDIDATES) -> DataFrame:
    """OK/WARN/FAIL counts per feed under each candidate lag limit."""
    rated = join_thresholds_exact(
        health.select("feed_type", *[c for c in ("seconds_since_last_fetch", "seconds_source_stale",
                                                 "seconds_ingestion_lag")]),
        thresholds)
    swept = rated.withColumn("lag_limit_s", F.explode(F.array(*[F.lit(int(x)).cast("bigint") for x in lag_limits])))
    swept = swept.withColumn(rating.MAX_LAG, F.col("lag_limit_s"))
    swept = swept.withColumn("_status", rating.health_status("asof"))
    return swept.groupBy("feed_type", "lag_limit_s").agg(
        F.count_if(F.col("_status") == "OK").cast("bigint").alias("ok_buckets"),
        F.count_if(F.col("_status") == "WARN").cast("bigint").alias("warn_buckets"),
        F.count_if(F.col("_status") == "FAIL").cast("bigint").alias("fail_buckets"),
    )


def suggest_thresholds(health: DataFrame, quantile: float = 0.99, step_s: int = 30) -> DataFrame:
    """Per feed: the 99th percentile of each health metric, rounded up to 30 s."""
    def suggest(c: str):
        p = F.percentile(F.col(c), F.lit(quantile))
        return F.greatest(F.ceil(p / step_s) * step_s, F.lit(0)).cast("bigint")
    return health.groupBy("feed_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        suggest("seconds_since_last_fetch").alias("max_ingestion_staleness_s"),
        suggest("seconds_source_stale").alias("max_source_staleness_s"),
        suggest("seconds_ingestion_lag").alias("max_ingestion_lag_s"),
    )


def lag_anomaly_scores(facts: DataFrame, z_limit: float = 3.0, min_samples: int = 10) -> DataFrame:
    """Score minute facts against a per-feed, hour-of-day lag profile.

    The profile is the median and median absolute deviation of the lag over
    all minute facts of that feed and UTC hour of day (robust to the outliers
    it is meant to find).  ``robust_z`` = 0.6745 * (lag - median) / MAD; a fact is
    flagged when ``|robust_z| > z_limit`` and the profile has enough samples.
    """
    hod = F.hour("minute_utc")
    rows = facts.select("minute_utc", "feed_type", "seconds_ingestion_lag", hod.alias("hour_of_day"))
    med = rows.groupBy("feed_type", "hour_of_day").agg(
        F.percentile("seconds_ingestion_lag", F.lit(0.5)).alias("profile_median_s"),
        F.count(F.lit(1)).cast("bigint").alias("profile_samples"))
    dev = rows.join(med, on=["feed_type", "hour_of_day"]).withColumn(
        "_absdev", F.abs(F.col("seconds_ingestion_lag") - F.col("profile_median_s")))
    mad = dev.groupBy("feed_type", "hour_of_day").agg(
        F.percentile("_absdev", F.lit(0.5)).alias("profile_mad_s"))
    scored = dev.join(mad, on=["feed_type", "hour_of_day"])
    z = F.when(F.col("profile_mad_s") > 0,
               F.lit(0.6745) * (F.col("seconds_ingestion_lag") - F.col("profile_median_s")) / F.col("profile_mad_s")
               ).otherwise(F.lit(0.0))
    scored = scored.withColumn("robust_z", z.cast("double"))
    flag = (F.abs(F.col("robust_z")) > z_limit) & (F.col("profile_samples") >= min_samples)
    return scored.select("minute_utc", "feed_type", "seconds_ingestion_lag", "hour_of_day",
                         F.col("profile_median_s").cast("double"), F.col("profile_mad_s").cast("double"),
                         "profile_samples", "robust_z", flag.alias("is_anomaly"))


# ---------------------------------------------------------------- the same results in DuckDB SQL

def _canonical_base() -> str:
    from feedpulse.operators.canonical import AUDIT_PARSED_SQL
    return "WITH " + AUDIT_PARSED_SQL


def _asof_base() -> str:
    from feedpulse.operators.health import ASOF_SQL_BASE
    return ASOF_SQL_BASE


_SECS = "date_diff('second', date_trunc('second', {a}), date_trunc('second', {b}))"

DUPLICATE_AUDIT_LINES_SQL = """
SELECT filename, file_row_number, count(*) AS loads, count(DISTINCT raw) AS distinct_raw,
  min(load_ts) AS first_load_ts, max(load_ts) AS last_load_ts
FROM audit_lines GROUP BY filename, file_row_number HAVING count(*) > 1"""

ENTITIES_PER_FETCH_SQL = _canonical_base() + """,
lines AS (SELECT DISTINCT ON (filename, file_row_number) * FROM canonical)
SELECT filename, any_value(feed_type) AS feed_type, any_value(fetch_ts_utc) AS fetch_ts_utc,
  count(*) AS entities, count(DISTINCT entity_id) AS distinct_ids,
  count(*) - count(DISTINCT entity_id) - count(*) FILTER (WHERE entity_id IS NULL) AS repeated_rows,
  count(source_header_ts_utc) AS with_header
FROM lines GROUP BY filename"""

DUPLICATE_ENTITY_IDS_SQL = _canonical_base() + """,
lines AS (SELECT DISTINCT ON (filename, file_row_number) * FROM canonical),
per_file AS (SELECT filename, feed_type, entity_id, count(*) AS occ FROM lines
             WHERE entity_id IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) > 1)
SELECT feed_type, entity_id, count(*) AS snapshots, sum(occ - 1) AS extra_rows, max(occ) AS max_in_snapshot
FROM per_file GROUP BY feed_type, entity_id"""

LOAD_LATENCY_HOURLY_SQL = _canonical_base() + """,
loads AS (SELECT filename, load_ts, any_value(feed_type) AS feed_type, max(fetch_ts_tz) AS fetch_ts_tz,
                 max(fetch_ts_utc) AS fetch_ts_utc FROM canonical GROUP BY filename, load_ts)
SELECT feed_type, date_trunc('hour', fetch_ts_utc) AS hour_utc, count(*) AS loads,
  quantile_cont(d, 0.5) AS p50_delay_s, quantile_cont(d, 0.95) AS p95_delay_s, max(d) AS max_delay_s
FROM (SELECT *, (epoch_us(load_ts) - epoch_us(fetch_ts_tz)) / 1000000.0 AS d FROM loads)
GROUP BY 1, 2"""

INGEST_VOLUME_HOURLY_SQL = _canonical_base() + """,
c AS (SELECT *, date_trunc('hour', fetch_ts_utc) AS hour_utc FROM canonical),
lines AS (SELECT feed_type, hour_utc, filename, file_row_number,
                 bool_or(source_header_ts_utc IS NULL) AS no_header FROM c GROUP BY 1, 2, 3, 4)
SELECT v.feed_type, v.hour_utc, l.files, l.lines, v.rows, v.rows - l.lines AS reload_rows,
  v.distinct_entities, l.no_header_lines
FROM (SELECT feed_type, hour_utc, count(*) AS rows, count(DISTINCT entity_id) AS distinct_entities
      FROM c GROUP BY 1, 2) v
JOIN (SELECT feed_type, hour_utc, count(DISTINCT filename) AS files, count(*) AS lines,
             count(*) FILTER (WHERE no_header) AS no_header_lines FROM lines GROUP BY 1, 2) l
USING (feed_type, hour_utc)"""

FETCH_GAPS_SQL = _canonical_base() + f""",
f AS (SELECT DISTINCT feed_type, fetch_ts_utc FROM canonical),
p AS (SELECT feed_type, lag(fetch_ts_utc) OVER (PARTITION BY feed_type ORDER BY fetch_ts_utc) AS prev,
             fetch_ts_utc FROM f)
SELECT feed_type, prev AS gap_start_utc, fetch_ts_utc AS gap_end_utc,
  {_SECS.format(a='prev', b='fetch_ts_utc')} AS gap_s
FROM p WHERE prev IS NOT NULL AND {_SECS.format(a='prev', b='fetch_ts_utc')} > 120"""

FROZEN_PRODUCER_PERIODS_SQL = _canonical_base() + f""",
f AS (SELECT feed_type, fetch_ts_utc, max(source_header_ts_utc) AS h FROM canonical
      WHERE source_header_ts_utc IS NOT NULL GROUP BY 1, 2),
p AS (SELECT *, lag(h) OVER (PARTITION BY feed_type ORDER BY fetch_ts_utc) AS prev_h FROM f),
r AS (SELECT *, sum(CASE WHEN prev_h IS NULL OR prev_h <> h THEN 1 ELSE 0 END)
                  OVER (PARTITION BY feed_type ORDER BY fetch_ts_utc ROWS UNBOUNDED PRECEDING) AS run FROM p),
g AS (SELECT feed_type, run, any_value(h) AS header_ts_utc, min(fetch_ts_utc) AS first_fetch_utc,
             max(fetch_ts_utc) AS last_fetch_utc, count(*) AS fetches FROM r GROUP BY 1, 2)
SELECT feed_type, header_ts_utc, first_fetch_utc, last_fetch_utc, fetches,
  {_SECS.format(a='first_fetch_utc', b='last_fetch_utc')} AS frozen_s
FROM g WHERE {_SECS.format(a='first_fetch_utc', b='last_fetch_utc')} >= 300"""

FEED_UPTIME_DAILY_SQL = _asof_base() + """
SELECT feed_type, CAST(bucket_start_utc AS DATE) AS day, count(*) AS buckets,
  count(*) FILTER (WHERE health_status = 'OK') AS ok_buckets,
  count(*) FILTER (WHERE health_status = 'WARN') AS warn_buckets,
  count(*) FILTER (WHERE health_status = 'FAIL') AS fail_buckets,
  count(*) FILTER (WHERE health_status = 'OK') / 288.0 AS ok_share
FROM health GROUP BY 1, 2"""

OUTAGE_EPISODES_SQL = _asof_base() + """,
o AS (SELECT *, lag(bucket_end_utc) OVER w AS prev_end, lag(health_status <> 'OK') OVER w AS prev_bad
      FROM health WINDOW w AS (PARTITION BY feed_type ORDER BY bucket_start_utc)),
s AS (SELECT *, sum(CASE WHEN health_status <> 'OK'
                          AND NOT (coalesce(prev_bad, false) AND prev_end = bucket_start_utc) THEN 1 ELSE 0 END)
                 OVER (PARTITION BY feed_type ORDER BY bucket_start_utc ROWS UNBOUNDED PRECEDING) AS ep
      FROM o),
bad AS (SELECT * FROM s WHERE health_status <> 'OK'),
issues AS (SELECT feed_type, ep, primary_issue, count(*) AS n,
                  CASE primary_issue WHEN 'pipeline_stale' THEN 0 WHEN 'source_stale' THEN 1
                                     WHEN 'ingestion_lag_high' THEN 2 ELSE 3 END AS rk
           FROM bad WHERE primary_issue IS NOT NULL GROUP BY 1, 2, 3),
best AS (SELECT feed_type, ep, arg_min(primary_issue, (-n, rk)) AS main_issue FROM issues GROUP BY 1, 2)
SELECT b.feed_type, min(bucket_start_utc) AS start_utc, max(bucket_end_utc) AS end_utc, count(*) AS buckets,
  count(*) FILTER (WHERE health_status = 'FAIL') AS fail_buckets, any_value(best.main_issue) AS main_issue
FROM bad b LEFT JOIN best USING (feed_type, ep) GROUP BY b.feed_type, b.ep"""

THRESHOLD_SWEEP_SQL = _asof_base() + """,
c AS (SELECT * FROM (VALUES (15), (30), (60), (120), (300), (600)) v(lag_limit_s)),
r AS (SELECT h.feed_type, c.lag_limit_s,
        CASE WHEN h.seconds_since_last_fetch > t.max_ingestion_staleness_s THEN 'FAIL'
             WHEN h.seconds_source_stale > t.max_source_staleness_s THEN 'FAIL'
             WHEN h.seconds_ingestion_lag > c.lag_limit_s THEN 'WARN' ELSE 'OK' END AS s
      FROM health h JOIN feed_thresholds t ON t.feed_type = h.feed_type CROSS JOIN c)
SELECT feed_type, CAST(lag_limit_s AS BIGINT) AS lag_limit_s,
  count(*) FILTER (WHERE s = 'OK') AS ok_buckets, count(*) FILTER (WHERE s = 'WARN') AS warn_buckets,
  count(*) FILTER (WHERE s = 'FAIL') AS fail_buckets
FROM r GROUP BY 1, 2"""

SUGGEST_THRESHOLDS_SQL = _asof_base() + """
SELECT feed_type, count(*) AS rows,
  CAST(greatest(ceil(quantile_cont(seconds_since_last_fetch, 0.99) / 30) * 30, 0) AS BIGINT) AS max_ingestion_staleness_s,
  CAST(greatest(ceil(quantile_cont(seconds_source_stale, 0.99) / 30) * 30, 0) AS BIGINT) AS max_source_staleness_s,
  CAST(greatest(ceil(quantile_cont(seconds_ingestion_lag, 0.99) / 30) * 30, 0) AS BIGINT) AS max_ingestion_lag_s
FROM health GROUP BY feed_type"""

SCHEMA_DRIFT_REPORT_SQL = _canonical_base() + """
SELECT feed_type, CAST(fetch_ts_utc AS DATE) AS fetch_date,
  list_sort(list_distinct(json_keys(raw))) AS record_keys,
  CASE WHEN json_type(raw, '$.payload') = 'OBJECT'
       THEN list_sort(list_distinct(json_keys(raw, '$.payload'))) ELSE [] END AS payload_keys,
  count(*) AS lines
FROM canonical GROUP BY 1, 2, 3, 4"""


def _facts_base() -> str:
    from feedpulse.operators.facts import MINUTE_FACTS_CTE
    return _canonical_base() + "," + MINUTE_FACTS_CTE


LAG_ANOMALY_SCORES_SQL = _facts_base() + """,
prof AS (SELECT feed_type, hour(minute_utc) AS hour_of_day, quantile_cont(seconds_ingestion_lag, 0.5) AS med,
                count(*) AS n FROM facts GROUP BY 1, 2),
dev AS (SELECT f.minute_utc, f.feed_type, f.seconds_ingestion_lag, p.hour_of_day, p.med, p.n,
               abs(f.seconds_ingestion_lag - p.med) AS d
        FROM facts f JOIN prof p ON p.feed_type = f.feed_type AND p.hour_of_day = hour(f.minute_utc)),
mad AS (SELECT feed_type, hour_of_day, quantile_cont(d, 0.5) AS mad FROM dev GROUP BY 1, 2),
z AS (SELECT dev.*, mad.mad,
             CASE WHEN mad.mad > 0 THEN 0.6745 * (seconds_ingestion_lag - med) / mad.mad ELSE 0.0 END AS z
      FROM dev JOIN mad USING (feed_type, hour_of_day))
SELECT minute_utc, feed_type, seconds_ingestion_lag, hour_of_day, CAST(med AS DOUBLE) AS profile_median_s,
  CAST(mad AS DOUBLE) AS profile_mad_s, n AS profile_samples, CAST(z AS DOUBLE) AS robust_z,
  abs(z) > 3 AND n >= 10 AS is_anomaly
FROM z"""


def _transitions_sql() -> str:
    from feedpulse.operators.health import LIVE_STATUS_AT_SCHEDULE_SQL
    return "WITH live AS (" + LIVE_STATUS_AT_SCHEDULE_SQL + f"""),
p AS (SELECT *, lag(health_status) OVER (PARTITION BY feed_type ORDER BY evaluated_ts_utc, build_id) AS from_status
      FROM live),
c AS (SELECT *, lead(evaluated_ts_utc) OVER (PARTITION BY feed_type ORDER BY evaluated_ts_utc, build_id)
                  AS held_until_utc
      FROM p WHERE from_status IS NULL OR from_status <> health_status)
SELECT feed_type, build_id, evaluated_ts_utc AS changed_at_utc, from_status, health_status AS to_status,
  primary_issue, held_until_utc, {_SECS.format(a='evaluated_ts_utc', b='held_until_utc')} AS held_s
FROM c"""


FEED_STATUS_TRANSITIONS_SQL = _transitions_sql()

VEHICLE_POSITION_LAG_SQL = _canonical_base() + """,
v AS (SELECT filename, file_row_number, any_value(feed_type) AS feed_type, any_value(fetch_ts_utc) AS fetch_ts_utc,
        any_value(CAST(epoch(source_header_ts_utc) AS BIGINT)
                  - nullif(TRY_CAST(json_extract_string(raw, '$.payload.vehicle.timestamp') AS BIGINT), 0)) AS lag_s,
        any_value(json_extract_string(raw, '$.payload.vehicle.vehicle.id')) AS vehicle_id
      FROM canonical WHERE source_header_ts_utc IS NOT NULL GROUP BY 1, 2)
SELECT feed_type, date_trunc('hour', fetch_ts_utc) AS hour_utc, count(*) AS rows,
  count(DISTINCT vehicle_id) AS vehicles, quantile_cont(lag_s, 0.5) AS p50_lag_s,
  quantile_cont(lag_s, 0.95) AS p95_lag_s, max(lag_s) AS max_lag_s,
  count(*) FILTER (WHERE lag_s > 300) AS stale_rows, count(*) FILTER (WHERE lag_s < 0) AS ahead_rows
FROM v WHERE lag_s IS NOT NULL GROUP BY 1, 2"""
