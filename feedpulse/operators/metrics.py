"""Named health metrics and the filters that scope them.

Six metrics over five-minute health rows, each a plain aggregate ``Column``:

=====================  ===============================================
bucket_count           number of rows
avg_fetch_freshness_s  mean of ``seconds_since_last_fetch``
avg_ingestion_lag_s    mean of ``seconds_ingestion_lag``
p95_ingestion_lag_s    exact 95th percentile of the lag, interpolated
fail_buckets           rows rated FAIL
warn_buckets           rows rated WARN
=====================  ===============================================

All are mergeable partial aggregates, so a metric query is one grouped
aggregate with map-side combine; the percentile keeps a value histogram per
group rather than the rows.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.timeutil import minute_of_day, ntz_lit, parse_hhmm

METRICS: dict[str, Callable[[], Column]] = {
    "bucket_count": lambda: F.count(F.lit(1)).cast("bigint"),
    "avg_fetch_freshness_s": lambda: F.avg("seconds_since_last_fetch").cast("double"),
    "avg_ingestion_lag_s": lambda: F.avg("seconds_ingestion_lag").cast("double"),
    "p95_ingestion_lag_s": lambda: F.percentile(F.col("seconds_ingestion_lag"), F.lit(0.95)).cast("double"),
    "fail_buckets": lambda: F.count_if(F.col("health_status") == "FAIL").cast("bigint"),
    "warn_buckets": lambda: F.count_if(F.col("health_status") == "WARN").cast("bigint"),
}
METRIC_ORDER = list(METRICS)

# Other names that a question may use for a metric.
SYNONYMS: dict[str, str] = {
    "buckets": "bucket_count", "bucket count": "bucket_count", "count": "bucket_count",
    "rows": "bucket_count", "number of buckets": "bucket_count", "intervals": "bucket_count",
    "count of buckets": "bucket_count",
    "avg freshness": "avg_fetch_freshness_s", "average freshness": "avg_fetch_freshness_s",
    "avg pipeline freshness": "avg_fetch_freshness_s", "avg_pipeline_freshness_s": "avg_fetch_freshness_s",
    "pipeline freshness": "avg_fetch_freshness_s", "freshness": "avg_fetch_freshness_s",
    "average pipeline freshness": "avg_fetch_freshness_s", "mean freshness": "avg_fetch_freshness_s",
    "avg lag": "avg_ingestion_lag_s", "average lag": "avg_ingestion_lag_s",
    "mean lag": "avg_ingestion_lag_s", "avg ingestion lag": "avg_ingestion_lag_s", "ingestion lag": "avg_ingestion_lag_s",
    "p95 lag": "p95_ingestion_lag_s", "p95 ingestion lag": "p95_ingestion_lag_s",
    "95th percentile lag": "p95_ingestion_lag_s", "lag p95": "p95_ingestion_lag_s",
    "fails": "fail_buckets", "fail count": "fail_buckets", "failed buckets": "fail_buckets",
    "failures": "fail_buckets",
    "warns": "warn_buckets", "warn count": "warn_buckets", "warnings": "warn_buckets",
    "warning buckets": "warn_buckets",
}

DIMENSIONS = ("feed_type", "health_status", "primary_issue", "bucket_start_utc", "bucket_end_utc")
DIMENSION_SYNONYMS: dict[str, str] = {
    "feed": "feed_type", "feed type": "feed_type",
    "status": "health_status", "health": "health_status",
    "issue": "primary_issue", "problem": "primary_issue", "failure mode": "primary_issue", "root cause": "primary_issue",
    "time": "bucket_start_utc", "timestamp": "bucket_start_utc", "start time": "bucket_start_utc",
    "bucket start": "bucket_start_utc", "bucket_start": "bucket_start_utc",
    "end time": "bucket_end_utc", "bucket end": "bucket_end_utc", "bucket_end": "bucket_end_utc",
}
ROW_FACTS = ("seconds_since_last_fetch", "seconds_source_stale", "seconds_ingestion_lag")


def resolve_metric(name: str) -> str:
    key = name.strip()
    if key in METRICS:
        return key
    low = key.lower().replace("-", " ").replace("_", " ")
    for cand in (key.lower(), low):
        if cand in SYNONYMS:
            return SYNONYMS[cand]
        if cand.replace(" ", "_") in METRICS:
            return cand.replace(" ", "_")
    raise ValueError(f"unknown metric {name!r}; known: {', '.join(METRICS)}")


def resolve_dimension(name: str) -> str:
    key = name.strip()
    if key in DIMENSIONS:
        return key
    low = key.lower()
    if low in DIMENSION_SYNONYMS:
        return DIMENSION_SYNONYMS[low]
    raise ValueError(f"unknown dimension {name!r}; known: {', '.join(DIMENSIONS)}")


def metric_columns(names: Sequence[str] = METRIC_ORDER) -> list[Column]:
    return [METRICS[resolve_metric(n)]().alias(resolve_metric(n)) for n in names]


def metrics_by(health: DataFrame, by: Sequence[str] = ("feed_type",),
               metrics: Sequence[str] = METRIC_ORDER) -> DataFrame:
    """The named metrics per group of ``by``."""
    dims = [resolve_dimension(d) for d in by]
    return health.groupBy(*dims).agg(*metric_columns(metrics))


def metric_query(health: DataFrame, metrics: Sequence[str] | None = None,
                 by: Sequence[str] = (), where: Column | str | None = None) -> DataFrame:
    """Answer a metric question: metrics by dimensions, with an optional filter.

    Without metrics, returns the row-level facts with the requested dimensions.
    Null dimension values form their own group.
    """
    rows = health
    if where is not None:
        rows = rows.where(where)
    dims = [resolve_dimension(d) for d in by]
    if not metrics:
        return rows.select(*dims, *[c for c in ROW_FACTS if c not in dims])
    if dims:
        return rows.groupBy(*dims).agg(*metric_columns(metrics))
    return rows.agg(*metric_columns(metrics))


# ---------------------------------------------------------------- scopes

def filter_rolling(health: DataFrame, now: _dt.datetime, hours: int,
                   column: str = "bucket_start_utc") -> DataFrame:
    """Rows with ``now - hours <= column < now``."""
    lo = now - _dt.timedelta(hours=hours)
    return health.where((F.col(column) >= ntz_lit(lo)) & (F.col(column) < ntz_lit(now)))


def filter_calendar_day(health: DataFrame, day: _dt.date, column: str = "bucket_start_utc") -> DataFrame:
    """Rows whose ``column`` falls on one UTC calendar day."""
    lo = _dt.datetime(day.year, day.month, day.day)
    hi = lo + _dt.timedelta(days=1)
    return health.where((F.col(column) >= ntz_lit(lo)) & (F.col(column) < ntz_lit(hi)))


def exclude_time_of_day(health: DataFrame, start: str, end: str,
                        column: str = "bucket_start_utc") -> DataFrame:
    """Drop rows whose time of day lies in ``[start, end)``; crosses midnight
    when ``start > end``.  Times are ``HH:MM``, UTC."""
    s, e = parse_hhmm(start), parse_hhmm(end)
    t = minute_of_day(column)
    if s <= e:
        inside = (t >= s) & (t < e)
    else:
        inside = (t >= s) | (t < e)
    return health.where(~inside)


# ---------------------------------------------------------------- the same results in DuckDB SQL

def _metrics_select(by: str) -> str:
    return f"""
SELECT {by},
  count(*) AS bucket_count,
  avg(seconds_since_last_fetch) AS avg_fetch_freshness_s,
  avg(seconds_ingestion_lag) AS avg_ingestion_lag_s,
  quantile_cont(seconds_ingestion_lag, 0.95) AS p95_ingestion_lag_s,
  count(*) FILTER (WHERE health_status = 'FAIL') AS fail_buckets,
  count(*) FILTER (WHERE health_status = 'WARN') AS warn_buckets
FROM health"""


def _asof_base() -> str:
    from feedpulse.operators.health import ASOF_SQL_BASE
    return ASOF_SQL_BASE


BUCKET_COUNT_SQL = _asof_base() + "\nSELECT feed_type, count(*) AS bucket_count FROM health GROUP BY feed_type"
AVG_FETCH_FRESHNESS_S_SQL = _asof_base() + """
SELECT feed_type, avg(seconds_since_last_fetch) AS avg_fetch_freshness_s FROM health GROUP BY feed_type"""
AVG_INGESTION_LAG_S_SQL = _asof_base() + """
SELECT feed_type, avg(seconds_ingestion_lag) AS avg_ingestion_lag_s FROM health GROUP BY feed_type"""
FAIL_BUCKETS_SQL = _asof_base() + """
SELECT feed_type, count(*) FILTER (WHERE health_status = 'FAIL') AS fail_buckets FROM health GROUP BY feed_type"""
WARN_BUCKETS_SQL = _asof_base() + """
SELECT feed_type, count(*) FILTER (WHERE health_status = 'WARN') AS warn_buckets FROM health GROUP BY feed_type"""
SEMANTIC_METRIC_QUERY_SQL = _asof_base() + _metrics_select("feed_type, health_status") + \
    "\nGROUP BY feed_type, health_status"
METRICS_LAST_N_HOURS_SQL = _asof_base() + _metrics_select("feed_type") + """
WHERE bucket_start_utc >= TIMESTAMP '2025-03-05 00:00:00' AND bucket_start_utc < TIMESTAMP '2025-03-06 00:00:00'
GROUP BY feed_type"""
METRICS_CALENDAR_DAY_SQL = _asof_base() + _metrics_select("feed_type") + """
WHERE bucket_start_utc >= TIMESTAMP '2025-03-05 00:00:00' AND bucket_start_utc < TIMESTAMP '2025-03-06 00:00:00'
GROUP BY feed_type"""
METRICS_EXCLUDING_TIME_OF_DAY_SQL = _asof_base() + _metrics_select("feed_type") + """
WHERE bucket_start_utc >= TIMESTAMP '2025-03-05 00:00:00' AND bucket_start_utc < TIMESTAMP '2025-03-06 00:00:00'
  AND NOT (CAST(bucket_start_utc AS TIME) >= TIME '07:00:00' AND CAST(bucket_start_utc AS TIME) < TIME '10:00:00')
GROUP BY feed_type"""
