"""Minute facts and clock-aligned bucket rollups.

A minute fact is one row per ``(minute_utc, feed_type)`` with the latest fetch
time and the latest producer header time seen in that fetch minute, and the
lag between the two maxima.  Only rows with a header time count.  Both steps
are plain grouped ``max`` aggregates, so Spark combines them map-side before the
shuffle and a hot feed costs one partial row per task.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.timeutil import (
    add_minutes, clock_bucket_start, ntz_lit, seconds_between, trunc_ntz,
)
from feedpulse.operators.canonical import AUDIT_PARSED_SQL, with_source_ts

FACT_COLUMNS = ["minute_utc", "feed_type", "latest_fetch_ts_utc", "latest_source_ts_utc",
                "seconds_ingestion_lag"]
ROLLUP_COLUMNS = ["bucket_start_utc", "bucket_end_utc", "feed_type", "latest_fetch_ts_utc",
                  "latest_source_ts_utc"]


def minute_facts(canonical: DataFrame) -> DataFrame:
    """Roll rows with a header time up to one fact per fetch minute and feed."""
    rows = with_source_ts(canonical)
    return (
        rows.groupBy(trunc_ntz("minute", "fetch_ts_utc").alias("minute_utc"), "feed_type")
        .agg(F.max("fetch_ts_utc").alias("latest_fetch_ts_utc"),
             F.max("source_header_ts_utc").alias("latest_source_ts_utc"))
        .withColumn("seconds_ingestion_lag",
                    seconds_between("latest_source_ts_utc", "latest_fetch_ts_utc"))
        .select(*FACT_COLUMNS)
    )


def stamp_build(df: DataFrame, built_ts: _dt.datetime | None = None, run_id: str | None = None,
                ts_column: str = "model_built_ts_utc", run_column: str | None = "run_id") -> DataFrame:
    """Add the build time and, when ``run_column`` is set, the build's id."""
    ts = ntz_lit(built_ts) if built_ts is not None else F.current_timestamp().cast("timestamp_ntz")
    out = df.withColumn(ts_column, ts)
    if run_column:
        out = out.withColumn(run_column, F.lit(run_id).cast("string"))
    return out


def bucket_rollup(facts: DataFrame, minutes: int = 5, by: Sequence[str] = ()) -> DataFrame:
    """Latest fetch and header time per clock-aligned bucket and feed.

    Buckets start at multiples of ``minutes`` within the hour; only buckets
    with at least one fact get a row and nothing is carried forward.  Facts that
    differ in the columns ``by`` are kept apart.
    """
    start = clock_bucket_start("minute_utc", minutes)
    return (
        facts.groupBy(start.alias("bucket_start_utc"), "feed_type", *by)
        .agg(F.max("latest_fetch_ts_utc").alias("latest_fetch_ts_utc"),
             F.max("latest_source_ts_utc").alias("latest_source_ts_utc"))
        .withColumn("bucket_end_utc", add_minutes("bucket_start_utc", minutes))
        .select(*ROLLUP_COLUMNS, *by)
    )


# DuckDB SQL of the same result: minute facts and clock-aligned buckets over ``canonical``.
MINUTE_FACTS_CTE = """
facts AS (
  SELECT date_trunc('minute', fetch_ts_utc) AS minute_utc, feed_type,
    max(fetch_ts_utc) AS latest_fetch_ts_utc,
    max(source_header_ts_utc) AS latest_source_ts_utc,
    date_diff('second', date_trunc('second', max(source_header_ts_utc)),
              date_trunc('second', max(fetch_ts_utc))) AS seconds_ingestion_lag
  FROM canonical WHERE source_header_ts_utc IS NOT NULL
  GROUP BY 1, 2
)"""

BUCKET_ROLLUP_CTE = """
rollup AS (
  SELECT bucket_start_utc, bucket_start_utc + INTERVAL 5 MINUTE AS bucket_end_utc, feed_type,
    max(latest_fetch_ts_utc) AS latest_fetch_ts_utc, max(latest_source_ts_utc) AS latest_source_ts_utc
  FROM (SELECT *, date_trunc('hour', minute_utc)
                  + to_minutes(CAST(5 * floor(minute(minute_utc) / 5) AS BIGINT)) AS bucket_start_utc
        FROM facts)
  GROUP BY bucket_start_utc, feed_type
)"""


MINUTE_FACTS_SQL = "WITH " + AUDIT_PARSED_SQL + "," + MINUTE_FACTS_CTE + "\nSELECT * FROM facts"

BUCKET_ROLLUP_SQL = ("WITH " + AUDIT_PARSED_SQL + "," + MINUTE_FACTS_CTE + "," + BUCKET_ROLLUP_CTE
                     + "\nSELECT * FROM rollup")
