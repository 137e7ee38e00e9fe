"""Data-quality checks.

A check returns its violations and passes when it returns nothing.  The
contract report runs every declared check as one conditional-count aggregate
per relation (one scan each), then unpivots the counts to one row per check.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.config import ACCEPTED_FEEDS, ACCEPTED_ISSUES, ACCEPTED_STATUSES, RECENT_MINUTES
from feedpulse.functions.timeutil import ntz_lit


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is null, with all columns and multiplicity."""
    return df.where(F.col(column).isNull())


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Distinct non-null values outside ``values`` (exact match), with counts."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    )


def check_recent(health: DataFrame, now: _dt.datetime, minutes: int = RECENT_MINUTES) -> DataFrame:
    """One row ``failing = 1`` when no bucket ends at or after ``now - minutes``.

    An empty table fails; any single feed satisfies the check.
    """
    cutoff = ntz_lit(now - _dt.timedelta(minutes=minutes))
    recent = health.agg(F.count_if(F.col("bucket_end_utc") >= cutoff).alias("_recent"))
    return recent.where(F.col("_recent") == 0).select(F.lit(1).cast("int").alias("failing"))


@dataclass(frozen=True)
class Check:
    test: str            # not_null, accepted_values
    relation: str        # staging, minute_facts, health
    column: str
    values: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        return f"{self.test}_{self.relation}_{self.column}"


DECLARED_CHECKS: tuple[Check, ...] = (
    Check("not_null", "staging", "feed_type"),
    Check("not_null", "staging", "fetch_ts_utc"),
    Check("accepted_values", "staging", "feed_type", ACCEPTED_FEEDS),
    Check("not_null", "minute_facts", "minute_utc"),
    Check("not_null", "minute_facts", "feed_type"),
    Check("not_null", "minute_facts", "latest_fetch_ts_utc"),
    Check("not_null", "minute_facts", "latest_source_ts_utc"),
    Check("not_null", "minute_facts", "seconds_ingestion_lag"),
    Check("accepted_values", "minute_facts", "feed_type", ACCEPTED_FEEDS),
    Check("not_null", "health", "bucket_start_utc"),
    Check("not_null", "health", "bucket_end_utc"),
    Check("not_null", "health", "feed_type"),
    Check("not_null", "health", "seconds_since_last_fetch"),
    Check("not_null", "health", "seconds_source_stale"),
    Check("not_null", "health", "seconds_ingestion_lag"),
    Check("not_null", "health", "health_status"),
    Check("accepted_values", "health", "feed_type", ACCEPTED_FEEDS),
    Check("accepted_values", "health", "health_status", ACCEPTED_STATUSES),
    Check("accepted_values", "health", "primary_issue", ACCEPTED_ISSUES),
)
RECENT_CHECK = "recent_health"

REPORT_SCHEMA = T.StructType([
    T.StructField("check_name", T.StringType()),
    T.StructField("relation", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("violations", T.LongType()),
])


def violation_count(check: Check) -> Column:
    """How many of a group's rows break ``check``."""
    c = F.col(check.column)
    if check.test == "not_null":
        return F.count_if(c.isNull())
    return F.count_if(c.isNotNull() & ~c.isin(list(check.values)))


def _relation_counts(df: DataFrame, relation: str, checks: Sequence[Check]) -> DataFrame:
    mine = [c for c in checks if c.relation == relation]
    counts = df.agg(*[violation_count(c).cast("bigint").alias(c.name) for c in mine])
    stack = ", ".join(f"'{c.name}', '{c.relation}', '{c.column}', `{c.name}`" for c in mine)
    return counts.selectExpr(
        f"stack({len(mine)}, {stack}) as (check_name, relation, column_name, violations)")


def contract_report(staging: DataFrame, minute_facts: DataFrame, health: DataFrame,
                    now: _dt.datetime, minutes: int = RECENT_MINUTES,
                    checks: Sequence[Check] = DECLARED_CHECKS) -> DataFrame:
    """All declared checks, one row per check with its violation count."""
    parts = [
        _relation_counts(staging, "staging", checks),
        _relation_counts(minute_facts, "minute_facts", checks),
        _relation_counts(health, "health", checks),
    ]
    cutoff = ntz_lit(now - _dt.timedelta(minutes=minutes))
    recent = health.agg(F.count_if(F.col("bucket_end_utc") >= cutoff).alias("_recent")).select(
        F.lit(RECENT_CHECK).alias("check_name"), F.lit("health").alias("relation"),
        F.lit(None).cast("string").alias("column_name"),
        F.when(F.col("_recent") == 0, F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("violations"),
    )
    out = parts[0]
    for p in parts[1:] + [recent]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("violations") == 0)


# ---------------------------------------------------------------- the same results in DuckDB SQL

def _observed_base() -> str:
    from feedpulse.operators.health import OBSERVED_SQL_BASE
    return OBSERVED_SQL_BASE


CHECK_NOT_NULL_SQL = _observed_base() + """
SELECT bucket_start_utc, feed_type, seconds_source_stale FROM observed WHERE seconds_source_stale IS NULL"""

CHECK_ACCEPTED_VALUES_SQL = _observed_base() + """
SELECT primary_issue AS value, count(*) AS n FROM observed
WHERE primary_issue IS NOT NULL AND primary_issue NOT IN ('pipeline_stale', 'source_stale', 'ingestion_lag_high')
GROUP BY primary_issue"""

CHECK_RECENT_SQL = _observed_base() + """
SELECT CAST(1 AS INTEGER) AS failing
WHERE NOT EXISTS (SELECT 1 FROM observed WHERE bucket_end_utc >= TIMESTAMP '2025-03-05 23:45:00')"""


def _report_sql() -> str:
    parts = []
    rel = {"staging": "canonical", "minute_facts": "facts", "health": "observed"}
    for c in DECLARED_CHECKS:
        col = c.column
        if c.test == "not_null":
            cond = f"{col} IS NULL"
        else:
            vals = ", ".join(f"'{v}'" for v in c.values)
            cond = f"{col} IS NOT NULL AND {col} NOT IN ({vals})"
        parts.append(f"SELECT '{c.name}' AS check_name, '{c.relation}' AS relation, '{col}' AS column_name, "
                     f"count(*) FILTER (WHERE {cond}) AS violations FROM {rel[c.relation]}")
    parts.append("SELECT 'recent_health', 'health', NULL, CASE WHEN count(*) FILTER "
                 "(WHERE bucket_end_utc >= TIMESTAMP '2025-03-05 23:45:00') = 0 THEN 1 ELSE 0 END FROM observed")
    body = "\nUNION ALL ".join(parts)
    return _observed_base() + f"\nSELECT *, violations = 0 AS passed FROM ({body}) r"


CONTRACT_REPORT_SQL = _report_sql()
