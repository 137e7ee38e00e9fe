"""The declared data tests' results for each day, kept up to date build by build.

A build that tests all history again costs more every day, though most days no longer
change.  Here every loaded line is looked at once: it is reduced to one row for each minute,
feed and load, with the violations among its lines.  A build then tests only the days that
received lines since the build before, from those rows, and replaces their results.  Builds
that are due together are tested in one pass.  The results of each are published in one step,
with its number, so a stopped replay goes on with the builds after it.
"""

from __future__ import annotations

import datetime as _dt
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.config import BUCKET_MINUTES
from feedpulse.functions.timeutil import ntz_lit, trunc_ntz
from feedpulse.operators.canonical import AUDIT_PARSED_SQL
from feedpulse.operators.facts import BUCKET_ROLLUP_CTE, MINUTE_FACTS_CTE, bucket_rollup
from feedpulse.operators.health import OBSERVED_CTE, health_observed_from_rollup
from feedpulse.operators.quality import DECLARED_CHECKS, Check, violation_count
from feedpulse.plans.builds import Build, facts_from_deltas
from feedpulse.plans.published import PublishedTable
from feedpulse.plans.schedule import build_times, match_builds
from feedpulse.plans.store import persist

SCHEMA = ("tested_day date, check_name string, relation string, column_name string, rows_checked bigint, "
          "violations bigint, passed boolean, last_build_id bigint")
_CHECK = ["check_name", "relation", "column_name"]


def persist_tested_lines(canonical: DataFrame, checks: Sequence[Check] = DECLARED_CHECKS) -> DataFrame:
    """Store the canonical rows' counts, violations and latest times for each minute, feed and load, by day."""
    headed = F.col("source_header_ts_utc").isNotNull()
    lines = canonical.groupBy(
        F.to_date("fetch_ts_utc").alias("day"), trunc_ntz("minute", "fetch_ts_utc").alias("minute_utc"), "feed_type", "load_ts_utc").agg(
        F.count(F.lit(1)).alias("lines"),
        F.max(F.when(headed, F.col("fetch_ts_utc"))).alias("latest_fetch_ts_utc"),
        F.max("source_header_ts_utc").alias("latest_source_ts_utc"),
        *[violation_count(c).alias(c.name) for c in checks if c.relation == "staging"])
    return persist(lines, "tested_lines", partition_by=("day",))


def _by_check(counts: DataFrame, checks: Sequence[Check], violations: dict[str, Column], rows: Column, by: Sequence[str]) -> DataFrame:
    """One row for each row of ``counts`` and check."""
    results = F.array(*[F.struct(F.lit(c.name).alias("check_name"), F.lit(c.relation).alias("relation"), F.lit(c.column).alias("column_name"),
                                 rows.cast("bigint").alias("rows_checked"),
                                 violations.get(c.name, F.lit(0)).cast("bigint").alias("violations")) for c in checks])
    return counts.select("day", *by, F.inline(results))


def tested_days(lines: DataFrame, thresholds: DataFrame, checks: Sequence[Check] = DECLARED_CHECKS,
                by: Sequence[str] = ()) -> DataFrame:
    """Every check's result for each day of ``lines``, also where a relation has no rows that day.

    Lines that differ in the columns ``by`` are tested apart.
    """
    facts = facts_from_deltas(lines.where(F.col("latest_source_ts_utc").isNotNull()), by)
    health = health_observed_from_rollup(bucket_rollup(facts, BUCKET_MINUTES, by), thresholds, by=by)
    of = lambda relation: [c for c in checks if c.relation == relation]
    column = lambda mine: {c.name: F.col(c.name) for c in mine}
    staging = lines.groupBy("day", *by).agg(F.sum("lines").alias("n"), *[F.sum(c.name).alias(c.name) for c in of("staging")])
    later = [c for c in checks if c.relation != "staging"]
    parts = _by_check(staging, of("staging"), column(of("staging")), F.col("n"), by).unionByName(_by_check(staging, later, {}, F.lit(0), by))
    for relation, rows, time in (("minute_facts", facts, "minute_utc"), ("health", health, "bucket_start_utc")):
        counts = rows.groupBy(F.to_date(time).alias("day"), *by).agg(
            F.count(F.lit(1)).alias("n"), *[violation_count(c).alias(c.name) for c in of(relation)])
        parts = parts.unionByName(_by_check(counts, of(relation), column(of(relation)), F.col("n"), by))
    return parts.groupBy("day", *by, *_CHECK).agg(
        F.sum("rows_checked").alias("rows_checked"), F.sum("violations").alias("violations")).withColumn("passed", F.col("violations") == 0)


class QualityHistory:
    """The results stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.table = PublishedTable(spark, path, spark.createDataFrame([], SCHEMA).schema, "tested_day")

    def read(self) -> DataFrame:
        return self.table.read().withColumnRenamed("tested_day", "day")

    def last_build(self) -> tuple[str, int] | None:
        """Time and number of the last build that tested anything."""
        note = self.table.state()["note"]
        return (note[0], note[1]) if note else None

    def run(self, builds: Sequence[tuple[Build, Sequence[_dt.date]]], lines: DataFrame, thresholds: DataFrame) -> None:
        """Test each build's days on what was loaded by then, and publish the builds' results in order."""
        due = self.spark.createDataFrame([(step, build.build_id, build.build_ts, day) for step, (build, days) in enumerate(builds) for day in days],
                                         "step int, last_build_id bigint, build_ts timestamp_ntz, day date")
        seen = lines.join(F.broadcast(due), "day").where(F.col("load_ts_utc") <= F.col("build_ts"))
        results = tested_days(seen, thresholds, by=["step", "last_build_id"])
        self.table.replace_dates_in_steps(results.withColumnRenamed("day", "tested_day").coalesce(1),  # 19 rows a day and build
                                          [[build.build_ts.isoformat(), build.build_id] for build, _ in builds])

    def replay(self, builds: Sequence[Build], lines: DataFrame, thresholds: DataFrame) -> None:
        """Run the builds that are not part of the results yet, in order.

        ``lines`` are those of :func:`persist_tested_lines`.
        """
        last = self.last_build()
        due = [b for b in sorted(builds, key=lambda b: (b.build_ts, b.build_id)) if last is None or (b.build_ts.isoformat(), b.build_id) > last]
        if builds_with_days := days_with_new_lines(self.spark, due, lines, last and _dt.datetime.fromisoformat(last[0])):
            self.run(builds_with_days, lines, thresholds)


def days_with_new_lines(spark: SparkSession, builds: Sequence[Build], lines: DataFrame,
                        after: _dt.datetime | None) -> list[tuple[Build, list[_dt.date]]]:
    """The builds that see new lines, in order, each with the days of those lines.

    Lines loaded up to ``after`` are not new.  Of builds at one time, the first sees them.
    """
    if not builds:
        return []
    first = {b.build_ts: b for b in reversed(builds)}
    times = build_times(spark.createDataFrame([(t,) for t in first], "build_ts timestamp_ntz"))
    loads = (lines.where(F.col("load_ts_utc") > ntz_lit(after)) if after else lines).select("day", "load_ts_utc").distinct()
    seen = match_builds(loads, "load_ts_utc", times).groupBy("day", "load_ts_utc").agg(F.min("build_ts").alias("build_ts"))
    days = defaultdict(list)
    for row in seen.select("build_ts", "day").distinct().collect():  # at most one row for each build and day
        days[row.build_ts].append(row.day)
    return [(first[t], sorted(days[t])) for t in sorted(days)]


# ---------------------------------------------------------------- the same results in DuckDB SQL

def _history_sql() -> str:
    relations = {"staging": ("canonical", "fetch_ts_utc"), "minute_facts": ("facts", "minute_utc"), "health": ("observed", "bucket_start_utc")}
    parts = []
    for c in DECLARED_CHECKS:
        table, time = relations[c.relation]
        broken = f"{c.column} IS NULL" if c.test == "not_null" else f"{c.column} NOT IN ({', '.join(repr(v) for v in c.values)})"
        parts.append(f"SELECT day, '{c.name}' AS check_name, '{c.relation}' AS relation, '{c.column}' AS column_name, count({time}) AS rows_checked, "
                     f"count(*) FILTER ({time} IS NOT NULL AND {broken}) AS violations, any_value(build_id) AS last_build_id "
                     f"FROM days LEFT JOIN {table} ON CAST({time} AS DATE) = day GROUP BY day")
    seen = AUDIT_PARSED_SQL.replace("FROM audit_lines", "FROM audit_lines WHERE load_ts AT TIME ZONE 'UTC' <= (SELECT max(build_ts) FROM build_schedule)")
    return "WITH " + seen + "," + MINUTE_FACTS_CTE + "," + BUCKET_ROLLUP_CTE + "," + OBSERVED_CTE + """,
newest AS (SELECT CAST(fetch_ts_utc AS DATE) AS day, max(load_ts_utc) AS loaded FROM canonical GROUP BY 1),
days AS (SELECT day, arg_min(build_id, (build_ts, build_id)) AS build_id FROM newest JOIN build_schedule ON build_ts >= loaded GROUP BY day)
SELECT *, violations = 0 AS passed FROM (""" + "\nUNION ALL ".join(parts) + ") r"


QUALITY_HISTORY_DAILY_SQL = _history_sql()
