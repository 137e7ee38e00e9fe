"""One stored history of five-minute health that is repaired when late files arrive.

Every scheduled build rates the recent buckets anew: the last three hours in an
incremental build, two days in a rebuild.  Files that landed late may give a bucket later
fetch or header times than were known when its rating was first published.  The history
keeps the latest rating and, beside it, the first one and how often it was revised, so that
a reader can tell which published ratings did not hold.

Buckets start at clock multiples of their width, so builds at any time meet on one grid.
Builds of one day that are due together are computed in one pass.  Each build is published in
one step and leaves its own number in the table.  A process that opens the table later goes on
with the builds after that one.
"""

from __future__ import annotations

import datetime as _dt
import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.config import BUCKET_MINUTES, EXPECTED_FEEDS, REBUILD_HOURS
from feedpulse.operators.canonical import AUDIT_PARSED_SQL
from feedpulse.operators.health import ASOF_COLUMNS, ASOF_RATING_SQL, SECONDS_SQL, health_asof_at_builds
from feedpulse.operators.joins import strictest_limits
from feedpulse.plans.builds import HEALTH_KEYS, Build
from feedpulse.plans.published import PublishedTable

INCREMENTAL_HOURS = 3

_TIMES = ["bucket_start_utc", "bucket_end_utc", "latest_fetch_ts_utc", "latest_source_ts_utc"]
_TEXTS = ["feed_type", "health_status", "primary_issue", "first_health_status"]
COLUMNS = [c for c in ASOF_COLUMNS if c != "created_ts_utc"] + ["first_health_status", "first_build_id", "last_change_build_id", "revisions"]
SCHEMA = T.StructType([T.StructField(c, T.TimestampNTZType() if c in _TIMES else T.StringType() if c in _TEXTS else T.LongType())
                       for c in COLUMNS])


def revise(held: DataFrame, rated: DataFrame, build_ids: int | Sequence[int]) -> DataFrame:
    """``held`` history rows brought up to date with newly ``rated`` ones; rows of neither are lost.

    Of several builds, ``rated`` has a column ``step``, a build's place in ``build_ids``.  The result
    then has the column too, and all rows of the history as they are after each build.
    """
    several = not isinstance(build_ids, int)
    ids = list(build_ids) if several else [build_ids]
    latest = [c for c in ASOF_COLUMNS if c not in (*HEALTH_KEYS, "created_ts_utc")]
    kept = held.withColumns({"step": F.lit(-1), "build_id": F.lit(None).cast("bigint")})
    new = (rated if several else rated.withColumn("step", F.lit(0))).select(*HEALTH_KEYS, *latest, "step", F.element_at(
        F.array(*[F.lit(i).cast("bigint") for i in ids]), F.col("step") + 1).alias("build_id"))
    in_order = Window.partitionBy(*HEALTH_KEYS).orderBy("step")  # a row for each build that rated the bucket
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    same = [F.col(c).eqNullSafe(F.lag(c).over(in_order)) for c in ("latest_fetch_ts_utc", "latest_source_ts_utc")]
    rows = kept.unionByName(new, allowMissingColumns=True).withColumns({
        "known": F.row_number().over(in_order) > 1, "same": same[0] & same[1],
        "until": F.coalesce(F.lead("step").over(in_order), F.lit(len(ids))) - 1})
    changed, first = F.col("known") & ~F.col("same"), F.col("step") < 0
    rows = rows.select(
        *HEALTH_KEYS, *latest, "step", "until",
        F.first(F.when(first, F.col("first_health_status")).otherwise(F.col("health_status"))).over(so_far).alias("first_health_status"),
        F.first(F.when(first, F.col("first_build_id")).otherwise(F.col("build_id"))).over(so_far).alias("first_build_id"),
        F.last(F.when(first, F.col("last_change_build_id")).when(changed | ~F.col("known"), F.col("build_id")), ignorenulls=True).over(
            so_far).alias("last_change_build_id"),
        F.sum(F.coalesce("revisions", F.lit(0)) + changed.cast("bigint")).over(so_far).alias("revisions"))
    begins = F.greatest("step", F.lit(0))
    rows = rows.where(F.col("until") >= begins)
    return rows.withColumn("step", F.explode(F.sequence(begins, "until"))).select(*COLUMNS, "step") if several else rows.select(*COLUMNS)


class HealthHistory:
    """The history stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str, feeds: Sequence[str] = EXPECTED_FEEDS, minutes: int = BUCKET_MINUTES) -> None:
        self.spark, self.feeds, self.minutes = spark, list(feeds), minutes
        self.table = PublishedTable(spark, path, SCHEMA, "bucket_start_utc")

    def read(self) -> DataFrame:
        return self.table.read()

    def last_build(self) -> tuple[str, int] | None:
        """Time and number of the last build that is part of the history."""
        note = self.table.state()["note"]
        return (note[0], note[1]) if note else None

    def _span(self, build: Build) -> tuple[_dt.datetime, _dt.datetime]:
        """The times between which a build rates buckets."""
        midnight = _dt.datetime.combine(build.build_ts.date(), _dt.time())
        hi = build.build_ts - (build.build_ts - midnight) % _dt.timedelta(minutes=self.minutes)
        return hi - _dt.timedelta(hours=INCREMENTAL_HOURS if build.kind == "incremental" else REBUILD_HOURS), hi

    def run(self, builds: Sequence[Build], deltas: DataFrame, thresholds: DataFrame) -> None:
        """Rate the buckets before each build from what was loaded by then, and publish the builds' results in order.

        One job computes them all.  ``deltas`` are those of :func:`~feedpulse.plans.builds.load_deltas`;
        ``thresholds`` has one row per feed.
        """
        spans = [self._span(build) for build in builds]
        due = self.spark.createDataFrame([(step, build.build_ts, *span) for step, (build, span) in enumerate(zip(builds, spans))],
                                         "step int, build_ts timestamp_ntz, start timestamp_ntz, end timestamp_ntz")
        rated = health_asof_at_builds(deltas, thresholds, due, self.feeds, self.minutes).drop("created_ts_utc")
        held = self.table.read(min(lo for lo, _ in spans).date(), max(hi for _, hi in spans).date())
        # a build publishes the dates that it rates
        dates = self.spark.createDataFrame([(step, lo.date() + _dt.timedelta(days=n)) for step, (lo, hi) in enumerate(spans)
                                            for n in range((hi.date() - lo.date()).days + 1)], "step int, date date")
        rows = revise(held, rated, [build.build_id for build in builds]).withColumn("date", F.to_date("bucket_start_utc"))
        self.table.replace_dates_in_steps(rows.join(F.broadcast(dates), ["step", "date"], "left_semi").repartition("step"),
                                          [[build.build_ts.isoformat(), build.build_id] for build in builds])

    def replay(self, builds: Sequence[Build], deltas: DataFrame, thresholds: DataFrame) -> None:
        """Run the builds that the history does not have yet, in order, those of a day together."""
        last = self.last_build()
        own = strictest_limits(thresholds.where(F.col("feed_type").isin(self.feeds)))
        limits = self.spark.createDataFrame(own.collect(), own.schema)  # a row for each feed at most
        due = [b for b in sorted(builds, key=lambda b: (b.build_ts, b.build_id)) if last is None or (b.build_ts.isoformat(), b.build_id) > last]
        for _, day in itertools.groupby(due, key=lambda b: b.build_ts.date()):
            self.run(list(day), deltas, limits)


# DuckDB SQL of the same result: every build rates every bucket of its window from all facts loaded by then.
REVISED_HEALTH_HISTORY_SQL = "WITH " + AUDIT_PARSED_SQL + f""",
loads AS (
  SELECT date_trunc('minute', fetch_ts_utc) AS minute_utc, feed_type, load_ts_utc, max(fetch_ts_utc) AS fetched, max(source_header_ts_utc) AS headed
  FROM canonical WHERE source_header_ts_utc IS NOT NULL GROUP BY ALL
),
builds AS (SELECT *, time_bucket(INTERVAL 5 MINUTE, build_ts) AS hi, CASE kind WHEN 'incremental' THEN 36 ELSE 576 END AS buckets FROM build_schedule),
grid AS (
  SELECT build_id, build_ts, hi - to_minutes(5 * i + 5) AS bucket_start_utc, hi - to_minutes(5 * i) AS bucket_end_utc, feed_type
  FROM builds, range(576) r(i), (VALUES ('vehicles'), ('trips'), ('alerts')) f(feed_type) WHERE i < buckets
),
state AS (
  SELECT build_id, build_ts, bucket_start_utc, bucket_end_utc, g.feed_type, max(fetched) AS latest_fetch_ts_utc, max(headed) AS latest_source_ts_utc
  FROM grid g JOIN loads l ON g.feed_type = l.feed_type AND minute_utc < bucket_end_utc AND load_ts_utc <= build_ts GROUP BY ALL
),
limits AS (
  SELECT feed_type, min(max_ingestion_staleness_s) AS max_ingestion_staleness_s, min(max_source_staleness_s) AS max_source_staleness_s,
    min(max_ingestion_lag_s) AS max_ingestion_lag_s FROM feed_thresholds GROUP BY feed_type
),
metrics AS (
  SELECT s.*, {SECONDS_SQL.format(a='latest_fetch_ts_utc', b='bucket_end_utc')} AS seconds_since_last_fetch,
    {SECONDS_SQL.format(a='latest_source_ts_utc', b='bucket_end_utc')} AS seconds_source_stale,
    {SECONDS_SQL.format(a='latest_source_ts_utc', b='latest_fetch_ts_utc')} AS seconds_ingestion_lag, l.* EXCLUDE (feed_type)
  FROM state s JOIN limits l USING (feed_type)
),
rated AS (SELECT *, {ASOF_RATING_SQL[0]} AS health_status, {ASOF_RATING_SQL[1]} AS primary_issue FROM metrics),
compared AS (
  SELECT *, row_number() OVER w AS build, row_number() OVER (PARTITION BY bucket_start_utc, feed_type ORDER BY build_ts DESC, build_id DESC) AS last,
    first_value(health_status) OVER w AS first_health_status, first_value(build_id) OVER w AS first_build_id,
    lag(latest_fetch_ts_utc) OVER w IS DISTINCT FROM latest_fetch_ts_utc OR lag(latest_source_ts_utc) OVER w IS DISTINCT FROM latest_source_ts_utc AS changed
  FROM rated WINDOW w AS (PARTITION BY bucket_start_utc, feed_type ORDER BY build_ts, build_id)
),
changes AS (
  SELECT bucket_start_utc, feed_type, count(*) - 1 AS revisions, arg_max(build_id, build) AS last_change_build_id FROM compared WHERE changed GROUP BY ALL
)
SELECT bucket_start_utc, bucket_end_utc, feed_type, latest_fetch_ts_utc, latest_source_ts_utc, seconds_since_last_fetch, seconds_source_stale,
  seconds_ingestion_lag, health_status, primary_issue, first_health_status, first_build_id, last_change_build_id, revisions
FROM compared JOIN changes USING (bucket_start_utc, feed_type) WHERE last = 1"""
