"""A log of incidents: when each feed turned FAIL, why, and when it recovered.

Feeds are rated at every full minute, as the live status view rates them, from the lines
loaded by then.  Between two loads a feed's latest times stand still and its ages grow, so
the minute at which a limit is exceeded follows from the limits.  No minute needs a row of
its own, and a feed that falls silent turns FAIL as time goes on.

Lines arrive in load order.  Each batch is reduced to one row for each feed and minute before
anything is shuffled, and moves the log on to the last full minute before its newest line.
:meth:`IncidentLog.advance` moves it on when nothing arrives at all.  Every step is published
at once, with closed incidents, open ones and the feeds' latest times, so a step that is
repeated after a stop changes nothing.
"""

from __future__ import annotations

import datetime as _dt
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.functions.timeutil import to_ntz
from feedpulse.operators.canonical import AUDIT_PARSED_SQL, canonical_entities
from feedpulse.operators.joins import join_thresholds_exact, strictest_limits
from feedpulse.plans.published import PublishedTable
from feedpulse.plans.store import persist
from feedpulse.streaming.runner import run_available

MINUTE = 60
SCHEMA = ("feed_type string, opened_utc timestamp_ntz, closed_utc timestamp_ntz, first_issue string, "
          "max_fetch_age_s bigint, max_source_age_s bigint")
# Times within the log are whole epoch seconds.
_LATEST = "feed_type string, tick bigint, fetched bigint, headed bigint"
_FAILING = "feed_type string, opened bigint, closed bigint, first_issue string, max_fetch_age_s bigint, max_source_age_s bigint"


def latest_times(canonical: DataFrame) -> DataFrame:
    """The newest fetch and header time that each full minute adds for each feed."""
    minute = F.date_trunc("minute", "load_ts")
    tick = F.unix_seconds(minute) + F.when(F.col("load_ts") > minute, MINUTE).otherwise(0)
    return canonical.groupBy("feed_type", tick.alias("tick")).agg(
        F.unix_seconds(F.max("fetch_ts_tz")).alias("fetched"), F.unix_seconds(F.max("source_header_ts_tz")).alias("headed"))


def failing_spans(latest: DataFrame, thresholds: DataFrame, through: int) -> DataFrame:
    """Spans of minutes up to ``through`` in which a feed is FAIL; spans may touch."""
    by_tick = Window.partitionBy("feed_type").orderBy("tick")  # one row a minute at most
    so_far = by_tick.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = latest.where(F.col("tick") <= through).groupBy("feed_type", "tick").agg(F.max("fetched").alias("fetched"), F.max("headed").alias("headed")).select(
        "feed_type", "tick", F.max("fetched").over(so_far).alias("fetched"), F.max("headed").over(so_far).alias("headed"),
        F.coalesce(F.lead("tick").over(by_tick), F.lit(through + MINUTE)).alias("closed"))

    def too_old_from(time: str, limit: str) -> Column:
        return (F.floor((F.col(time) + F.col(limit)) / MINUTE) + 1) * MINUTE

    fetch_from = too_old_from("fetched", "max_ingestion_staleness_s")
    rated = join_thresholds_exact(states, strictest_limits(thresholds)).withColumns({
        "fetch_from": fetch_from, "opened": F.greatest("tick", F.least(fetch_from, too_old_from("headed", "max_source_staleness_s")))})
    # greatest() passes over nulls: a feed with neither limit nor time is never FAIL
    failing = rated.where((F.col("opened") < F.col("closed")) & F.coalesce(
        "fetch_from", too_old_from("headed", "max_source_staleness_s")).isNotNull())
    last = F.col("closed") - MINUTE
    return failing.select(
        "feed_type", "opened", "closed",
        F.when(F.col("fetch_from") <= F.col("opened"), "pipeline_stale").otherwise("source_stale").alias("first_issue"),
        (last - F.col("fetched")).alias("max_fetch_age_s"), (last - F.col("headed")).alias("max_source_age_s"))


def joined_spans(spans: DataFrame) -> DataFrame:
    """Spans that touch, made one."""
    by_time = Window.partitionBy("feed_type").orderBy("opened")
    begins = F.coalesce(F.lag("closed").over(by_time) < F.col("opened"), F.lit(True))
    numbered = spans.withColumn("begins", begins.cast("int")).withColumn("number", F.sum("begins").over(by_time))
    return numbered.groupBy("feed_type", "number").agg(
        F.min("opened").alias("opened"), F.max("closed").alias("closed"), F.min_by("first_issue", "opened").alias("first_issue"),
        F.max("max_fetch_age_s").alias("max_fetch_age_s"), F.max("max_source_age_s").alias("max_source_age_s")).drop("number")


def _as_rows(spans: DataFrame, closed: Column) -> DataFrame:
    return spans.select(
        "feed_type", to_ntz(F.timestamp_seconds("opened")).alias("opened_utc"), to_ntz(F.timestamp_seconds(closed)).alias("closed_utc"),
        "first_issue", "max_fetch_age_s", "max_source_age_s")


class IncidentLog:
    """The log stored at ``path``, for feeds that have limits."""

    def __init__(self, spark: SparkSession, path: str, thresholds: DataFrame) -> None:
        self.spark, self.path, self.thresholds = spark, path.rstrip("/"), thresholds
        self.table = PublishedTable(spark, f"{self.path}/incidents", spark.createDataFrame([], SCHEMA).schema, "closed_utc")

    def _state(self) -> dict[str, Any]:
        """The last batch and minute; latest times and open incidents, each one row for a feed with limits at most."""
        return self.table.state()["note"] or {"batch": -1, "through": None, "feeds": [], "open": []}

    def read(self) -> DataFrame:
        """All incidents; those that last have no closing time."""
        state = self.table.state()
        lasting = self.spark.createDataFrame(state["note"]["open"] if state["note"] else [], _FAILING)
        return self.table.read(state=state).unionByName(_as_rows(lasting, F.lit(None).cast("bigint")))

    def watch(self, lines: DataFrame) -> None:
        """Follow a stream of raw audit lines that arrive in load order."""
        query = (lines.writeStream.foreachBatch(self.add).option("checkpointLocation", f"{self.path}/checkpoint")
                 .trigger(availableNow=True).start())
        run_available(query)

    def add(self, lines: DataFrame, batch_id: int) -> None:
        """Move on by a batch of raw lines, unless that batch is part of the log."""
        state = self._state()
        if batch_id <= state["batch"]:
            return
        latest = persist(latest_times(canonical_entities(lines)), "latest_times")
        newest = latest.agg(F.max("tick")).first()[0]
        if newest is not None:
            # more lines of the newest load may follow, so its minute isn't over
            self._move(state | {"batch": batch_id}, latest, newest - MINUTE)

    def advance(self, now: _dt.datetime) -> None:
        """Move on to the last full minute at or before ``now`` (UTC), to which all lines have arrived."""
        seconds = int(now.replace(tzinfo=_dt.timezone.utc).timestamp())
        self._move(self._state(), self.spark.createDataFrame([], _LATEST), seconds - seconds % MINUTE)

    def _move(self, state: dict[str, Any], latest: DataFrame, through: int) -> None:
        before = state["through"]
        if before is not None:
            through = max(through, before)
            latest = latest.withColumn("tick", F.greatest("tick", F.lit(before + MINUTE)))
        latest = latest.unionByName(self.spark.createDataFrame(state["feeds"], _LATEST))
        spans = failing_spans(latest, self.thresholds, through).unionByName(self.spark.createDataFrame(state["open"], _FAILING))
        found = persist(joined_spans(spans), "incidents")
        lasting = F.col("closed") > through
        # a feed's next minute begins with all that is known of it by then
        known = latest.join(self.thresholds.select("feed_type").distinct(), "feed_type", "left_semi").groupBy("feed_type").agg(
            F.greatest(F.min("tick"), F.lit(through + MINUTE)).alias("tick"), F.max("fetched"), F.max("headed"))
        closed = _as_rows(found.where(~lasting), F.col("closed"))
        if before is not None:  # incidents may have closed on that day before
            day = _dt.datetime.fromtimestamp(before, _dt.timezone.utc).date()
            closed = closed.unionByName(self.table.read(day, day))
        self.table.replace_dates(closed.coalesce(1), note=state | {
            "through": through, "feeds": [list(r) for r in known.collect()], "open": [list(r) for r in found.where(lasting).collect()]})


# DuckDB SQL of the same result: every feed rated at every minute up to 2025-03-06 00:00:00.
FEED_INCIDENTS_SQL = "WITH " + AUDIT_PARSED_SQL + """,
loads AS (
  SELECT feed_type, load_ts_utc, max(max(fetch_ts_utc)) OVER w AS fetched, max(max(source_header_ts_utc)) OVER w AS headed
  FROM canonical GROUP BY feed_type, load_ts_utc WINDOW w AS (PARTITION BY feed_type ORDER BY load_ts_utc)
),
minutes AS (
  SELECT feed_type, unnest(range(date_trunc('minute', min(load_ts_utc)), TIMESTAMP '2025-03-06 00:01:00', INTERVAL 1 MINUTE)) AS tick
  FROM canonical GROUP BY feed_type
),
limits AS (
  SELECT feed_type, min(max_ingestion_staleness_s) AS fetch_limit, min(max_source_staleness_s) AS source_limit FROM feed_thresholds GROUP BY feed_type
),
rated AS (
  SELECT m.feed_type, tick, date_diff('second', date_trunc('second', fetched), tick) AS fetch_age,
    date_diff('second', date_trunc('second', headed), tick) AS source_age, fetch_limit, source_limit
  FROM minutes m ASOF JOIN loads l ON m.feed_type = l.feed_type AND m.tick >= l.load_ts_utc JOIN limits t ON t.feed_type = m.feed_type
),
failing AS (
  SELECT *, CASE WHEN fetch_age > fetch_limit THEN 'pipeline_stale' ELSE 'source_stale' END AS issue,
    tick - to_minutes(row_number() OVER (PARTITION BY feed_type ORDER BY tick)) AS island
  FROM rated WHERE fetch_age > fetch_limit OR source_age > source_limit
)
SELECT feed_type, min(tick) AS opened_utc,
  CASE WHEN max(tick) < TIMESTAMP '2025-03-06 00:00:00' THEN max(tick) + INTERVAL 1 MINUTE END AS closed_utc,
  arg_min(issue, tick) AS first_issue, max(fetch_age) AS max_fetch_age_s, max(source_age) AS max_source_age_s
FROM failing GROUP BY feed_type, island"""
