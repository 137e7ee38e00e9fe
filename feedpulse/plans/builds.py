"""Scheduled builds: high-water-mark increments and 48-hour window rebuilds.

A build at ``build_ts`` sees the audit lines loaded at or before that time.
The builds are replayed in schedule order over stored tables.  Incremental builds of
one day that are due together are computed in one pass, each from what it
would have seen; their facts are stored build by build, and health once for
the day.

Visible rows are read from *load deltas*: canonical rows with a header time
reduced to one row per ``(minute, feed, load time)`` holding the two maxima.
Because ``max`` is associative, minute facts over "rows loaded by T with a
fetch minute in M" equal the maxima over the matching deltas, and the deltas
are far smaller than the lines (one row per landed file and minute).
"""

from __future__ import annotations

import datetime as _dt
import itertools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.config import BUCKET_MINUTES, EPOCH, EXPECTED_FEEDS, REBUILD_HOURS
from feedpulse.functions.timeutil import floor_minute, ntz_lit, seconds_between, trunc_ntz
from feedpulse.operators import health as hl
from feedpulse.operators.facts import FACT_COLUMNS, bucket_rollup
from feedpulse.plans.store import persist
from feedpulse.plans.tables import KeyedTable
from feedpulse.session import new_work_path

FACT_KEYS = ["minute_utc", "feed_type"]
HEALTH_KEYS = ["bucket_start_utc", "feed_type"]
REBUILD_FACT_COLUMNS = FACT_COLUMNS + ["created_ts_utc"]
INCREMENTAL_FACT_COLUMNS = FACT_COLUMNS + ["model_built_ts_utc", "run_id"]


@dataclass(frozen=True)
class Build:
    build_id: int
    build_ts: _dt.datetime
    kind: str

    @property
    def run_id(self) -> str:
        return f"{self.kind}-{self.build_id}"


def schedule_of(schedule: DataFrame, kind: str) -> list[Build]:
    """The builds of one kind in start order (the schedule is a small control table)."""
    rows = (schedule.where(F.col("kind") == kind).select("build_id", "build_ts", "kind")
            .orderBy("build_ts", "build_id").collect())
    return [Build(int(r[0]), r[1], r[2]) for r in rows]


def load_deltas(canonical: DataFrame) -> DataFrame:
    """Rows with a header time reduced to ``(minute_utc, feed_type, load_ts_utc)``."""
    rows = canonical.where(F.col("source_header_ts_utc").isNotNull())
    return rows.groupBy(trunc_ntz("minute", "fetch_ts_utc").alias("minute_utc"), "feed_type", "load_ts_utc").agg(
        F.max("fetch_ts_utc").alias("latest_fetch_ts_utc"),
        F.max("source_header_ts_utc").alias("latest_source_ts_utc"))


def facts_from_deltas(deltas: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Minute facts, one for each value of the columns ``by``."""
    return (
        deltas.groupBy("minute_utc", "feed_type", *by)
        .agg(F.max("latest_fetch_ts_utc").alias("latest_fetch_ts_utc"),
             F.max("latest_source_ts_utc").alias("latest_source_ts_utc"))
        .withColumn("seconds_ingestion_lag", seconds_between("latest_source_ts_utc", "latest_fetch_ts_utc"))
        .select(*FACT_COLUMNS, *by)
    )


def visible(deltas: DataFrame, build_ts: _dt.datetime) -> DataFrame:
    return deltas.where(F.col("load_ts_utc") <= ntz_lit(build_ts))


def minutes_after(deltas: DataFrame, mark: _dt.datetime) -> DataFrame:
    """Deltas with a minute after ``mark``; prunes older date partitions when stored by date."""
    rows = deltas.where(F.col("minute_utc") > ntz_lit(mark))
    if "minute_date" in deltas.columns:
        rows = rows.where(F.col("minute_date") >= F.lit(mark.date()))
    return rows


def minutes_within(deltas: DataFrame, lo: _dt.datetime, hi: _dt.datetime) -> DataFrame:
    """Deltas with ``lo <= minute < hi``; prunes date partitions when stored by date."""
    rows = deltas.where((F.col("minute_utc") >= ntz_lit(lo)) & (F.col("minute_utc") < ntz_lit(hi)))
    if "minute_date" in deltas.columns:
        rows = rows.where(F.col("minute_date").between(F.lit(lo.date()), F.lit(hi.date())))
    return rows


def persist_deltas(canonical: DataFrame) -> DataFrame:
    """Store load deltas partitioned by the minute's date, so builds prune by date."""
    deltas = load_deltas(canonical).withColumn("minute_date", F.to_date("minute_utc"))
    return persist(deltas, "load_deltas", partition_by=("minute_date",))


def _dates_between(first: _dt.date, last: _dt.date) -> list[_dt.date]:
    return [first + _dt.timedelta(days=i) for i in range((last - first).days + 1)]


def bucket_start(ts: _dt.datetime, minutes: int = BUCKET_MINUTES) -> _dt.datetime:
    """The start of the bucket that holds a time; buckets start at multiples of ``minutes`` within the hour."""
    return ts.replace(minute=ts.minute - ts.minute % minutes, second=0, microsecond=0)


def _max_or_epoch(df: DataFrame, column: str) -> _dt.datetime:
    value = df.agg(F.max(column)).first()[0]
    return value if value is not None else EPOCH


# ---------------------------------------------------------------- incremental

class IncrementalFacts:
    """Minute facts maintained by high-water-mark builds.

    First build: all visible facts.  Later builds: mark = newest minute in the
    target over all feeds; facts of visible rows with a fetch minute after the
    mark are upserted.  Late rows at or before the mark are only picked up within
    ``lookback`` before it, for which every build computes the facts anew.  A
    target stored at ``path`` by an earlier process is continued.
    """

    def __init__(self, spark: SparkSession, deltas: DataFrame, path: str | None = None,
                 lookback: _dt.timedelta = _dt.timedelta(0)):
        self.spark = spark
        self.deltas = deltas
        self.lookback = lookback
        self.table = KeyedTable(spark, path or new_work_path(spark, "minute_facts_incremental"),
                                FACT_KEYS, "minute_utc")
        self.built = self.table.exists()

    def run(self, build: Build) -> None:
        rows = visible(self.deltas, build.build_ts)
        if self.built:
            mark = self.table.newest() or EPOCH
            rows = minutes_after(rows, mark - self.lookback)
        facts = facts_from_deltas(rows).withColumns({
            "model_built_ts_utc": ntz_lit(build.build_ts),
            "run_id": F.lit(build.run_id),
        })
        if self.built and self.lookback:
            self.table.upsert(facts)
        elif self.built:
            # every new fact is for a minute after the table's newest: an upsert is an append
            self.table.append_new_keys(facts)
        else:
            self.table.write_all(facts)
            self.built = True

    def run_together(self, builds: Sequence[Build]) -> list[_dt.datetime | None]:
        """Run builds in order, computed by one job; returns the table's newest minute after each.

        A minute is written once, by the first build that sees any of its rows, so builds
        don't replace each other's facts.  Each build's facts are stored before the next one's.
        """
        if self.lookback:
            raise ValueError("builds that look back replace earlier facts and run one by one")
        marks = []
        if not self.built:
            self.run(builds[0])
            marks, builds = [self.table.newest()], builds[1:]
        if not builds:
            return marks
        newest = self.table.newest()
        rows = minutes_after(visible(self.deltas, builds[-1].build_ts), newest or EPOCH)
        before = [None, *[b.build_ts for b in builds[:-1]]]
        loads = self.spark.createDataFrame([(i, t, b.build_ts) for i, (t, b) in enumerate(zip(before, builds))],
                                           "build int, loaded_after timestamp_ntz, build_ts timestamp_ntz")
        first_seen = (F.col("load_ts_utc") <= F.col("build_ts")) & (F.col("loaded_after").isNull() | (F.col("load_ts_utc") > F.col("loaded_after")))
        added = dict(rows.join(F.broadcast(loads), first_seen).groupBy("build").agg(F.max("minute_utc")).collect())  # a row for each build
        spans = []
        for i, build in enumerate(builds):
            spans.append((i, newest or EPOCH, build.build_ts, build.run_id))
            newest = max(newest or EPOCH, added[i]) if i in added else newest
            marks.append(newest)
        spans = self.spark.createDataFrame(spans, "build int, after timestamp_ntz, model_built_ts_utc timestamp_ntz, run_id string")
        seen = rows.join(F.broadcast(spans), (F.col("load_ts_utc") <= F.col("model_built_ts_utc")) & (F.col("minute_utc") > F.col("after")))
        self.table.append_in_steps(facts_from_deltas(seen, ["model_built_ts_utc", "run_id", "build"]), "build", len(builds))
        return marks

    def read(self) -> DataFrame:
        return self.table.read().select(*INCREMENTAL_FACT_COLUMNS)


class IncrementalHealth:
    """Observed health maintained after each minute-facts build.

    First build: observed health over the whole facts target.  Later builds:
    mark = newest bucket start in the health target; facts with a minute after
    the mark are rolled up and rated, then upserted by bucket and feed.  With a
    ``lookback``, whole buckets are rated anew from that long before the mark.  A
    target stored at ``path`` by an earlier process is continued.
    """

    def __init__(self, spark: SparkSession, thresholds: DataFrame, path: str | None = None,
                 minutes: int = BUCKET_MINUTES, lookback: _dt.timedelta = _dt.timedelta(0)):
        self.lookback = lookback
        self.spark = spark
        self.thresholds = thresholds
        self.minutes = minutes
        self.table = KeyedTable(spark, path or new_work_path(spark, "health_observed_incremental"),
                                HEALTH_KEYS, "bucket_start_utc")
        self.built = self.table.exists()

    def run(self, build: Build, facts: "IncrementalFacts") -> None:
        if self.built:
            held = self.table.newest()
            mark = held or EPOCH
            if self.lookback:  # just before the start of a bucket, so that its first minute counts
                width = _dt.timedelta(minutes=self.minutes)
                mark -= -(-self.lookback // width) * width + _dt.timedelta(microseconds=1)
            src = facts.table.read_since(mark).select(*FACT_COLUMNS)
        else:
            src = facts.read().select(*FACT_COLUMNS)
        rows = hl.health_observed_from_rollup(bucket_rollup(src, self.minutes), self.thresholds,
                                              build.build_ts, build.run_id)
        if self.built:
            # new buckets start between the mark's and the newest fact's date
            # (collected instead while the target is still empty)
            newest = facts.table.newest()
            if held is None:
                dates = None
            elif newest is None or newest <= mark:
                dates = []
            else:
                dates = _dates_between(mark.date(), newest.date())
            self.table.upsert(rows, dates)
        else:
            self.table.write_all(rows)
            self.built = True

    def run_together(self, builds: Sequence[Build], facts: "IncrementalFacts", newest: Sequence[_dt.datetime | None]) -> None:
        """Run builds in order by one upsert, each over the facts up to its own ``newest`` minute.

        Of builds that rate the same bucket, the last one's rating stays.
        """
        if self.lookback:
            raise ValueError("builds that look back run one by one")
        mark = held = self.table.newest() if self.built else None
        spans = []
        for i, (build, upto) in enumerate(zip(builds, newest)):
            after = (mark or EPOCH) if self.built or i else None
            spans.append((i, build.build_ts, build.run_id, after, upto))
            if upto is not None and (after is None or upto > after):
                mark = bucket_start(upto, self.minutes)
        spans = self.spark.createDataFrame(spans, "build int, built timestamp_ntz, built_by string, after timestamp_ntz, upto timestamp_ntz")
        src = (facts.table.read_since(held or EPOCH) if self.built else facts.read()).select(*FACT_COLUMNS)
        src = src.join(F.broadcast(spans), (F.col("minute_utc") <= F.col("upto")) & (F.col("after").isNull() | (F.col("minute_utc") > F.col("after"))))
        rated = bucket_rollup(src.withColumn("by", F.struct("build", "built", "built_by")), self.minutes, ["by"])
        state = [c for c in rated.columns if c not in (*HEALTH_KEYS, "by")]
        last = rated.groupBy(*HEALTH_KEYS).agg(F.max_by(F.struct(*state), "by").alias("state"), F.max("by").alias("by"))
        rows = hl.health_observed_from_rollup(last.select(*HEALTH_KEYS, "state.*", "by"), self.thresholds, by=["by"]).withColumns({
            "model_built_ts_utc": F.col("by.built"), "run_id": F.col("by.built_by")}).drop("by")
        if not self.built:
            self.table.write_all(rows)
            self.built = True
        elif newest[-1] is not None and (held is None or newest[-1] > held):
            self.table.upsert(rows, None if held is None else _dates_between(held.date(), newest[-1].date()))

    def read(self) -> DataFrame:
        return self.table.read().select(*hl.OBSERVED_COLUMNS)


def replay_incremental(spark: SparkSession, canonical: DataFrame, schedule: DataFrame,
                       thresholds: DataFrame | None = None) -> tuple[IncrementalFacts, IncrementalHealth | None]:
    """Replay every incremental build: minute facts first, then health when
    ``thresholds`` is given."""
    deltas = persist_deltas(canonical)
    facts = IncrementalFacts(spark, deltas)
    health = IncrementalHealth(spark, thresholds) if thresholds is not None else None
    for _, due in itertools.groupby(schedule_of(schedule, "incremental"), key=lambda build: build.build_ts.date()):
        due = list(due)
        newest = facts.run_together(due)
        if health is not None:
            health.run_together(due, facts, newest)
    return facts, health


# ---------------------------------------------------------------- 48-hour rebuilds

def rebuild_bounds(build_ts: _dt.datetime, hours: int = REBUILD_HOURS) -> tuple[_dt.datetime, _dt.datetime]:
    hi = floor_minute(build_ts)
    return hi - _dt.timedelta(hours=hours), hi


class RebuiltFacts:
    """Minute facts whose last 48 hours are rebuilt at each scheduled rebuild."""

    def __init__(self, spark: SparkSession, deltas: DataFrame, path: str | None = None,
                 hours: int = REBUILD_HOURS):
        self.spark = spark
        self.deltas = deltas
        self.hours = hours
        self.table = KeyedTable(spark, path or new_work_path(spark, "minute_facts_rebuild"),
                                FACT_KEYS, "minute_utc")
        if not self.table.exists():  # a target stored by an earlier process is continued
            self.table.write_all(self._empty())

    def _empty(self) -> DataFrame:
        return facts_from_deltas(self.deltas.limit(0)).withColumn(
            "created_ts_utc", F.lit(None).cast("timestamp_ntz"))

    def run(self, build: Build) -> None:
        lo, hi = rebuild_bounds(build.build_ts, self.hours)
        rows = minutes_within(visible(self.deltas, build.build_ts), lo, hi)
        facts = facts_from_deltas(rows).withColumn("created_ts_utc", ntz_lit(build.build_ts))
        self.table.replace_window(facts, lo, hi)

    def read(self) -> DataFrame:
        return self.table.read().select(*REBUILD_FACT_COLUMNS)


class RebuiltHealth:
    """As-of health whose last 48 hours are rebuilt from the stored minute facts.

    The buckets end at the build's minute, or with ``align`` at the last multiple of
    the bucket width, so that builds at any time share one grid.  A target stored at
    ``path`` by an earlier process is continued.
    """

    def __init__(self, spark: SparkSession, thresholds: DataFrame, feeds: Sequence[str] = EXPECTED_FEEDS,
                 path: str | None = None, hours: int = REBUILD_HOURS, minutes: int = BUCKET_MINUTES, align: bool = False):
        self.align = align
        self.spark = spark
        self.thresholds = thresholds
        self.feeds = list(feeds)
        self.hours = hours
        self.minutes = minutes
        self.table = KeyedTable(spark, path or new_work_path(spark, "health_asof_rebuild"),
                                HEALTH_KEYS, "bucket_start_utc")
        self.started = self.table.exists()

    def run(self, build: Build, facts: DataFrame) -> None:
        now = build.build_ts
        if self.align:
            midnight = now.replace(hour=0, minute=0, second=0, microsecond=0)
            now -= (now - midnight) % _dt.timedelta(minutes=self.minutes)
        lo, hi = rebuild_bounds(now, self.hours)
        rows = hl.health_asof(self.spark, facts.select(*FACT_COLUMNS), self.thresholds, now,
                              self.feeds, self.hours, self.minutes, created_ts=build.build_ts)
        if not self.started:
            self.table.write_all(rows.limit(0))
            self.started = True
        self.table.replace_window(rows, lo, hi)

    def read(self) -> DataFrame:
        return self.table.read().select(*hl.ASOF_COLUMNS)


def replay_rebuilds(spark: SparkSession, canonical: DataFrame, schedule: DataFrame,
                    thresholds: DataFrame | None = None) -> tuple[RebuiltFacts, RebuiltHealth | None]:
    """Replay every rebuild: the minute-facts window first, then health from it."""
    deltas = persist_deltas(canonical)
    facts = RebuiltFacts(spark, deltas)
    health = RebuiltHealth(spark, thresholds) if thresholds is not None else None
    for build in schedule_of(schedule, "rebuild"):
        facts.run(build)
        if health is not None:
            health.run(build, facts.read())
    return facts, health


# ---------------------------------------------------------------- comparisons

def incremental_vs_full(incremental: DataFrame, full: DataFrame) -> DataFrame:
    """Minute facts that differ between an incremental target and a full build."""
    i = incremental.select(*FACT_KEYS, *[F.col(c).alias(f"inc_{c}") for c in FACT_COLUMNS[2:]])
    f = full.select(*FACT_KEYS, *[F.col(c).alias(f"full_{c}") for c in FACT_COLUMNS[2:]])
    both = i.join(f, on=FACT_KEYS, how="full_outer")
    in_i = F.col("inc_latest_fetch_ts_utc").isNotNull()
    in_f = F.col("full_latest_fetch_ts_utc").isNotNull()
    changed = ~(F.col("inc_latest_fetch_ts_utc").eqNullSafe(F.col("full_latest_fetch_ts_utc"))
                & F.col("inc_latest_source_ts_utc").eqNullSafe(F.col("full_latest_source_ts_utc"))
                & F.col("inc_seconds_ingestion_lag").eqNullSafe(F.col("full_seconds_ingestion_lag")))
    kind = (F.when(~in_i, F.lit("missing")).when(~in_f, F.lit("extra"))
            .when(changed, F.lit("changed")))
    out = both.withColumn("diff_kind", kind).where(F.col("diff_kind").isNotNull())
    return out.select(*FACT_KEYS, "inc_latest_fetch_ts_utc", "full_latest_fetch_ts_utc",
                      "inc_latest_source_ts_utc", "full_latest_source_ts_utc",
                      "inc_seconds_ingestion_lag", "full_seconds_ingestion_lag", "diff_kind")


def high_water_mark(target: DataFrame, column: str = "minute_utc") -> _dt.datetime:
    """Newest value of ``column`` in ``target`` over all feeds, 1970-01-01 if empty."""
    return _max_or_epoch(target, column)


def after_high_water_mark(rows: DataFrame, mark: _dt.datetime, column: str = "fetch_ts_utc") -> DataFrame:
    """Rows with a header time whose ``column`` cut to the minute is after ``mark``."""
    out = rows.where(F.col("source_header_ts_utc").isNotNull()
                     & (trunc_ntz("minute", column) > ntz_lit(mark)))
    return out.where(F.col("fetch_date") >= F.lit(mark.date())) if "fetch_date" in rows.columns else out


def rebuild_window(rows: DataFrame, now: _dt.datetime, hours: int = REBUILD_HOURS,
                   column: str = "fetch_ts_utc") -> DataFrame:
    """Rows with a header time and ``lo <= column < hi``, ``hi`` = ``now`` cut to the minute."""
    lo, hi = rebuild_bounds(now, hours)
    out = rows.where(F.col("source_header_ts_utc").isNotNull()
                     & (F.col(column) >= ntz_lit(lo)) & (F.col(column) < ntz_lit(hi)))
    if "fetch_date" in rows.columns:
        out = out.where(F.col("fetch_date").between(F.lit(lo.date()), F.lit(hi.date())))
    return out


# ---------------------------------------------------------------- the same results in DuckDB SQL
# Closed forms of the replays, used to test them.  With M_j the newest fetch
# minute among rows with a header loaded by incremental build j, the mark
# before build j is M_{j-1} (1970 when empty, minus infinity before the
# first build); minute m is last rebuilt by the last build whose mark is below
# m, from the rows loaded by that build, which also stamps it.  A rebuilt
# minute takes the rows loaded by the last rebuild whose window covers it.

def _canonical_base() -> str:
    from feedpulse.operators.canonical import AUDIT_PARSED_SQL
    return "WITH " + AUDIT_PARSED_SQL


_SECS = "date_diff('second', date_trunc('second', {a}), date_trunc('second', {b}))"

_HEADER_ROWS = """
hdr AS (SELECT date_trunc('minute', fetch_ts_utc) AS minute_utc, feed_type, fetch_ts_utc,
               source_header_ts_utc, load_ts_utc FROM canonical WHERE source_header_ts_utc IS NOT NULL)"""

INCREMENTAL_FACTS_CTE = _HEADER_ROWS + """,
inc_builds AS (SELECT build_id, build_ts, row_number() OVER (ORDER BY build_ts, build_id) AS j
               FROM build_schedule WHERE kind = 'incremental'),
seen AS (SELECT b.j, b.build_ts, max(h.minute_utc) AS newest
         FROM inc_builds b LEFT JOIN hdr h ON h.load_ts_utc <= b.build_ts GROUP BY 1, 2),
marks AS (SELECT b.j, b.build_id, b.build_ts,
                 CASE WHEN b.j = 1 THEN TIMESTAMP '0001-01-01 00:00:00'
                      ELSE coalesce(p.newest, TIMESTAMP '1970-01-01 00:00:00') END AS mark_before
          FROM inc_builds b LEFT JOIN seen p ON p.j = b.j - 1),
last_build AS (SELECT m.minute_utc, max(k.j) AS j FROM (SELECT DISTINCT minute_utc FROM hdr) m
               JOIN marks k ON k.mark_before < m.minute_utc GROUP BY 1),
cutoff AS (SELECT l.minute_utc, k.build_id, k.build_ts FROM last_build l JOIN marks k ON k.j = l.j),
inc_facts AS (
  SELECT h.minute_utc, h.feed_type, max(h.fetch_ts_utc) AS latest_fetch_ts_utc,
    max(h.source_header_ts_utc) AS latest_source_ts_utc,
    date_diff('second', date_trunc('second', max(h.source_header_ts_utc)),
              date_trunc('second', max(h.fetch_ts_utc))) AS seconds_ingestion_lag,
    any_value(c.build_ts) AS model_built_ts_utc, any_value('incremental-' || c.build_id) AS run_id
  FROM hdr h JOIN cutoff c ON c.minute_utc = h.minute_utc AND h.load_ts_utc <= c.build_ts
  GROUP BY 1, 2
)"""

MINUTE_FACTS_INCREMENTAL_SQL = _canonical_base() + "," + INCREMENTAL_FACTS_CTE + "\nSELECT * FROM inc_facts"

MINUTE_FACTS_REBUILD_48H_SQL = _canonical_base() + "," + _HEADER_ROWS + """,
rb AS (SELECT build_ts, date_trunc('minute', build_ts) AS hi,
              date_trunc('minute', build_ts) - INTERVAL 48 HOUR AS lo,
              row_number() OVER (ORDER BY build_ts, build_id) AS j
       FROM build_schedule WHERE kind = 'rebuild'),
last_cover AS (SELECT m.minute_utc, max(r.j) AS j FROM (SELECT DISTINCT minute_utc FROM hdr) m
               JOIN rb r ON m.minute_utc >= r.lo AND m.minute_utc < r.hi GROUP BY 1)
SELECT h.minute_utc, h.feed_type, max(h.fetch_ts_utc) AS latest_fetch_ts_utc,
  max(h.source_header_ts_utc) AS latest_source_ts_utc,
  date_diff('second', date_trunc('second', max(h.source_header_ts_utc)),
            date_trunc('second', max(h.fetch_ts_utc))) AS seconds_ingestion_lag,
  any_value(r.build_ts) AS created_ts_utc
FROM hdr h JOIN last_cover l ON l.minute_utc = h.minute_utc JOIN rb r ON r.j = l.j
WHERE h.load_ts_utc <= r.build_ts
GROUP BY 1, 2"""



def _incremental_health_sql() -> str:
    # Brute force over builds: the facts target after build j holds minute m
    # from the last build i <= j whose mark is below m.  The health target
    # always covers the buckets of every fact written so far (the first build
    # rates them all, each later one every fact after its mark), so its mark
    # before build j is the bucket of the newest fact after build j - 1.  A
    # bucket keeps what the last build that recomputed it wrote.
    from feedpulse.operators.health import _OBS_ISSUE, _OBS_STATUS, OBSERVED_CTE
    bucket = (f"date_trunc('hour', f.minute_utc) + to_minutes(CAST({BUCKET_MINUTES} * "
              f"floor(minute(f.minute_utc) / {BUCKET_MINUTES}) AS BIGINT))")
    return _canonical_base() + "," + INCREMENTAL_FACTS_CTE + f""",
fact_rows AS (SELECT b.j, m.minute_utc, max(k.j) AS i
              FROM marks b JOIN marks k ON k.j <= b.j
              JOIN (SELECT DISTINCT minute_utc FROM hdr) m ON k.mark_before < m.minute_utc
              GROUP BY 1, 2),
facts_at AS (SELECT r.j, h.minute_utc, h.feed_type, max(h.fetch_ts_utc) AS latest_fetch_ts_utc,
                    max(h.source_header_ts_utc) AS latest_source_ts_utc
             FROM fact_rows r JOIN marks k ON k.j = r.i
             JOIN hdr h ON h.minute_utc = r.minute_utc AND h.load_ts_utc <= k.build_ts
             GROUP BY 1, 2, 3),
hmarks AS (SELECT b.j, (SELECT max({bucket}) FROM facts_at f WHERE f.j = b.j - 1) AS hmark FROM marks b),
written AS (SELECT f.j, {bucket} AS bucket_start_utc, f.feed_type,
                   max(f.latest_fetch_ts_utc) AS latest_fetch_ts_utc,
                   max(f.latest_source_ts_utc) AS latest_source_ts_utc
            FROM facts_at f JOIN hmarks h ON h.j = f.j
            WHERE h.j = 1 OR f.minute_utc > coalesce(h.hmark, TIMESTAMP '1970-01-01 00:00:00')
            GROUP BY 1, 2, 3),
last_write AS (SELECT bucket_start_utc, feed_type, max(j) AS j FROM written GROUP BY 1, 2),
rollup AS (SELECT w.bucket_start_utc, w.bucket_start_utc + INTERVAL {BUCKET_MINUTES} MINUTE AS bucket_end_utc,
                  w.feed_type, w.latest_fetch_ts_utc, w.latest_source_ts_utc,
                  k.build_ts AS model_built_ts_utc, 'incremental-' || k.build_id AS run_id
           FROM written w JOIN last_write l USING (j, bucket_start_utc, feed_type) JOIN marks k ON k.j = w.j),
{OBSERVED_CTE.strip()}
SELECT bucket_start_utc, bucket_end_utc, feed_type, latest_fetch_ts_utc, latest_source_ts_utc,
  seconds_since_last_fetch, seconds_source_stale, seconds_ingestion_lag,
  max_ingestion_staleness_s, max_source_staleness_s, max_ingestion_lag_s,
  {_OBS_STATUS} AS health_status, {_OBS_ISSUE} AS primary_issue, model_built_ts_utc, run_id
FROM observed_metrics"""


HEALTH_OBSERVED_INCREMENTAL_SQL = _incremental_health_sql()

def _rebuilt_health_sql() -> str:
    # Brute force over builds: the facts target after rebuild j holds, for each
    # minute, the rows loaded by the last rebuild i <= j whose window covers it;
    # health at j is the as-of state over that target on j's spine; a row of
    # build j survives unless a later window covers its bucket start.
    from feedpulse.operators.health import _ASOF_ISSUE, _ASOF_STATUS
    feeds = ", ".join(f"('{f}')" for f in EXPECTED_FEEDS)
    n = REBUILD_HOURS * 60 // BUCKET_MINUTES
    return _canonical_base() + "," + _HEADER_ROWS + f""",
rb AS (SELECT build_ts, date_trunc('minute', build_ts) AS hi,
              date_trunc('minute', build_ts) - INTERVAL {REBUILD_HOURS} HOUR AS lo,
              row_number() OVER (ORDER BY build_ts, build_id) AS j
       FROM build_schedule WHERE kind = 'rebuild'),
mins AS (SELECT DISTINCT minute_utc FROM hdr),
cover AS (SELECT b.j, m.minute_utc, max(r.j) AS i
          FROM rb b JOIN rb r ON r.j <= b.j JOIN mins m ON m.minute_utc >= r.lo AND m.minute_utc < r.hi
          GROUP BY 1, 2),
facts_at AS (SELECT c.j, h.minute_utc, h.feed_type, max(h.fetch_ts_utc) AS latest_fetch_ts_utc,
                    max(h.source_header_ts_utc) AS latest_source_ts_utc
             FROM cover c JOIN rb r ON r.j = c.i
             JOIN hdr h ON h.minute_utc = c.minute_utc AND h.load_ts_utc <= r.build_ts
             GROUP BY 1, 2, 3),
spine AS (SELECT r.j, r.build_ts, r.lo + to_minutes({BUCKET_MINUTES} * t.i) AS bucket_start_utc,
                 r.lo + to_minutes({BUCKET_MINUTES} * t.i + {BUCKET_MINUTES}) AS bucket_end_utc
          FROM rb r, range({n}) t(i)),
expected_feeds AS (SELECT * FROM (VALUES {feeds}) v(feed_type)),
state AS (SELECT s.j, s.build_ts, s.bucket_start_utc, s.bucket_end_utc, f.feed_type,
                 max(m.latest_fetch_ts_utc) AS latest_fetch_ts_utc,
                 max(m.latest_source_ts_utc) AS latest_source_ts_utc
          FROM spine s CROSS JOIN expected_feeds f
          LEFT JOIN facts_at m ON m.j = s.j AND m.feed_type = f.feed_type AND m.minute_utc < s.bucket_end_utc
          GROUP BY 1, 2, 3, 4, 5 HAVING max(m.latest_fetch_ts_utc) IS NOT NULL),
metrics AS (SELECT s.*,
              {_SECS.format(a='latest_fetch_ts_utc', b='bucket_end_utc')} AS seconds_since_last_fetch,
              {_SECS.format(a='latest_source_ts_utc', b='bucket_end_utc')} AS seconds_source_stale,
              {_SECS.format(a='latest_source_ts_utc', b='latest_fetch_ts_utc')} AS seconds_ingestion_lag,
              t.max_ingestion_staleness_s, t.max_source_staleness_s, t.max_ingestion_lag_s
            FROM state s JOIN feed_thresholds t ON t.feed_type = s.feed_type)
SELECT bucket_start_utc, bucket_end_utc, feed_type, latest_fetch_ts_utc, latest_source_ts_utc,
  seconds_since_last_fetch, seconds_source_stale, seconds_ingestion_lag,
  {_ASOF_STATUS} AS health_status, {_ASOF_ISSUE} AS primary_issue, build_ts AS created_ts_utc
FROM metrics x
WHERE NOT EXISTS (SELECT 1 FROM rb r WHERE r.j > x.j AND x.bucket_start_utc >= r.lo AND x.bucket_start_utc < r.hi)"""


HEALTH_ASOF_REBUILD_48H_SQL = _rebuilt_health_sql()

def _diff_sql() -> str:
    from feedpulse.operators.facts import MINUTE_FACTS_CTE
    return _canonical_base() + "," + INCREMENTAL_FACTS_CTE + "," + MINUTE_FACTS_CTE + """
SELECT coalesce(i.minute_utc, f.minute_utc) AS minute_utc, coalesce(i.feed_type, f.feed_type) AS feed_type,
  i.latest_fetch_ts_utc AS inc_latest_fetch_ts_utc, f.latest_fetch_ts_utc AS full_latest_fetch_ts_utc,
  i.latest_source_ts_utc AS inc_latest_source_ts_utc, f.latest_source_ts_utc AS full_latest_source_ts_utc,
  i.seconds_ingestion_lag AS inc_seconds_ingestion_lag, f.seconds_ingestion_lag AS full_seconds_ingestion_lag,
  CASE WHEN i.minute_utc IS NULL THEN 'missing' WHEN f.minute_utc IS NULL THEN 'extra' ELSE 'changed' END AS diff_kind
FROM inc_facts i FULL OUTER JOIN facts f ON i.minute_utc = f.minute_utc AND i.feed_type = f.feed_type
WHERE i.minute_utc IS NULL OR f.minute_utc IS NULL
   OR i.latest_fetch_ts_utc IS DISTINCT FROM f.latest_fetch_ts_utc
   OR i.latest_source_ts_utc IS DISTINCT FROM f.latest_source_ts_utc
   OR i.seconds_ingestion_lag IS DISTINCT FROM f.seconds_ingestion_lag"""


INCREMENTAL_VS_REBUILD_DIFF_SQL = _diff_sql()

REBUILD_WINDOW_ROWS_SQL = _canonical_base() + """
SELECT feed_type, entity_id, fetch_ts_utc, source_header_ts_utc, load_ts, filename, file_row_number
FROM canonical WHERE source_header_ts_utc IS NOT NULL
  AND fetch_ts_utc >= TIMESTAMP '2025-03-04 00:00:00' AND fetch_ts_utc < TIMESTAMP '2025-03-06 00:00:00'"""

ROWS_AFTER_HIGH_WATER_MARK_SQL = _canonical_base() + """,
first_build AS (SELECT min(build_ts) AS b FROM build_schedule WHERE kind = 'incremental'),
mark AS (SELECT coalesce(max(date_trunc('minute', fetch_ts_utc)), TIMESTAMP '1970-01-01 00:00:00') AS m
         FROM canonical, first_build WHERE source_header_ts_utc IS NOT NULL AND load_ts_utc <= first_build.b)
SELECT feed_type, entity_id, fetch_ts_utc, source_header_ts_utc, load_ts, filename, file_row_number
FROM canonical, mark WHERE source_header_ts_utc IS NOT NULL AND date_trunc('minute', fetch_ts_utc) > mark.m"""
