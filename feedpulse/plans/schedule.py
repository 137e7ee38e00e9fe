"""Evaluate state "as seen by each scheduled build" without a loop.

A build at time ``T`` sees every audit line loaded at or before ``T``.  For
monotone state (maxima), the state at each build is a running maximum over
build order of what was loaded in each inter-build interval.  Three steps:

1. :func:`build_times` – the distinct build times, numbered ``k = 0, 1, ...``.
2. :func:`match_builds` – pair each (pre-aggregated) row with the builds at or
   after its time *inside its hour* plus the first build after that hour.  This
   is an equi-join on an hour key against a table of at most (builds + hours)
   rows, so each row meets only a handful of candidates.
3. :func:`carry_to_builds` – running maxima per key over build order, then one
   row per key and build from its first build on, emitted by expanding each
   state row over the builds until the next change (no product of keys and
   builds is ever formed beyond the result itself).

Only the build schedule – a control table – is ever ordered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.operators.joins import broadcast_if_small


def _hour(c) -> F.Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.date_trunc("hour", c).cast("timestamp_ntz")


def build_times(schedule: DataFrame, kinds: Sequence[str] | None = None) -> DataFrame:
    """Distinct build times with their order ``k`` (0-based)."""
    s = schedule
    if kinds:
        s = s.where(F.col("kind").isin(list(kinds)))
    times = s.select("build_ts").distinct()
    # the schedule is a control table: numbering it in one ordered task is fine
    return times.select("build_ts", (F.row_number().over(Window.orderBy("build_ts")) - 1).cast("bigint").alias("k"))


def _candidates(times: DataFrame) -> DataFrame:
    """``(hour_key, k, build_ts)``: the builds inside each hour, plus for every
    hour of the schedule's span the first build after that hour."""
    own = times.select(_hour("build_ts").alias("hour_key"), "k", "build_ts")
    span = times.agg(F.min(_hour("build_ts")).alias("lo"), F.max(_hour("build_ts")).alias("hi"))
    hours = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_key"))
    # first build at or after the end of each hour
    marks = hours.select(F.col("hour_key"), F.lit(None).cast("bigint").alias("k"),
                         F.lit(None).cast("timestamp_ntz").alias("build_ts"),
                         F.timestamp_add("HOUR", F.lit(1), F.col("hour_key")).alias("_t"),
                         F.lit(1).alias("_is_mark"))
    pts = times.select(F.lit(None).cast("timestamp_ntz").alias("hour_key"), "k", "build_ts",
                       F.col("build_ts").alias("_t"), F.lit(0).alias("_is_mark"))
    following = (Window.orderBy(F.col("_t"), F.col("_is_mark").desc())
                 .rowsBetween(Window.currentRow, Window.unboundedFollowing))
    nxt = pts.unionByName(marks).select(
        "hour_key", "_is_mark",
        F.min(F.when(F.col("_is_mark") == 0, F.struct("build_ts", "k"))).over(following).alias("_next"))
    after = nxt.where((F.col("_is_mark") == 1) & F.col("_next").isNotNull()).select(
        "hour_key", F.col("_next.k").alias("k"), F.col("_next.build_ts").alias("build_ts"))
    return own.unionByName(after)


def match_builds(rows: DataFrame, ts: str, times: DataFrame) -> DataFrame:
    """Pair each row with candidate builds (``k``, ``build_ts``) whose time is
    at or after ``rows[ts]``; the first such build is always among them.
    Rows loaded after the last build get no pair."""
    first_hour = times.agg(F.min(_hour("build_ts"))).first()[0]
    if first_hour is None:
        return rows.withColumn("k", F.lit(None).cast("bigint")).withColumn(
            "build_ts", F.lit(None).cast("timestamp_ntz")).limit(0)
    cand = broadcast_if_small(_candidates(times).withColumnRenamed("hour_key", "_ck"))
    # rows older than the first build's hour all belong to the first build
    keyed = rows.withColumn("_rk", F.greatest(_hour(ts), F.lit(first_hour).cast("timestamp_ntz")))
    return (
        keyed.join(cand, keyed["_rk"] == cand["_ck"], "inner")
        .where(F.col("build_ts") >= F.col(ts))
        .drop("_rk", "_ck")
    )


def carry_to_builds(state: DataFrame, keys: Sequence[str], values: Sequence[str],
                    times: DataFrame) -> DataFrame:
    """Running maxima of ``values`` per ``keys`` over build order, one row per
    key and build from the key's first build on.

    ``state`` holds ``keys, k, values`` (several rows per ``k`` are fine).
    """
    keys = list(keys)
    per_k = state.groupBy(*keys, "k").agg(*[F.max(v).alias(v) for v in values])
    # per key, the rows are builds with new loads: bounded by the schedule length
    w = Window.partitionBy(*keys).orderBy("k")
    running = per_k.select(
        *keys, "k",
        *[F.max(v).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias(v) for v in values],
        F.lead("k").over(w).alias("_next_k"),
    )
    n_times = times.agg(F.max("k")).first()[0]
    upto = F.coalesce(F.col("_next_k") - 1, F.lit(n_times).cast("bigint"))
    spread = running.select(*keys, *values, F.explode(F.sequence(F.col("k"), upto)).alias("k"))
    return spread.join(broadcast_if_small(times), on="k", how="inner")
