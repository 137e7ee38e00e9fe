"""Ordered scans over long per-key sequences without a single hot task.

Comparing each row with the previous one of its key (gaps between fetches,
runs of a frozen header time) needs an ordered window.  A window partitioned
by the key alone puts a whole feed in one task, so these helpers partition by
``(key, time block)`` instead and stitch the blocks together through a small
per-block summary table (one row per key and block):

* :func:`with_previous` – the previous row's values, across block boundaries.
* :func:`with_running_count` – a running count of flagged rows (a distributed
  prefix sum: in-block running sums plus the sum of all earlier blocks).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def time_block(c: str | Column, unit: str = "hour") -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.date_trunc(unit, c).cast("timestamp_ntz")


def with_previous(df: DataFrame, keys: Sequence[str], order: str, values: Sequence[str],
                  block_unit: str = "hour", prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<value>`` columns: the values of the previous row in ``order``
    within ``keys`` (null for the first row).  ``order`` must be unique per key."""
    keys = list(keys)
    blk = "_blk"
    rows = df.withColumn(blk, time_block(order, block_unit))
    in_block = Window.partitionBy(*keys, blk).orderBy(order)
    rows = rows.withColumn("_rn", F.row_number().over(in_block))
    for v in values:
        rows = rows.withColumn(f"_lag_{v}", F.lag(v).over(in_block))
    last = rows.groupBy(*keys, blk).agg(
        F.max_by(F.struct(*[F.col(v).alias(v) for v in values]), F.col(order)).alias("_last"))
    by_block = Window.partitionBy(*keys).orderBy(blk)
    last = last.select(*keys, blk, F.lag("_last").over(by_block).alias("_prev_last"))
    out = rows.join(last, on=[*keys, blk], how="left")
    for v in values:
        out = out.withColumn(
            f"{prefix}{v}",
            F.when(F.col("_rn") == 1, F.col("_prev_last")[v]).otherwise(F.col(f"_lag_{v}")))
    return out.drop(blk, "_rn", "_prev_last", *[f"_lag_{v}" for v in values])


def with_running_count(df: DataFrame, keys: Sequence[str], order: str, flag: str,
                       out: str = "run_id", block_unit: str = "hour") -> DataFrame:
    """Add ``out`` = number of rows with ``flag`` true up to and including this
    row, in ``order`` within ``keys``."""
    keys = list(keys)
    blk = "_blk"
    rows = df.withColumn(blk, time_block(order, block_unit)).withColumn(
        "_f", F.col(flag).cast("bigint"))
    in_block = (Window.partitionBy(*keys, blk).orderBy(order)
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("_in", F.sum("_f").over(in_block))
    totals = rows.groupBy(*keys, blk).agg(F.sum("_f").alias("_tot"))
    earlier = (Window.partitionBy(*keys).orderBy(blk)
               .rowsBetween(Window.unboundedPreceding, -1))
    totals = totals.select(*keys, blk, F.coalesce(F.sum("_tot").over(earlier), F.lit(0)).alias("_off"))
    res = rows.join(totals, on=[*keys, blk], how="left")
    return res.withColumn(out, F.col("_in") + F.col("_off")).drop(blk, "_f", "_in", "_off")
