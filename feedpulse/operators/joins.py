"""Join helpers for small dimension tables (limits, feed lists).

A side is broadcast only after counting it against a row bound; a larger
side falls back to a shuffle join chosen by Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Limits and feed lists hold one row per feed; a few thousand rows still broadcast cheaply.
SMALL_TABLE_ROWS = 10_000


def broadcast_if_small(df: DataFrame, max_rows: int = SMALL_TABLE_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The rows are counted each time, since a table may have grown.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def feed_key(c: Column | str) -> Column:
    """Normalised join key: spaces trimmed (tabs kept), lower case."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(c))


def join_thresholds_exact(df: DataFrame, thresholds: DataFrame, how: str = "inner") -> DataFrame:
    """Equi-join on the exact feed name; each matching limits row gives a row."""
    t = broadcast_if_small(thresholds.select(
        "feed_type", "max_ingestion_staleness_s", "max_source_staleness_s", "max_ingestion_lag_s"))
    return df.join(t, on="feed_type", how=how)


def join_thresholds_normalized(df: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Left join on trimmed, lower-cased names; the left side keeps its spelling."""
    t = thresholds.select(
        feed_key("feed_type").alias("_thr_key"),
        "max_ingestion_staleness_s", "max_source_staleness_s", "max_ingestion_lag_s")
    t = broadcast_if_small(t)
    left = df.withColumn("_feed_key", feed_key("feed_type"))
    return left.join(t, left["_feed_key"] == t["_thr_key"], "left").drop("_feed_key", "_thr_key")


def strictest_limits(thresholds: DataFrame) -> DataFrame:
    """One row per feed name: the smallest value of each limit; a limit that is null in all rows stays null."""
    limits = [c for c in thresholds.columns if c != "feed_type"]
    return thresholds.groupBy("feed_type").agg(*[F.min(c).alias(c) for c in limits])
