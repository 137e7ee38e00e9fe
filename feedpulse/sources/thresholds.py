"""Per-feed health limits, held as data.

The limits table has one row per configured feed:
``feed_type, max_ingestion_staleness_s, max_source_staleness_s, max_ingestion_lag_s``
(seconds, ``BIGINT``).  Nothing forces one row per feed; duplicate rows are kept
and multiply joined rows, as a plain join would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.config import DEFAULT_LIMITS

SCHEMA = T.StructType([
    T.StructField("feed_type", T.StringType()),
    T.StructField("max_ingestion_staleness_s", T.LongType()),
    T.StructField("max_source_staleness_s", T.LongType()),
    T.StructField("max_ingestion_lag_s", T.LongType()),
])

CSV_HEADER = "feed_type,max_ingestion_staleness_s,max_source_staleness_s,max_ingestion_lag_s"


def default_thresholds(spark: SparkSession) -> DataFrame:
    """The three configured feeds and their limits as an inline relation."""
    rows = [(feed, *limits) for feed, limits in DEFAULT_LIMITS.items()]
    return spark.createDataFrame(rows, SCHEMA)


def thresholds_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headered limits CSV.

    Columns are matched by their names in the header, in any order.  The feed
    name is kept exactly as written (no trimming of spaces, case unchanged) and
    empty limit fields become null.
    """
    text = (
        spark.read
        .option("header", "true")
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", "")
        .option("emptyValue", "")
        .csv(path)
    )
    return text.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMA.fields])


def write_thresholds_csv(limits: DataFrame, path: str) -> None:
    """Write a limits table as a single headered CSV with empty fields for nulls."""
    (
        limits.select(*[f.name for f in SCHEMA.fields])
        .coalesce(1)
        .write.mode("overwrite")
        .option("header", "true")
        .option("nullValue", "")
        .option("emptyValue", "\"\"")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("quoteAll", "false")
        .csv(path)
    )
