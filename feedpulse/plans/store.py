"""Persisted tables in the session's shared work folder.

:func:`persist` writes a DataFrame as Parquet and returns the table read back,
cutting the lineage so later jobs scan stored columns (with predicate pushdown
and partition pruning) instead of recomputing the plan.  A lost executor then
costs a re-read, not a recomputation from raw input.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from feedpulse.session import new_work_path

_LOCK = threading.Lock()
_MEMO: dict[tuple, DataFrame] = {}


def persist(df: DataFrame, name: str, partition_by: Sequence[str] = (), path: str | None = None) -> DataFrame:
    """Write ``df`` to a fresh path (or ``path``) and return it read back."""
    spark = df.sparkSession
    target = path or new_work_path(spark, name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    # read back with the written schema so partition columns keep their types
    return spark.read.schema(df.schema).parquet(target)


def fingerprint(spark: SparkSession, path: str) -> tuple:
    """Size and modification times of an input and its direct children, and the
    number and total size of all files below it, to tell its versions apart.

    The file system adds the files up itself, so nothing is listed here but the
    top level.  Only a file replaced deep inside by one of equal size goes unseen.
    An input that cannot be looked at counts as new each time.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    try:
        fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        entries = [fs.getFileStatus(p), *fs.listStatus(p)]
        below = fs.getContentSummary(p)
        return (below.getFileCount(), below.getLength(),
                *sorted((e.getPath().getName(), e.getLen(), e.getModificationTime()) for e in entries))
    except Py4JJavaError:
        return (uuid.uuid4().hex,)


def persisted_once(spark: SparkSession, key: tuple, source_path: str,
                   build: Callable[[], DataFrame]) -> DataFrame:
    """Persist ``build()`` once per session, source path and source version."""
    memo_key = (spark.sparkContext.applicationId, key, source_path, fingerprint(spark, source_path))
    with _LOCK:
        hit = _MEMO.get(memo_key)
    if hit is not None:
        return hit
    df = build()
    with _LOCK:
        _MEMO[memo_key] = df
    return df
