"""Intermediate tables, and links joined into groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.session import new_work_path, run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    What follows starts from files that all executors can read, so that a lost
    executor never costs the work before this point.
    """
    return stored_at(df, name)[0]


def stored_at(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """As :func:`stored`, with the table's path for :func:`remove_stored`."""
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def remove_stored(spark: SparkSession, path: str) -> None:
    """Remove a table that :func:`stored_at` wrote in this run and that nothing reads any more."""
    if not path.startswith(run_dir(spark)):
        raise ValueError(f"not written by this run: {path}")
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def smallest_reachable(links: DataFrame) -> DataFrame:
    """Rows ``node, root``: every linked node and the smallest node that it reaches.

    ``links`` has two columns of one orderable type, one undirected link a row.
    Alternates two steps until nothing changes: link each node's larger
    neighbours to its smallest neighbour, then each node and its smaller
    neighbours to the smallest of them.  Both keep what is connected, and the
    rounds needed grow with the logarithm of the longest chain.  A node with very
    many links is pre-aggregated to its minimum before the shuffle.
    """
    a, b = links.columns
    edges = stored(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
                   .where("node <> root").distinct(), "links")
    state = None
    while True:
        found = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first()
        if found == state or found[0] == 0:
            return edges
        state = found
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("least"))
        large = (both.join(least, "node").where("root > node")
                 .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())
        large = stored(large, "links")
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node")
        small = (small.select(F.col("root").alias("node"), F.col("least").alias("root"))
                 .unionByName(small.select("node", F.col("least").alias("root"))).where("node <> root").distinct())
        edges = stored(small, "links")
