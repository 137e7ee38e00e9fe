"""Parsed audit lines, kept between sessions.

Parsing the audit log costs more than any report on it, so its canonical rows and its
quarantine are stored once.  Each version of the stored table lists the loads it consists
of, and the source files that each load parsed, with their sizes and times.  To bring it up to
date, only files that no load holds are parsed; they form a new load.  If a file has
changed or gone, the load that held it is left out and its other files are parsed again.

A load is partitioned by ``quarantined`` and ``fetch_date``, so reports on a few days read
those.  Source files are listed on Spark's driver, as Spark itself does to read them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.operators.canonical import parse_audit_lines
from feedpulse.plans.published import Versions

#: To be raised when lines are parsed differently, so that tables stored before are not used.
FORMAT = 1

#: Files that a task writes at once, and the bytes that each holds in memory before it writes them.
OPEN_FILES = 8
ROW_GROUP_BYTES = 32 << 20
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def stored_name(source: str) -> str:
    """A folder name for the parsed lines of a source."""
    return f"parsed-{FORMAT}-{hashlib.sha256(source.encode()).hexdigest()[:24]}"


class ParsedLog:
    """The parsed lines of the Parquet files at ``source``, stored at ``path``.

    ``read`` turns a list of files into raw lines; it can also spread them over tasks.
    """

    def __init__(self, spark: SparkSession, source: str, path: str, read: Callable[[list[str]], DataFrame]) -> None:
        self.spark, self.source, self.read_raw = spark, source, read
        self.versions = Versions(spark, path)

    def _files(self) -> dict[str, list[int]]:
        """Size and modification time of each source file."""
        path = self.versions.jvm.org.apache.hadoop.fs.Path(self.source)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        found, out = fs.listFiles(path, True), {}
        root = fs.makeQualified(path).toString()
        while found.hasNext():
            file = found.next()
            name = file.getPath().toString()
            if not any(part.startswith(("_", ".")) for part in name[len(root):].split("/")):
                out[name] = [file.getLen(), file.getModificationTime()]
        return out

    def refresh(self) -> int:
        """Parse source files that are new or have changed; returns how many."""
        files = self._files()
        loads = [x for x in (self.versions.latest() or {"loads": []})["loads"]
                 if all(files.get(name) == seen for name, seen in x["files"].items())]
        new = {name: seen for name, seen in files.items() if not any(name in x["files"] for x in loads)}
        if new:
            folder = self.versions.new_folder()
            parsed = parse_audit_lines(self.read_raw(sorted(new))).withColumns({
                "quarantined": F.col("reason").isNotNull(), "fetch_date": F.to_date("fetch_ts_utc")})
            self._write(parsed, f"{self.versions.path}/{folder}")
            loads.append({"folder": folder, "files": new})
        if new or loads != (self.versions.latest() or {"loads": []})["loads"]:
            self.versions.publish({"loads": loads})
        return len(new)

    def _write(self, parsed: DataFrame, path: str) -> None:
        """Store parsed lines, with a file open for each day of a task instead of sorting its lines by day.

        Lines come in rough load order, so a task has few days; beyond ``OPEN_FILES`` it sorts the rest.
        """
        before = self.spark.conf.get(_OPEN_FILES_SETTING)
        self.spark.conf.set(_OPEN_FILES_SETTING, str(OPEN_FILES))
        try:
            parsed.write.option("parquet.block.size", ROW_GROUP_BYTES).partitionBy("quarantined", "fetch_date").parquet(path)
        finally:
            self.spark.conf.set(_OPEN_FILES_SETTING, before)

    def read(self) -> DataFrame:
        """All parsed lines of the latest version, good and bad."""
        schema = parse_audit_lines(self.read_raw([])).withColumns({
            "quarantined": F.lit(True), "fetch_date": F.lit(None).cast("date")}).schema
        loads = (self.versions.latest() or {"loads": []})["loads"]
        if not loads:
            return self.spark.createDataFrame([], schema)
        # one scan for each load, since each has partitions of its own
        parts = [self.spark.read.schema(schema).parquet(f"{self.versions.path}/{x['folder']}") for x in loads]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out
