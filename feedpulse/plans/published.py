"""Stored tables that change in one step and outlive the process.

A table's folder has its data below ``data`` and one small file for each version below
``versions``, which lists the data folders that the version consists of.  A change
writes new data folders first and then its version file, under another name that is renamed
last.  Readers take the latest version: they see a change whole or not at all, and a
writer that fails midway leaves the version before it as it was.  Data folders are never
changed once written, so a reader that has begun is not disturbed either.

A table has one writer at a time.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class Versions:
    """The numbered states of a table, each a JSON object."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path.rstrip("/")
        self.jvm = spark.sparkContext._jvm
        self.folder = self.jvm.org.apache.hadoop.fs.Path(f"{self.path}/versions")
        self.fs = self.folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _numbers(self) -> list[int]:
        if not self.fs.exists(self.folder):
            return []
        names = [s.getPath().getName() for s in self.fs.listStatus(self.folder)]
        return sorted(int(n[:-len(".json")]) for n in names if n.endswith(".json") and n[:-len(".json")].isdigit())

    def latest(self) -> dict[str, Any] | None:
        """The newest state, None before the first."""
        numbers = self._numbers()
        if not numbers:
            return None
        file = self.fs.open(self.jvm.org.apache.hadoop.fs.Path(self.folder, f"{numbers[-1]:09d}.json"))
        try:
            return json.loads(self.jvm.org.apache.commons.io.IOUtils.toString(file, "UTF-8"))
        finally:
            file.close()

    def publish(self, *states: dict[str, Any]) -> None:
        """Make each of ``states`` the newest, one after another."""
        path = self.jvm.org.apache.hadoop.fs.Path
        for number, state in enumerate(states, (self._numbers() or [0])[-1] + 1):
            draft = path(self.folder, f"draft-{uuid.uuid4().hex}")
            file = self.fs.create(draft)
            file.write(json.dumps(state).encode())
            file.close()
            if not self.fs.rename(draft, path(self.folder, f"{number:09d}.json")):
                raise RuntimeError(f"version {number} of {self.path} could not be published")

    def new_folder(self) -> str:
        """A path for new data, relative to the table's."""
        return f"data/{uuid.uuid4().hex}"


class PublishedTable:
    """Rows with a date column, of which each change replaces whole dates."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, date_col: str) -> None:
        self.spark, self.schema, self.date_col = spark, schema, date_col
        self.versions = Versions(spark, path)

    def state(self) -> dict[str, Any]:
        """``dates``, the data folder of each, and ``note``, which the last writer left."""
        return self.versions.latest() or {"dates": {}, "note": None}

    def read(self, first: _dt.date | None = None, last: _dt.date | None = None, state: dict[str, Any] | None = None) -> DataFrame:
        """The rows of the latest version, or of ``state``, of the dates from ``first`` to ``last`` only if given."""
        dates = (state or self.state())["dates"]
        kept = [d for d in dates if (not first or d >= first.isoformat()) and (not last or d <= last.isoformat())]
        if not kept:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.versions.path}/{dates[d]}/day={d}" for d in sorted(kept)])

    def replace_dates(self, rows: DataFrame, note: Any = None) -> None:
        """Publish a version in which ``rows`` are all rows of their dates, and other dates are as before."""
        folder = self.versions.new_folder()
        self._dated(rows).write.partitionBy("day").parquet(f"{self.versions.path}/{folder}")
        self._publish([(folder, note)])

    def replace_dates_in_steps(self, rows: DataFrame, notes: Sequence[Any]) -> None:
        """Publish a version for each note, with the rows whose ``step`` is the note's place in the list.

        All rows are written by one job.
        """
        folder = self.versions.new_folder()
        self._dated(rows, "step").write.partitionBy("step", "day").parquet(f"{self.versions.path}/{folder}")
        self._publish([(f"{folder}/step={step}", note) for step, note in enumerate(notes)])

    def _dated(self, rows: DataFrame, *others: str) -> DataFrame:
        return rows.select(*self.schema.names, *others).withColumn("day", F.col(self.date_col).cast("date"))

    def _publish(self, changes: Sequence[tuple[str, Any]]) -> None:
        """Publish a version for each folder of new dates and its note."""
        dates, states = self.state()["dates"], []
        for folder, note in changes:
            path = self.versions.jvm.org.apache.hadoop.fs.Path(f"{self.versions.path}/{folder}")
            names = [s.getPath().getName() for s in self.versions.fs.listStatus(path)] if self.versions.fs.exists(path) else []
            dates = dates | {n[len("day="):]: folder for n in names if n.startswith("day=")}
            states.append({"dates": dates, "note": note})
        self.versions.publish(*states)
