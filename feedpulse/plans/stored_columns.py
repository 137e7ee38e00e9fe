"""Changes of a table's columns that leave its files as they are.

Each column of the table is held by one or more columns of its files.  A column that is added
or gets another type is written under a name that no file has used, and is missing, so null,
in the files before.  A value is the first that is not null, from the newest name to the
oldest, cast to the column's type.  A column that is dropped is no longer read, and if one
of its name is added later, the old values don't come back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.plans.published import Versions


class StoredColumns:
    """The columns of a table: for each, its fields in the files, newest first; and all names used in files."""

    def __init__(self, fields: dict[str, list[T.StructField]], used: Sequence[str]) -> None:
        self.fields, self.used = fields, list(used)

    @classmethod
    def of(cls, schema: T.StructType) -> StoredColumns:
        """Columns that the files hold under their own names."""
        return cls({f.name: [f] for f in schema.fields}, [f.name.lower() for f in schema.fields])

    @classmethod
    def latest(cls, spark: SparkSession, path: str) -> StoredColumns | None:
        """The columns last published at ``path``, None if there are none."""
        state = Versions(spark, path).latest()
        return state and cls({name: [T.StructField.fromJson(f) for f in fields] for name, fields in state["columns"]}, state["used"])

    def publish(self, spark: SparkSession, path: str) -> None:
        Versions(spark, path).publish({
            "columns": [[name, [f.jsonValue() for f in fields]] for name, fields in self.fields.items()], "used": self.used})

    def changed_to(self, schema: T.StructType) -> StoredColumns:
        """These columns after the table's schema became ``schema``."""
        fields, used = {}, list(self.used)
        for field in schema.fields:
            held = self.fields.get(field.name, [])
            if not held or held[0].dataType != field.dataType:
                name = field.name if field.name.lower() not in used else f"{field.name}~{len(used)}"
                used.append(name.lower())
                held = [T.StructField(name, field.dataType), *held]
            fields[field.name] = held
        return StoredColumns(fields, used)

    def read(self, spark: SparkSession, path: str, partition: T.StructField) -> DataFrame:
        """The table's rows from its files, with its partition column last."""
        files = spark.read.schema(T.StructType([*(f for held in self.fields.values() for f in held), partition])).parquet(path)
        return files.select(*[F.coalesce(*[F.col(f"`{f.name}`").cast(held[0].dataType) for f in held]).alias(name)
                              for name, held in self.fields.items()], partition.name)

    def as_stored(self, rows: DataFrame) -> DataFrame:
        """Rows of the table with the names that files have now; other columns stay."""
        return rows.withColumnsRenamed({name: held[0].name for name, held in self.fields.items()})
