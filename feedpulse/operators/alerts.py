"""Service alerts over time, from snapshots that repeat them again and again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.operators.payloads import text_at
from feedpulse.operators.sequence import with_previous, with_running_count


def alert_contents(canonical: DataFrame) -> DataFrame:
    """One row per alert and snapshot with what the alert said: a digest of its payload, effect and header text.

    If a snapshot lists an alert more than once, the last file, line and load counts.  The
    digest is of the payload as a JSON value: Spark writes a ``VARIANT``'s members in the order of
    their names, whatever the writer's order, spacing and escapes were.
    """
    line = F.try_parse_json("raw")
    rows = canonical.where("entity_id <> ''").withColumn("line", line)
    payload = F.coalesce(F.to_json(F.try_variant_get("line", "$.payload", "variant")), F.lit("null"))
    said = F.struct(F.md5(payload).alias("digest"), text_at(F.col("line"), "payload.alert.effect").alias("effect"),
                    text_at(F.col("line"), "payload.alert.header_text.translation[0].text").alias("header_text"))
    age = F.struct("filename", "file_row_number", "load_ts")
    return rows.groupBy("entity_id", "fetch_ts_utc").agg(F.max_by(said, age).alias("said")).select("entity_id", "fetch_ts_utc", "said.*")


def alert_history(canonical: DataFrame) -> DataFrame:
    """One row per version of an alert: the snapshots in a row that showed it with the same content, and how that ended.

    A version ends ``revised`` if the next snapshot shows the alert with other content, and
    ``withdrawn`` if it does not show it.  Ordered scans are split by hour, so neither an alert
    that stays for years nor the list of all snapshots is ordered in one task.
    """
    snapshots = with_previous(canonical.select("fetch_ts_utc").distinct(), [], "fetch_ts_utc", ["fetch_ts_utc"])
    before = snapshots.select("fetch_ts_utc", F.col("prev_fetch_ts_utc").alias("snapshot_before"))
    shown = with_previous(alert_contents(canonical), ["entity_id"], "fetch_ts_utc", ["fetch_ts_utc", "digest"]).join(before, "fetch_ts_utc")
    same = F.col("prev_fetch_ts_utc").eqNullSafe(F.col("snapshot_before")) & F.col("prev_digest").eqNullSafe(F.col("digest"))
    counted = with_running_count(shown.withColumn("begins", ~same), ["entity_id"], "fetch_ts_utc", "begins", out="version")
    versions = counted.groupBy("entity_id", "version").agg(
        F.min("fetch_ts_utc").alias("first_seen_utc"), F.max("fetch_ts_utc").alias("last_seen_utc"), F.count(F.lit(1)).alias("snapshots"),
        F.first("effect").alias("effect"), F.first("header_text").alias("header_text"))
    after = snapshots.where("prev_fetch_ts_utc IS NOT NULL").select(
        F.col("prev_fetch_ts_utc").alias("last_seen_utc"), F.col("fetch_ts_utc").alias("next_snapshot_utc"))
    following = F.lead("first_seen_utc").over(Window.partitionBy("entity_id").orderBy("version"))
    ending = F.when(following == F.col("next_snapshot_utc"), "revised").when(F.col("next_snapshot_utc").isNotNull(), "withdrawn")
    return versions.join(after, "last_seen_utc", "left").select(
        "entity_id", "version", "first_seen_utc", "last_seen_utc", "snapshots", "next_snapshot_utc", ending.alias("ending"),
        "effect", "header_text")
