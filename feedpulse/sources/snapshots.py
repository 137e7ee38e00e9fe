"""Decode polled GTFS-Realtime snapshots on the executors.

Spark has no built-in protobuf reader here, so the decode is the one step that
runs Python in tasks: ``mapInArrow`` hands each task Arrow batches of
snapshots, the batch is decoded with the compiled ``FeedMessage`` class, and
one output row per fetch comes back as Arrow.  Everything after the decode –
exploding entities, keys, outcomes, run status, writing – is plain Spark.

A fetch *decodes* when it has no ``fetch_error`` and its body parses as a
``FeedMessage``; an empty body is a valid message with no entities.  A failure
is recorded on its own row and never stops the other fetches.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENTITY = T.StructType([
    T.StructField("entity_id", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("line", T.StringType()),
])

DECODED = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("run_ts", T.StringType()),
    T.StructField("feed_type", T.StringType()),
    T.StructField("fetch_error", T.StringType()),
    T.StructField("decode_error", T.StringType()),
    T.StructField("header_ts", T.LongType()),
    T.StructField("pb_bytes", T.LongType()),
    T.StructField("entity_count", T.LongType()),
    T.StructField("entities", T.ArrayType(ENTITY)),
])


#: Characters of decoded text after which a task hands on what it has, so that its memory doesn't grow with its share of the fetches.
BATCH_CHARS = 8 << 20
#: Bodies taken out of an Arrow batch at a time.
_BODIES = 32
_MOST_ROWS = 10_000


def _decode_batches(batches: Iterator, include_entities: bool, batch_chars: int = BATCH_CHARS) -> Iterator:
    import json

    import pyarrow as pa
    from google.protobuf.json_format import MessageToDict

    from feedpulse.sources.gtfs_realtime import feed_message_class

    feed_message = feed_message_class()
    schema = pa.schema([
        ("fetch_id", pa.int64()), ("run_ts", pa.string()), ("feed_type", pa.string()),
        ("fetch_error", pa.string()), ("decode_error", pa.string()), ("header_ts", pa.int64()),
        ("pb_bytes", pa.int64()), ("entity_count", pa.int64()),
        ("entities", pa.list_(pa.struct([("entity_id", pa.string()), ("payload", pa.string()),
                                         ("line", pa.string())]))),
    ])
    out, chars = {name: [] for name in schema.names}, 0
    for cols in (batch.slice(first, _BODIES).to_pydict() for batch in batches for first in range(0, batch.num_rows, _BODIES)):
        for fetch_id, run_ts, feed_type, body, fetch_error in zip(
                cols["fetch_id"], cols["run_ts"], cols["feed_type"], cols["body"], cols["fetch_error"]):
            decode_error = header_ts = pb_bytes = count = None
            entities = None
            if fetch_error is None:
                try:
                    if body is None:
                        raise ValueError("no response body")
                    msg = feed_message()
                    msg.ParseFromString(bytes(body))
                    ts = int(msg.header.timestamp) if msg.HasField("header") else 0
                    header_ts = ts if 0 < ts < 1 << 63 else None  # the field is unsigned; beyond a long is no time
                    pb_bytes = len(body)
                    count = len(msg.entity)
                    if include_entities:
                        entities = []
                        for ent in msg.entity:
                            payload = MessageToDict(ent, preserving_proto_field_name=True)
                            record = {"fetch_ts": run_ts, "feed_type": feed_type,
                                      "source_header_ts": header_ts, "entity_id": ent.id,
                                      "payload": payload}
                            entities.append({"entity_id": ent.id, "payload": json.dumps(payload),
                                             "line": json.dumps(record)})
                except Exception as exc:  # any parse failure isolates this fetch only
                    decode_error = f"{type(exc).__name__}: {exc}"
                    header_ts = pb_bytes = count = entities = None
            out["fetch_id"].append(fetch_id)
            out["run_ts"].append(run_ts)
            out["feed_type"].append(feed_type)
            out["fetch_error"].append(fetch_error)
            out["decode_error"].append(decode_error)
            out["header_ts"].append(header_ts)
            out["pb_bytes"].append(pb_bytes)
            out["entity_count"].append(count)
            out["entities"].append(entities)
            chars += sum(len(e["payload"]) + len(e["line"]) for e in entities or ())
            if chars >= batch_chars or len(out["fetch_id"]) >= _MOST_ROWS:
                yield pa.RecordBatch.from_pydict(out, schema=schema)
                out, chars = {name: [] for name in schema.names}, 0
    if out["fetch_id"]:
        yield pa.RecordBatch.from_pydict(out, schema=schema)


def decode_snapshots(snapshots: DataFrame, include_entities: bool = True) -> DataFrame:
    """One row per fetch: errors, header time, body size and (optionally) the
    entities as ``(entity_id, payload JSON, audit line JSON)`` in message order."""
    from feedpulse.session import ship_package

    ship_package(snapshots.sparkSession)
    src = snapshots.select("fetch_id", "run_ts", "feed_type", "body", "fetch_error")

    def fn(batches):
        return _decode_batches(batches, include_entities)

    return src.mapInArrow(fn, DECODED)


def decoded_ok(decoded: DataFrame):
    return F.col("fetch_error").isNull() & F.col("decode_error").isNull()


def snapshot_header_ts(decoded: DataFrame) -> DataFrame:
    """Header time in epoch seconds; null when absent, zero, failed or undecodable."""
    return decoded.select("fetch_id", F.when(decoded_ok(decoded), F.col("header_ts")).alias("source_header_ts"))


def audit_records(decoded: DataFrame) -> DataFrame:
    """One audit record per entity of each decodable fetch, in message order."""
    ok = decoded.where(decoded_ok(decoded))
    return ok.select(
        "fetch_id", F.col("run_ts").alias("fetch_ts"), "feed_type", F.col("header_ts").alias("source_header_ts"),
        F.posexplode("entities").alias("entity_index", "e"),
    ).select("fetch_id", F.col("entity_index").cast("int"), "fetch_ts", "feed_type", "source_header_ts",
             F.col("e.entity_id").alias("entity_id"), F.col("e.payload").alias("payload"),
             F.col("e.line").alias("line"))


def audit_object_keys(snapshots: DataFrame, prefix: str = "gtfsrt") -> DataFrame:
    """Landing date and object key of each fetch, from its run stamp and feed."""
    dt_text = F.substring("run_ts", 1, 10)
    key = F.format_string(f"{prefix}/%s/dt=%s/%s_%s.jsonl", F.col("feed_type"), dt_text,
                          F.col("feed_type"), F.col("run_ts"))
    return snapshots.select("fetch_id", F.to_date(dt_text, "yyyy-MM-dd").alias("dt"), key.alias("object_key"))


def ingest_outcomes(decoded: DataFrame, prefix: str = "gtfsrt") -> DataFrame:
    """Per fetch: success with entity count, sizes and key, or the error text."""
    ok = decoded_ok(decoded)
    dt_text = F.substring("run_ts", 1, 10)
    key = F.format_string(f"{prefix}/%s/dt=%s/%s_%s.jsonl", F.col("feed_type"), dt_text,
                          F.col("feed_type"), F.col("run_ts"))
    # the object is the lines joined by newlines plus a final newline: sum(len + 1), or 1 when empty
    line_bytes = F.aggregate(F.col("entities"), F.lit(0).cast("bigint"),
                             lambda acc, e: acc + F.octet_length(e["line"]).cast("bigint") + 1)
    jsonl = F.greatest(line_bytes, F.lit(1).cast("bigint"))
    return decoded.select(
        "fetch_id", "run_ts", "feed_type", ok.alias("ok"),
        F.when(ok, F.col("entity_count")).alias("entities"),
        F.when(ok, F.col("pb_bytes")).alias("pb_bytes"),
        F.when(ok, jsonl).alias("jsonl_bytes"),
        F.when(ok, key).alias("object_key"),
        F.when(~ok, F.coalesce("fetch_error", "decode_error")).alias("error"),
    )


def ingest_run_status(outcomes: DataFrame) -> DataFrame:
    """Per run: 500 when no feed succeeded, 207 when some failed, else 200,
    with a map of failed feed to error text."""
    per_feed = outcomes.groupBy("run_ts", "feed_type").agg(
        F.count_if(F.col("ok")).alias("_ok"), F.count_if(~F.col("ok")).alias("_failed"),
        F.max(F.when(~F.col("ok"), F.col("error"))).alias("_error"))
    per_run = per_feed.groupBy("run_ts").agg(
        F.sum("_ok").cast("bigint").alias("feeds_ok"),
        F.sum("_failed").cast("bigint").alias("feeds_failed"),
        F.collect_list(F.when(F.col("_failed") > 0, F.struct(F.col("feed_type"), F.col("_error")))).alias("_errs"),
    )
    status = (F.when(F.col("feeds_ok") == 0, F.lit(500))
              .when(F.col("feeds_failed") > 0, F.lit(207)).otherwise(F.lit(200))).cast("int")
    return per_run.select("run_ts", status.alias("status_code"), "feeds_ok", "feeds_failed",
                          F.map_from_entries("_errs").cast("map<string,string>").alias("errors"))


def fetch_error_summary(decoded: DataFrame) -> DataFrame:
    """Failed and undecodable fetches per feed and error type, with first and last run."""
    etype = (F.when(F.col("fetch_error").isNotNull(), F.substring_index(F.col("fetch_error"), ": ", 1))
             .when(F.col("decode_error").isNotNull(), F.lit("DecodeError")))
    rows = decoded.select("feed_type", "run_ts", etype.alias("error_type")).where(F.col("error_type").isNotNull())
    return rows.groupBy("feed_type", "error_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("fetches"),
        F.min("run_ts").alias("first_run_ts"), F.max("run_ts").alias("last_run_ts"))


# DuckDB SQL of the same result over ``fetch_snapshots``: landing date and key of each fetch.
AUDIT_OBJECT_KEYS_SQL = """
SELECT fetch_id, CAST(substr(run_ts, 1, 10) AS DATE) AS dt,
  'gtfsrt/' || feed_type || '/dt=' || substr(run_ts, 1, 10) || '/' || feed_type || '_' || run_ts || '.jsonl' AS object_key
FROM fetch_snapshots"""
