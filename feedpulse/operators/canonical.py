"""Raw audit lines -> canonical entities, with a quarantine for bad lines.

An audit line is the JSON record written per entity and fetch::

    {"fetch_ts": "2025-03-05T23:55:46Z", "feed_type": "vehicles",
     "source_header_ts": 1741218900, "entity_id": "V1142", "payload": {...}}

A line is *canonical* when it is a JSON object (of a repeated key the last value
counts) whose ``feed_type`` is a string,
whose ``fetch_ts`` is an ISO-8601 timestamp string with a zone, and whose
``source_header_ts`` is absent, null or an integer of epoch seconds.  An integer
that no timestamp can hold leaves the header time null.  Every other line is
quarantined with a reason.  Nothing is filtered or deduplicated:
a file loaded twice gives its lines twice.

The line is parsed once into a ``VARIANT``; the field checks read the variant's
own type tags, so a number written as a string is told apart from an integer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.timeutil import to_ntz

CANONICAL_COLUMNS = [
    "feed_type", "entity_id", "fetch_ts_tz", "fetch_ts_utc", "source_header_ts_tz",
    "source_header_ts_utc", "load_ts_utc", "load_ts", "filename", "file_row_number", "raw",
]
QUARANTINE_COLUMNS = ["raw", "filename", "file_row_number", "load_ts", "reason"]
STAGING_COLUMNS = ["feed_type", "entity_id", "fetch_ts_utc", "source_header_ts_utc", "load_ts", "payload"]

# ISO-8601 date-time with an explicit zone (Z or a numeric offset), in extended or basic form.
ISO_WITH_ZONE = (r"^([0-9]{4})-?([0-9]{2})-?([0-9]{2})[Tt ]([0-9]{2}):?([0-9]{2})(?::?([0-9]{2})([.,][0-9]{1,9})?)?"
                 r"(?:[Zz]|([+-][0-9]{2})(?::?([0-9]{2}))?)$")
# JSON text whose first non-blank character opens an object.
OBJECT_START = r"^[ \t\r\n]*\{"
# Epoch seconds that fit a timestamp's 64-bit microseconds; integers beyond have no instant.
MAX_EPOCH_S = 9223372036854


def _field(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$.{name}", "variant")


def _kind(v: Column, name: str) -> Column:
    # type tag of a top-level field: STRING, BIGINT, VOID (JSON null), ...; null when absent
    return F.schema_of_variant(_field(v, name))


def evaluated_once(rows: DataFrame) -> DataFrame:
    """The same rows, whose columns later filters read instead of computing them again.

    Spark moves a filter below the columns that it reads and repeats their expressions there, which
    would parse a line once for each mention of it.  Filters stay above a generator's columns.
    """
    return rows.select(F.inline(F.array(F.struct(*rows.columns))))


def parse_audit_lines(raw: DataFrame) -> DataFrame:
    """Parse raw lines into canonical columns plus ``reason`` (null when good).

    ``raw`` needs ``raw, filename, file_row_number, load_ts``.
    """
    v = F.try_parse_json(F.col("raw"))
    parsed = raw.select(
        "raw", "filename", "file_row_number", "load_ts",
        v.alias("_v"),
    ).select(
        "*",
        F.col("raw").rlike(OBJECT_START).alias("_is_object"),
        _kind(F.col("_v"), "fetch_ts").alias("_fetch_kind"),
        _kind(F.col("_v"), "feed_type").alias("_feed_kind"),
        _kind(F.col("_v"), "source_header_ts").alias("_header_kind"),
        F.try_variant_get("_v", "$.fetch_ts", "string").alias("_fetch_text"),
        F.try_variant_get("_v", "$.source_header_ts", "bigint").alias("_header_s"),
    )
    part = lambda n: F.regexp_extract("_fetch_text", ISO_WITH_ZONE, n)
    extended = F.concat(
        part(1), F.lit("-"), part(2), F.lit("-"), part(3), F.lit("T"), part(4), F.lit(":"), part(5), F.lit(":"),
        F.when(part(6) == "", "00").otherwise(part(6)), F.translate(part(7), ",", "."),
        F.when(part(8) == "", "Z").otherwise(F.concat(part(8), F.lit(":"), F.when(part(9) == "", "00").otherwise(part(9)))))
    fetch_instant = F.when(F.col("_fetch_text").rlike(ISO_WITH_ZONE), extended.try_cast("timestamp"))
    # an integer beyond 64 bits has a decimal's type tag, without digits behind the point
    whole = (F.col("_header_kind") == "BIGINT") | F.col("_header_kind").rlike(r"^DECIMAL\([0-9]+,0\)$")
    header_ok = F.col("_header_kind").isNull() | (F.col("_header_kind") == "VOID") | whole
    parsed = parsed.withColumn("_fetch_tz", fetch_instant)
    reason = (
        F.when(F.col("_v").isNull() | ~F.col("_is_object"), F.lit("not a JSON object"))
        .when(F.col("_fetch_kind").isNull(), F.lit("fetch_ts missing"))
        .when(F.col("_fetch_kind") != "STRING", F.lit("fetch_ts not a string"))
        .when(F.col("_fetch_tz").isNull(), F.lit("fetch_ts not ISO-8601 with zone"))
        .when(F.col("_feed_kind").isNull(), F.lit("feed_type missing"))
        .when(F.col("_feed_kind") != "STRING", F.lit("feed_type not a string"))
        .when(~header_ok, F.lit("source_header_ts not an integer of epoch seconds"))
    )
    header_tz = F.when(
        (F.col("_header_kind") == "BIGINT") & F.col("_header_s").between(-MAX_EPOCH_S, MAX_EPOCH_S),
        F.timestamp_seconds(F.col("_header_s")),
    )
    return evaluated_once(parsed.select(
        F.try_variant_get("_v", "$.feed_type", "string").alias("feed_type"),
        F.try_variant_get("_v", "$.entity_id", "string").alias("entity_id"),
        F.col("_fetch_tz").alias("fetch_ts_tz"),
        to_ntz("_fetch_tz").alias("fetch_ts_utc"),
        header_tz.alias("source_header_ts_tz"),
        to_ntz(header_tz).alias("source_header_ts_utc"),
        to_ntz("load_ts").alias("load_ts_utc"),
        "load_ts", "filename", "file_row_number", "raw",
        reason.alias("reason"),
    ))


def canonical_rows(parsed: DataFrame) -> DataFrame:
    """The good rows of :func:`parse_audit_lines`, in the canonical columns."""
    return parsed.where(F.col("reason").isNull()).select(*CANONICAL_COLUMNS)


def quarantined_rows(parsed: DataFrame) -> DataFrame:
    """The bad rows of :func:`parse_audit_lines`, with their reason."""
    return parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def canonical_entities(raw: DataFrame) -> DataFrame:
    return canonical_rows(parse_audit_lines(raw))


def bad_audit_lines(raw: DataFrame) -> DataFrame:
    return quarantined_rows(parse_audit_lines(raw))


def staging_entities(canonical: DataFrame) -> DataFrame:
    """Six-column staging projection.  ``payload`` is the whole audit record
    (the line as JSON text), not its inner payload."""
    return canonical.select(
        "feed_type", "entity_id", "fetch_ts_utc", "source_header_ts_utc", "load_ts",
        F.col("raw").alias("payload"),
    )


def with_source_ts(canonical: DataFrame) -> DataFrame:
    """Rows that carry a producer header time."""
    return canonical.where(F.col("source_header_ts_utc").isNotNull())


# DuckDB SQL of the same result over the ``audit_lines`` table: every line with its
# parsed fields and a flag telling whether it meets the canonical contract.
AUDIT_PARSED_SQL = r"""
audit_json AS (
  SELECT raw, filename, file_row_number, load_ts, try_cast(raw AS JSON) AS j
  FROM audit_lines
),
audit_typed AS (
  SELECT *,
    json_type(j) AS top_kind,
    json_type(j -> '$.fetch_ts') AS fetch_kind,
    json_type(j -> '$.feed_type') AS feed_kind,
    json_type(j -> '$.source_header_ts') AS header_kind,
    j ->> '$.fetch_ts' AS fetch_text
  FROM audit_json
),
audit_parsed AS (
  SELECT *,
    CASE WHEN fetch_kind = 'VARCHAR'
          AND regexp_full_match(fetch_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.,][0-9]{1,9})?)?(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)')
         THEN try_cast(replace(fetch_text, ',', '.') AS TIMESTAMPTZ) END AS fetch_tz,
    CASE WHEN header_kind IN ('UBIGINT', 'BIGINT')
         THEN try_cast(j ->> '$.source_header_ts' AS BIGINT) END AS header_s
  FROM audit_typed
),
audit_checked AS (
  SELECT *,
    (j IS NOT NULL AND top_kind = 'OBJECT'
     AND fetch_tz IS NOT NULL
     AND feed_kind = 'VARCHAR'
     AND (header_kind IS NULL OR header_kind = 'NULL'
          OR (header_s IS NOT NULL AND header_s BETWEEN -62135596800 AND 253402300799))) AS is_good
  FROM audit_parsed
),
canonical AS (
  SELECT
    j ->> '$.feed_type' AS feed_type,
    j ->> '$.entity_id' AS entity_id,
    fetch_tz AS fetch_ts_tz,
    fetch_tz AT TIME ZONE 'UTC' AS fetch_ts_utc,
    to_timestamp(header_s) AS source_header_ts_tz,
    to_timestamp(header_s) AT TIME ZONE 'UTC' AS source_header_ts_utc,
    load_ts AT TIME ZONE 'UTC' AS load_ts_utc,
    load_ts, filename, file_row_number, raw
  FROM audit_checked
  WHERE is_good
)"""

CANONICAL_ENTITIES_SQL = "WITH " + AUDIT_PARSED_SQL + "\nSELECT * FROM canonical"

BAD_AUDIT_LINES_SQL = "WITH " + AUDIT_PARSED_SQL + """
SELECT raw, filename, file_row_number, load_ts,
  CASE WHEN j IS NULL OR top_kind <> 'OBJECT' THEN 'not a JSON object'
       WHEN fetch_kind IS NULL THEN 'fetch_ts missing'
       WHEN fetch_kind <> 'VARCHAR' THEN 'fetch_ts not a string'
       WHEN fetch_tz IS NULL THEN 'fetch_ts not ISO-8601 with zone'
       WHEN feed_kind IS NULL THEN 'feed_type missing'
       WHEN feed_kind <> 'VARCHAR' THEN 'feed_type not a string'
       ELSE 'source_header_ts not an integer of epoch seconds' END AS reason
FROM audit_checked WHERE NOT is_good"""

STAGING_ENTITIES_SQL = "WITH " + AUDIT_PARSED_SQL + """
SELECT feed_type, entity_id, fetch_ts_utc, source_header_ts_utc, load_ts, raw AS payload FROM canonical"""
