"""What producers put into their entities: rules that payloads break, and predicted stop times.

A payload is the entity in its JSON form, in which whole numbers may be text.  Values are
read by path from the line's ``VARIANT``, so a payload of another shape only lacks them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.timeutil import to_ntz
from feedpulse.operators.canonical import AUDIT_PARSED_SQL, MAX_EPOCH_S, evaluated_once

_NUMBER = r"^[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?$"


def text_at(value: Column, path: str) -> Column:
    return F.try_variant_get(value, f"$.{path}", "string")


def number_at(value: Column, path: str) -> Column:
    """A number given as such or as text; null if it is absent or anything else."""
    text = text_at(value, path)
    return F.when(text.rlike(_NUMBER), text.try_cast("decimal(38,18)"))


def whole_at(value: Column, path: str) -> Column:
    number = number_at(value, path)
    return F.when(number == F.floor(number), number.try_cast("bigint"))


def list_at(value: Column, path: str) -> Column:
    return F.try_variant_get(value, f"$.{path}", "array<variant>")


# ---------------------------------------------------------------- rules

def _number(text: Column) -> Column:
    return F.when(text.rlike(_NUMBER), text.try_cast("decimal(38,18)"))


def _known_numbers(texts: Column) -> Column:
    return F.filter(F.transform(texts, _number), lambda x: x.isNotNull())


def compared_values(line: Column) -> dict[str, Column]:
    """The numbers that :func:`payload_rules` compares, by name."""
    listed = lambda path, fields: F.try_variant_get(line, f"$.payload.{path}", f"array<struct<{fields}>>")  # a field of another shape is null
    stops = listed("trip_update.stop_time_update", "stop_sequence: string, arrival: struct<time: string>")
    periods = F.transform(listed("alert.active_period", "start: string, end: string"),
                          lambda p: F.struct(_number(p["start"]).alias("start"), _number(p["end"]).alias("end")))
    return {
        "stop_sequences": _known_numbers(stops["stop_sequence"]),
        "stop_times": _known_numbers(stops["arrival"]["time"]),
        "periods": F.filter(periods, lambda p: p["start"].isNotNull() & p["end"].isNotNull()),
        "latest": F.greatest(number_at(line, "payload.vehicle.timestamp"), number_at(line, "payload.trip_update.timestamp")),
        "header": number_at(line, "source_header_ts"),
        **{c: number_at(line, f"payload.vehicle.position.{c}") for c in ("latitude", "longitude")},
    }


def payload_rules() -> dict[str, tuple[Column, Column]]:
    """For each rule, whether a line has values to compare, and whether they break it; read from :func:`compared_values`."""
    sequences, times, periods, latest, header, latitude, longitude = map(
        F.col, ("stop_sequences", "stop_times", "periods", "latest", "header", "latitude", "longitude"))
    return {
        "stop_sequence_order": (F.size(sequences) > 1, sequences != F.array_sort(F.array_distinct(sequences))),
        "stop_time_order": (F.size(times) > 1, times != F.array_sort(times)),
        "timestamp_not_after_header": (latest.isNotNull() & header.isNotNull(), latest > header),
        "position_range": (latitude.isNotNull() & longitude.isNotNull(), (F.abs(latitude) > 90) | (F.abs(longitude) > 180)),
        "active_period_order": (F.size(periods) > 0, F.exists(periods, lambda p: p["end"] < p["start"])),
    }


def checked_payloads(canonical: DataFrame) -> DataFrame:
    """One row per landed line that any rule applies to, however often it was loaded.

    ``checked`` and ``broken`` list rules; ``raw`` is the line's text if it breaks one.
    Only these short rows are shuffled, not the lines.
    """
    rules = payload_rules()
    listed = lambda which: F.array_compact(F.array(*[F.when(test[0] & (test[1] if which else F.lit(True)), F.lit(name)) for name, test in rules.items()]))
    rows = evaluated_once(canonical.withColumn("line", F.try_parse_json("raw")).withColumns(compared_values(F.col("line"))).select(
        "filename", "file_row_number", "feed_type", F.to_date("fetch_ts_utc").alias("fetch_date"), "raw",
        listed(0).alias("checked"), listed(1).alias("broken"))).where(F.size("checked") > 0)
    return rows.withColumn("raw", F.when(F.size("broken") > 0, F.col("raw"))).dropDuplicates(["filename", "file_row_number"])


def rule_counts(checked: DataFrame) -> DataFrame:
    """Lines that each rule applied to, and those that broke it, per feed and day."""
    rows = checked.select("feed_type", "fetch_date", F.explode("checked").alias("rule"), "broken")
    return rows.groupBy("feed_type", "fetch_date", "rule").agg(
        F.count(F.lit(1)).alias("checked"), F.count_if(F.array_contains("broken", F.col("rule"))).alias("violations"))


def offending_lines(checked: DataFrame) -> DataFrame:
    """Each broken rule with the line that broke it."""
    return checked.select(F.explode("broken").alias("rule"), "filename", "file_row_number", "feed_type", "fetch_date", "raw")


# ---------------------------------------------------------------- stop times

def stop_predictions(canonical: DataFrame) -> DataFrame:
    """One row per predicted stop of each trip update, with its place in the list.

    Predictions without a trip, or with neither a stop's number nor its id, are left out.
    """
    rows = canonical.select("fetch_ts_utc", "filename", "file_row_number", F.try_parse_json("raw").alias("line"))
    update = "payload.trip_update"
    listed = rows.select(
        "fetch_ts_utc", "filename", "file_row_number",
        *[text_at(F.col("line"), f"{update}.trip.{c}").alias(c) for c in ("trip_id", "start_date", "route_id")],
        F.posexplode(list_at(F.col("line"), f"{update}.stop_time_update")).alias("place", "stop"))
    stop = F.col("stop")
    arrival = whole_at(stop, "arrival.time")
    return listed.select(
        "fetch_ts_utc", "filename", "file_row_number", "place", "trip_id", "start_date", "route_id",
        whole_at(stop, "stop_sequence").alias("stop_sequence"), text_at(stop, "stop_id").alias("stop_id"),
        to_ntz(F.when(F.abs(arrival) <= MAX_EPOCH_S, F.timestamp_seconds(arrival))).alias("arrival_utc"),
        whole_at(stop, "arrival.delay").alias("arrival_delay_s"),
    ).where("trip_id IS NOT NULL AND (stop_sequence IS NOT NULL OR stop_id IS NOT NULL)")


def latest_stop_predictions(predictions: DataFrame) -> DataFrame:
    """The newest prediction for each trip, service day and stop.

    A stop is its number in the trip or, without one, its id.  The newest is that of the
    latest fetch, then of the last file, line and place in the list; all its values count,
    nulls included.
    """
    values = ["stop_id", "route_id", "arrival_utc", "arrival_delay_s", "fetch_ts_utc"]
    age = F.struct("fetch_ts_utc", "filename", "file_row_number", "place")
    by_stop = F.when(F.col("stop_sequence").isNull(), F.col("stop_id")).alias("unnumbered")
    newest = predictions.groupBy("trip_id", "start_date", "stop_sequence", by_stop).agg(
        F.max_by(F.struct(*values), age).alias("newest"), F.count_distinct("fetch_ts_utc").alias("fetches"))
    return newest.select("trip_id", "start_date", "stop_sequence", "newest.route_id", "newest.stop_id", "newest.arrival_utc",
                         "newest.arrival_delay_s", F.col("newest.fetch_ts_utc").alias("last_fetch_ts_utc"), "fetches")


# ---------------------------------------------------------------- the same results in DuckDB SQL

_LISTED_CTE = """
lines AS (
  SELECT DISTINCT feed_type, CAST(fetch_ts_utc AS DATE) AS fetch_date, fetch_ts_utc, filename, file_row_number, CAST(raw AS JSON) AS j FROM canonical
),
stops AS (
  SELECT l.*, s.place, l.j -> ('$.payload.trip_update.stop_time_update[' || s.place || ']') AS stop
  FROM lines l, range(CAST(json_array_length(l.j -> '$.payload.trip_update.stop_time_update') AS BIGINT)) s(place)
)"""

PAYLOAD_RULE_CHECKS_SQL = "WITH " + AUDIT_PARSED_SQL + "," + _LISTED_CTE + """,
numbers AS (
  SELECT feed_type, fetch_date, filename, file_row_number, place,
    try_cast(stop ->> '$.stop_sequence' AS DOUBLE) AS sequence, try_cast(stop ->> '$.arrival.time' AS DOUBLE) AS arrival
  FROM stops
),
sequences AS (
  SELECT *, lag(sequence) OVER (PARTITION BY filename, file_row_number ORDER BY place) AS earlier FROM numbers WHERE sequence IS NOT NULL
),
arrivals AS (
  SELECT *, lag(arrival) OVER (PARTITION BY filename, file_row_number ORDER BY place) AS earlier FROM numbers WHERE arrival IS NOT NULL
),
periods AS (
  SELECT l.*, try_cast(j ->> ('$.payload.alert.active_period[' || p.place || '].start') AS DOUBLE) AS first,
    try_cast(j ->> ('$.payload.alert.active_period[' || p.place || '].end') AS DOUBLE) AS last
  FROM lines l, range(CAST(json_array_length(l.j -> '$.payload.alert.active_period') AS BIGINT)) p(place)
),
fields AS (
  SELECT *, try_cast(j ->> '$.source_header_ts' AS DOUBLE) AS header,
    greatest(try_cast(j ->> '$.payload.vehicle.timestamp' AS DOUBLE), try_cast(j ->> '$.payload.trip_update.timestamp' AS DOUBLE)) AS stamp,
    try_cast(j ->> '$.payload.vehicle.position.latitude' AS DOUBLE) AS latitude,
    try_cast(j ->> '$.payload.vehicle.position.longitude' AS DOUBLE) AS longitude
  FROM lines
),
pairs AS (
  SELECT feed_type, fetch_date, filename, file_row_number, 'stop_sequence_order' AS rule, sequence <= earlier AS broken FROM sequences WHERE earlier IS NOT NULL
  UNION ALL SELECT feed_type, fetch_date, filename, file_row_number, 'stop_time_order', arrival < earlier FROM arrivals WHERE earlier IS NOT NULL
  UNION ALL SELECT feed_type, fetch_date, filename, file_row_number, 'active_period_order', last < first FROM periods WHERE first IS NOT NULL AND last IS NOT NULL
  UNION ALL SELECT feed_type, fetch_date, filename, file_row_number, 'timestamp_not_after_header', stamp > header FROM fields WHERE stamp IS NOT NULL AND header IS NOT NULL
  UNION ALL SELECT feed_type, fetch_date, filename, file_row_number, 'position_range', abs(latitude) > 90 OR abs(longitude) > 180
    FROM fields WHERE latitude IS NOT NULL AND longitude IS NOT NULL
)
SELECT feed_type, fetch_date, rule, count(*) AS checked, count(*) FILTER (broken) AS violations
FROM (SELECT feed_type, fetch_date, filename, file_row_number, rule, bool_or(broken) AS broken FROM pairs GROUP BY ALL) GROUP BY ALL"""

LATEST_STOP_PREDICTIONS_SQL = "WITH " + AUDIT_PARSED_SQL + "," + _LISTED_CTE + """,
predictions AS (
  SELECT fetch_ts_utc, filename, file_row_number, place, j ->> '$.payload.trip_update.trip.trip_id' AS trip_id,
    j ->> '$.payload.trip_update.trip.start_date' AS start_date, j ->> '$.payload.trip_update.trip.route_id' AS route_id,
    try_cast(stop ->> '$.stop_sequence' AS BIGINT) AS stop_sequence, stop ->> '$.stop_id' AS stop_id,
    to_timestamp(try_cast(stop ->> '$.arrival.time' AS BIGINT)) AT TIME ZONE 'UTC' AS arrival_utc,
    try_cast(stop ->> '$.arrival.delay' AS BIGINT) AS arrival_delay_s
  FROM stops
),
placed AS (
  SELECT *, CASE WHEN stop_sequence IS NULL THEN stop_id END AS unnumbered FROM predictions
  WHERE trip_id IS NOT NULL AND (stop_sequence IS NOT NULL OR stop_id IS NOT NULL)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY trip_id, start_date, stop_sequence, unnumbered
                               ORDER BY fetch_ts_utc DESC, filename DESC, file_row_number DESC, place DESC) AS newest
  FROM placed
),
fetched AS (
  SELECT trip_id, start_date, stop_sequence, unnumbered, count(DISTINCT fetch_ts_utc) AS fetches FROM placed GROUP BY ALL
)
SELECT r.trip_id, r.start_date, r.stop_sequence, route_id, stop_id, arrival_utc, arrival_delay_s, fetch_ts_utc AS last_fetch_ts_utc, fetches
FROM ranked r JOIN fetched f ON r.trip_id = f.trip_id AND r.start_date IS NOT DISTINCT FROM f.start_date
  AND r.stop_sequence IS NOT DISTINCT FROM f.stop_sequence AND r.unnumbered IS NOT DISTINCT FROM f.unnumbered
WHERE newest = 1"""
