"""Decoding jobs over the record topic: payload text, rewrite, the three contracts and quarantine.

Every job takes ``(spark, base)`` where ``base`` is the folder holding the
tables (``messages.parquet`` and friends) and returns a DataFrame. All work is
column expressions on the JVM side; none of these jobs shuffles except where a
result is per distinct record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import json as J
from ..functions.rows import keep_rows
from ..functions.text import rewrite_msg, utf8_text
from ..operators import decode as D
from ..operators import timeseries as TS
from ..sources.topic import READINGS, read_table, subscribe, table_path, topic_stream
from ..streaming.runner import run_dir, stream_to_parquet

ENV = list(D.ENVELOPE)


def readings(spark: SparkSession, base: str) -> DataFrame:
    """Records of the readings topic, envelope columns only (every row, repeats included)."""
    return subscribe(read_table(spark, base, "messages"), [READINGS])


def prepared_readings(spark: SparkSession, base: str) -> DataFrame:
    """Readings parsed once, with raw text, rewritten payload and typed members."""
    return D.prepare_readings(readings(spark, base))


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record position (topic, partition, offset); copies of a record are identical."""
    return df.dropDuplicates(ENV)


# Reference SQL (DuckDB dialect): the readings topic with the envelope unchanged, repeats included.
TOPIC_SUBSCRIBE_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType
FROM messages
WHERE topic IN ('readings')
"""


def topic_subscribe(spark: SparkSession, base: str, topics: tuple[str, ...] = (READINGS,)) -> DataFrame:
    """Records of the chosen topics, read as a stream with the envelope schema and written out."""
    stream = topic_stream(spark, table_path(base, "messages"), topics)
    return stream_to_parquet(spark, stream, "topic_subscribe")


def payload_text(spark: SparkSession, base: str) -> DataFrame:
    """Key and value of every record decoded as UTF-8 beside the envelope."""
    m = read_table(spark, base, "messages")
    return m.select(
        "topic", "partition", "offset", "timestamp", utf8_text(F.col("key")).alias("key_text"), utf8_text(F.col("value")).alias("payload")
    )


def payload_rewrite(spark: SparkSession, base: str) -> DataFrame:
    """Readings payloads with every 'msg' replaced by 'humidity'."""
    return readings(spark, base).select(*ENV, rewrite_msg(utf8_text(F.col("value"))).alias("payload"))


def lenient_decode(spark: SparkSession, base: str) -> DataFrame:
    """The four reading members as text, for payloads that are one JSON object."""
    return D.lenient_decode(prepared_readings(spark, base))


def metric_int_coerce(spark: SparkSession, base: str) -> DataFrame:
    """Temperature and humidity truncated to INT, with a flag for values that cannot be coerced."""
    return D.metric_int_coerce(prepared_readings(spark, base))


def map_decode(spark: SparkSession, base: str) -> DataFrame:
    """Member name, JSON type and text of every member of each readings payload."""
    return D.map_decode(payload_rewrite(spark, base))


def tag_field_split(spark: SparkSession, base: str) -> DataFrame:
    """Tags, fields, unknown member names and the type flag of each JSON-object payload."""
    pts = keep_rows(D.point_values(prepared_readings(spark, base)), F.col("obj").isNotNull())
    return pts.select(*ENV, "tags", "fields", "unknown", "bad_type")


def accepted_points(spark: SparkSession, base: str) -> DataFrame:
    """Point-route rows accepted, with tags, fields and the record time."""
    return D.accepted(D.point_values(prepared_readings(spark, base)))


def point_build(spark: SparkSession, base: str) -> DataFrame:
    """One time-series point per accepted readings record."""
    return TS.build_points(accepted_points(spark, base))


def strict_decode(spark: SparkSession, base: str) -> DataFrame:
    """Typed keyed rows for records with all four members of the right JSON type."""
    k = D.accepted(D.keyed_values(prepared_readings(spark, base)))
    return k.select(*ENV, "byq", "address", "temperature", "humidity")


# Reference SQL (DuckDB dialect): the position key topic:partition:offset of each readings record.
REPLAY_SAFE_ROW_KEY_SQL = """
SELECT topic, "partition", "offset",
       topic || ':' || CAST("partition" AS VARCHAR) || ':' || CAST("offset" AS VARCHAR) AS rq
FROM messages
WHERE topic = 'readings'
"""


def replay_safe_row_key(spark: SparkSession, base: str) -> DataFrame:
    """The record-position key ``topic:partition:offset`` of each readings record."""
    return D.row_key(readings(spark, base)).select(*ENV, "rq")


def sql_route_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Every readings record classified on the SQL route."""
    return D.quarantine(prepared_readings(spark, base), "sql")


def point_route_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Every readings record classified on the point route."""
    return D.quarantine(prepared_readings(spark, base), "points")


def keyed_route_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Every readings record classified on the keyed route."""
    return D.quarantine(prepared_readings(spark, base), "keyed")


def with_share(per: DataFrame, group: list[str]) -> DataFrame:
    """Add ``share``: ``records`` over the group's total, from the already aggregated (small) rows."""
    return per.withColumn("share", F.col("records") / F.sum("records").over(Window.partitionBy(*group)))


def _outcomes(spark: SparkSession, base: str) -> DataFrame:
    return D.route_outcomes(prepared_readings(spark, base))


def _long_outcomes(outcomes: DataFrame, *extra: str) -> DataFrame:
    """One row per record and route, from the three outcome columns, without a shuffle."""
    routes = F.array(*[F.struct(F.lit(r).alias("route"), F.col(f"{r}_outcome").alias("outcome")) for r in D.ROUTE_REASONS])
    return outcomes.select(*ENV, *extra, F.inline(routes))


def reject_reason_summary(spark: SparkSession, base: str) -> DataFrame:
    """Records per route, UTC day and outcome, with each outcome's share of the route and day."""
    from ..functions.time import utc_day

    outcomes = _outcomes(spark, base).withColumn("day", utc_day(F.col("timestamp")))
    position = [*ENV, "day", *[f"{route}_outcome" for route in D.ROUTE_REASONS]]
    per_position = outcomes.groupBy(*position).agg(F.count(F.lit(1)).alias("_n"))
    per = _long_outcomes(per_position, "day", "_n").groupBy("route", "day", "outcome").agg(
        F.sum("_n").alias("records"), F.count(F.lit(1)).alias("distinct_records")
    )
    return with_share(per, ["route", "day"]).select("route", "day", "outcome", "records", "distinct_records", "share")


def route_divergence(spark: SparkSession, base: str) -> DataFrame:
    """Distinct records accepted on at least one route and rejected on another."""
    o = distinct_records(_outcomes(spark, base))
    oks = [F.col(f"{r}_outcome") == "ok" for r in D.ROUTE_REASONS]
    any_ok = oks[0] | oks[1] | oks[2]
    all_ok = oks[0] & oks[1] & oks[2]
    return o.where(any_ok & ~all_ok).select(*ENV, "sql_outcome", "points_outcome", "keyed_outcome")


def device_reject_rates(spark: SparkSession, base: str) -> DataFrame:
    """Per record key and route: records, rejected and reject rate."""
    o = _outcomes(spark, base).withColumn("device", utf8_text(F.col("key")))
    long = _long_outcomes(o, "device")
    return long.groupBy("device", "route").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("outcome") != "ok", 1)).alias("rejected"),
    ).withColumn("reject_rate", F.col("rejected") / F.col("records"))


def unknown_key_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Members outside the four known ones: records, sending devices, first and last seen."""
    p = keep_rows(prepared_readings(spark, base), F.col("obj").isNotNull())
    names = F.array_except(F.map_keys(J.members(F.col("obj"))), F.array(*[F.lit(n) for n in D.READING_MEMBERS]))
    rows = p.select(F.explode(names).alias("member"), "key", "timestamp")
    return rows.groupBy("member").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("key").alias("devices"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def key_byq_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Distinct records whose key text and decoded byq are both present and differ."""
    p = prepared_readings(spark, base)
    rows = p.select(*ENV, utf8_text(F.col("key")).alias("key_text"), J.lenient_text(F.col("m_byq")).alias("byq"))
    return distinct_records(rows.where(F.col("key_text").isNotNull() & F.col("byq").isNotNull() & (F.col("key_text") != F.col("byq"))))


# Reference SQL (DuckDB dialect) of the payload size profile.
PAYLOAD_SIZE_PROFILE_SQL = """
SELECT topic,
       count(*) AS records,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       CAST(min(octet_length(value)) AS INTEGER) AS min_bytes,
       CAST(max(octet_length(value)) AS INTEGER) AS max_bytes,
       avg(octet_length(value)) AS avg_bytes,
       count(*) FILTER (WHERE octet_length(value) > 1024) AS over_1kb
FROM messages
GROUP BY topic
"""

def payload_size_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per topic: records, tombstones, value byte sizes and values over 1 KiB."""
    m = read_table(spark, base, "messages").select("topic", F.octet_length("value").alias("n"))
    return m.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("n").isNull(), 1)).alias("null_values"),
        F.min("n").alias("min_bytes"),
        F.max("n").alias("max_bytes"),
        F.avg("n").alias("avg_bytes"),
        F.count(F.when(F.col("n") > 1024, 1)).alias("over_1kb"),
    )


def humidity_style(payload: Column) -> Column:
    """How a raw payload names humidity: 'msg', 'humidity', 'both' or 'neither'; 'unparsed' if it is no object."""
    obj = J.parse_object(payload)
    names = F.map_keys(J.members(obj))
    has_msg = F.array_contains(names, "msg")
    has_hum = F.array_contains(names, "humidity")
    return (
        F.when(obj.isNull(), "unparsed")
        .when(has_msg & has_hum, "both")
        .when(has_msg, "msg")
        .when(has_hum, "humidity")
        .otherwise("neither")
    )


def reject_reason_by_firmware(spark: SparkSession, base: str) -> DataFrame:
    """Distinct readings records per route, payload style and outcome, with each outcome's share of its style.

    Counted once per style and combination of outcomes, so the three routes cost no more rows than one.
    """
    outcomes = [f"{route}_outcome" for route in D.ROUTE_REASONS]
    routed = D.route_outcomes(D.prepare_readings(distinct_records(readings(spark, base))))
    counted = routed.select(humidity_style(F.col("raw")).alias("style"), *outcomes).groupBy("style", *outcomes).agg(F.count(F.lit(1)).alias("n"))
    routes = F.array(*[F.struct(F.lit(r).alias("route"), F.col(f"{r}_outcome").alias("outcome")) for r in D.ROUTE_REASONS])
    per = counted.select("style", "n", F.inline(routes)).groupBy("route", "style", "outcome").agg(F.sum("n").alias("records"))
    return with_share(per, ["route", "style"]).select("route", "style", "outcome", "records", "share")


def firmware_payload_mix(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day, distinct readings records by how the raw payload names humidity."""
    from ..functions.time import utc_day

    r = distinct_records(readings(spark, base))
    rows = r.select(utc_day(F.col("timestamp")).alias("day"), humidity_style(utf8_text(F.col("value"))).alias("style"))
    per = rows.groupBy("day", "style").agg(F.count(F.lit(1)).alias("records"))
    return with_share(per, ["day"]).select("day", "style", "records", "share")


def msg_rewrite_collateral(spark: SparkSession, base: str) -> DataFrame:
    """Members the literal msg rewrite alters beyond renaming the msg member itself."""
    r = distinct_records(readings(spark, base))
    obj = J.parse_object(utf8_text(F.col("value")))
    rows = r.select(*ENV, F.explode(J.members(obj)).alias("member", "v"))
    kind = J.json_kind(F.col("v"))
    old_value = J.value_text(F.col("v"), kind)
    is_str = kind == "string"
    qualifies = ((F.col("member") != "msg") & F.col("member").contains("msg")) | (is_str & old_value.contains("msg"))
    return rows.where(qualifies).select(
        *ENV,
        "member",
        rewrite_msg(F.col("member")).alias("new_member"),
        old_value.alias("old_value"),
        F.when(is_str, rewrite_msg(old_value)).otherwise(old_value).alias("new_value"),
    )


def heartbeats(spark: SparkSession, base: str) -> DataFrame:
    """Heartbeat records decoded and classified, one row per input row."""
    m = subscribe(read_table(spark, base, "messages"), ["heartbeats"])
    hb = D.heartbeat_values(m.withColumn("payload", utf8_text(F.col("value"))))
    return hb


def heartbeat_decode_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Heartbeat records as typed status rows with a reject reason and the raw payload.

    One pass writes both outputs: accepted rows to the typed heartbeat table
    (``table=heartbeats``) and rejects with envelope, raw payload and reason
    to quarantine (``table=quarantine``), as two partitions of one write. The
    rows of both are returned.
    """
    hb = heartbeats(spark, base).select(
        *ENV, "byq", "status", "fw", "uptime_s", "rssi", "reject_reason", F.col("payload").alias("raw")
    )
    target = F.when(F.col("reject_reason").isNull(), "heartbeats").otherwise("quarantine").alias("table")
    run = run_dir(spark, "heartbeat_decode")
    hb.select("*", target).write.partitionBy("table").parquet(run)
    return spark.read.schema(hb.schema).parquet(run).select(*hb.columns)
