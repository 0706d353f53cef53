"""Payload decoding of readings records under the three store contracts.

``prepare_readings`` parses each payload once; the route operators derive their
values and reject reasons from that single parse, so a fan-out reads and parses
a batch once for all stores.

Reject reasons, first match wins: null_payload, malformed, unknown_key,
missing_required, bad_type, no_fields (and duplicate_key, decided by a keyed
insert).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import json as J
from ..functions.rows import keep_rows
from ..functions.text import rewrite_msg, utf8_text

READING_MEMBERS = ("byq", "address", "temperature", "humidity")
TAG_MEMBERS = ("byq", "address")
FIELD_MEMBERS = ("temperature", "humidity")
ENVELOPE = ("topic", "partition", "offset")


def payload_text(df: DataFrame) -> DataFrame:
    """Add ``key_text`` and ``payload``: key and value decoded as UTF-8."""
    return df.withColumn("key_text", utf8_text(F.col("key"))).withColumn("payload", utf8_text(F.col("value")))


def rewrite_payload(df: DataFrame, source: str = "payload", target: str = "payload") -> DataFrame:
    """Replace every ``msg`` with ``humidity`` in the payload text."""
    return df.withColumn(target, rewrite_msg(F.col(source)))


def prepare_readings(df: DataFrame, payload_col: str | None = None) -> DataFrame:
    """Parse readings payloads once and expose the reading members with their JSON types.

    Adds ``raw`` (text before the rewrite), ``payload`` (rewritten), ``obj``
    (VARIANT object or NULL), ``m_<name>`` and ``k_<name>`` for each of the four
    reading members, and ``is_null_payload``. When ``payload_col`` is given the
    text is taken from that column instead of the binary ``value``.
    """
    raw = F.col(payload_col) if payload_col else utf8_text(F.col("value"))
    out = df.withColumn("raw", raw).withColumn("payload", rewrite_msg(F.col("raw")))
    out = out.withColumn("obj", J.parse_object(F.col("payload")))
    for name in READING_MEMBERS:
        out = out.withColumn(f"m_{name}", J.member(F.col("obj"), name))
    for name in READING_MEMBERS:
        out = out.withColumn(f"k_{name}", J.json_kind(F.col(f"m_{name}")))
    return out


def _present(name: str) -> Column:
    kind = F.col(f"k_{name}")
    return kind.isNotNull() & (kind != "null")


def _first_match(*cases: tuple[Column, str]) -> Column:
    expr = None
    for cond, reason in cases:
        expr = F.when(cond, reason) if expr is None else expr.when(cond, reason)
    return expr


def sql_reason() -> Column:
    """SQL-route reject reason over a prepared frame; NULL means accepted."""
    _, t_bad = J.truncated_int(F.col("m_temperature"), F.col("k_temperature"))
    _, h_bad = J.truncated_int(F.col("m_humidity"), F.col("k_humidity"))
    return _first_match(
        (F.col("raw").isNull(), "null_payload"),
        (F.col("obj").isNull(), "malformed"),
        (t_bad | h_bad, "bad_type"),
    )


def sql_values(prepared: DataFrame) -> DataFrame:
    """SQL-route values and reason: text members, metrics truncated to INT."""
    t_int, _ = J.truncated_int(F.col("m_temperature"), F.col("k_temperature"))
    h_int, _ = J.truncated_int(F.col("m_humidity"), F.col("k_humidity"))
    return prepared.select(
        "*",
        J.lenient_text(F.col("m_byq")).alias("byq"),
        J.lenient_text(F.col("m_address")).alias("address"),
        t_int.alias("temperature"),
        h_int.alias("humidity"),
        sql_reason().alias("reject_reason"),
    )


def _unknown_members(obj: Column) -> Column:
    names = F.map_keys(F.map_filter(J.members(obj), lambda k, v: ~F.is_variant_null(v)))
    return F.array_sort(F.array_except(names, F.array(*[F.lit(n) for n in READING_MEMBERS])))


def _tag_field_bad() -> Column:
    bad_tag = [(_present(n) & (F.col(f"k_{n}") != "string")) for n in TAG_MEMBERS]
    bad_field = [(_present(n) & (F.col(f"k_{n}") != "number")) for n in FIELD_MEMBERS]
    cond = bad_tag[0]
    for c in bad_tag[1:] + bad_field:
        cond = cond | c
    return cond


def _tags_map() -> Column:
    entries = [
        F.when(F.col(f"k_{n}") == "string", F.struct(F.lit(n).alias("key"), F.try_variant_get(F.col(f"m_{n}"), "$", "string").alias("value")))
        for n in TAG_MEMBERS
    ]
    return F.map_from_entries(F.filter(F.array(*entries), lambda e: e.isNotNull()))


def _fields_map() -> Column:
    entries = [
        F.when(F.col(f"k_{n}") == "number", F.struct(F.lit(n).alias("key"), F.try_variant_get(F.col(f"m_{n}"), "$", "double").alias("value")))
        for n in FIELD_MEMBERS
    ]
    return F.map_from_entries(F.filter(F.array(*entries), lambda e: e.isNotNull()))


def point_reason() -> Column:
    """Point-route reject reason over a prepared frame; NULL means accepted."""
    unknown = F.when(F.col("obj").isNotNull(), _unknown_members(F.col("obj")))
    return _first_match(
        (F.col("raw").isNull(), "null_payload"),
        (F.col("obj").isNull(), "malformed"),
        (F.size(unknown) > 0, "unknown_key"),
        (_tag_field_bad(), "bad_type"),
        (~_present("temperature") & ~_present("humidity"), "no_fields"),
    )


def point_values(prepared: DataFrame) -> DataFrame:
    """Point-route tags, fields, unknown member names and reason.

    Unknown names and the type flag are computed once and the reason is
    derived from them, so the members are read once per row.
    """
    is_obj = F.col("obj").isNotNull()
    parts = prepared.select(
        "*",
        F.when(is_obj, _unknown_members(F.col("obj"))).alias("unknown"),
        F.when(is_obj, _tags_map()).alias("tags"),
        F.when(is_obj, _fields_map()).alias("fields"),
        F.when(is_obj, _tag_field_bad()).alias("bad_type"),
    )
    reason = _first_match(
        (F.col("raw").isNull(), "null_payload"),
        (F.col("obj").isNull(), "malformed"),
        (F.size(F.col("unknown")) > 0, "unknown_key"),
        (F.col("bad_type"), "bad_type"),
        (~_present("temperature") & ~_present("humidity"), "no_fields"),
    )
    return parts.withColumn("reject_reason", reason)


def keyed_reason() -> Column:
    """Keyed-route reject reason over a prepared frame; NULL means accepted."""
    missing = ~_present("byq")
    for n in READING_MEMBERS[1:]:
        missing = missing | ~_present(n)
    return _first_match(
        (F.col("raw").isNull(), "null_payload"),
        (F.col("obj").isNull(), "malformed"),
        (missing, "missing_required"),
        (_tag_field_bad(), "bad_type"),
    )


def keyed_values(prepared: DataFrame) -> DataFrame:
    """Keyed-route typed values and reason: all four members required with JSON types."""
    with_reason = prepared.withColumn("reject_reason", keyed_reason())
    ok = F.col("reject_reason").isNull()
    return with_reason.select(
        *prepared.columns,
        F.when(ok, F.try_variant_get(F.col("m_byq"), "$", "string")).alias("byq"),
        F.when(ok, F.try_variant_get(F.col("m_address"), "$", "string")).alias("address"),
        F.when(ok, F.try_variant_get(F.col("m_temperature"), "$", "double")).alias("temperature"),
        F.when(ok, F.try_variant_get(F.col("m_humidity"), "$", "double")).alias("humidity"),
        "reject_reason",
    )


def accepted(routed: DataFrame) -> DataFrame:
    """Rows of a route frame without a reject reason (see ``keep_rows``)."""
    return keep_rows(routed, F.col("reject_reason").isNull())


ROUTE_REASONS = {"sql": sql_reason, "points": point_reason, "keyed": keyed_reason}


def route_outcomes(prepared: DataFrame) -> DataFrame:
    """Add ``sql_outcome``, ``points_outcome`` and ``keyed_outcome``: 'ok' or the reject reason.

    All three come from the one parse of ``prepare_readings``.
    """
    return prepared.select(
        "*", *[F.coalesce(fn(), F.lit("ok")).alias(f"{route}_outcome") for route, fn in ROUTE_REASONS.items()]
    )


def quarantine(prepared: DataFrame, route: str) -> DataFrame:
    """Every record with its route, reason (NULL when accepted) and the raw payload before the rewrite."""
    return prepared.select(*ENVELOPE, F.lit(route).alias("route"), ROUTE_REASONS[route]().alias("reject_reason"), "raw")


def row_key(df: DataFrame, target: str = "rq") -> DataFrame:
    """Replay-safe key ``topic:partition:offset``; a replayed record keeps its key."""
    return df.withColumn(target, F.concat_ws(":", F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string")))


def lenient_decode(prepared: DataFrame) -> DataFrame:
    """The four reading members as text for payloads that are one JSON object."""
    return keep_rows(prepared, F.col("obj").isNotNull()).select(
        *ENVELOPE,
        J.lenient_text(F.col("m_byq")).alias("byq"),
        J.lenient_text(F.col("m_address")).alias("address"),
        J.lenient_text(F.col("m_temperature")).alias("temperature_text"),
        J.lenient_text(F.col("m_humidity")).alias("humidity_text"),
    )


def metric_int_coerce(prepared: DataFrame) -> DataFrame:
    """Temperature and humidity truncated to INT with a flag for values that cannot be coerced."""
    t_int, t_bad = J.truncated_int(F.col("m_temperature"), F.col("k_temperature"))
    h_int, h_bad = J.truncated_int(F.col("m_humidity"), F.col("k_humidity"))
    return keep_rows(prepared, F.col("obj").isNotNull()).select(
        *ENVELOPE, t_int.alias("temperature"), h_int.alias("humidity"), (t_bad | h_bad).alias("bad")
    )


def map_decode(df: DataFrame, payload_col: str = "payload") -> DataFrame:
    """One row per record and distinct member name of JSON-object payloads, last occurrence winning."""
    obj = J.parse_object(F.col(payload_col))
    exploded = df.select(*ENVELOPE, F.explode(J.members(obj)).alias("member", "v"))
    kind = J.json_kind(F.col("v"))
    return exploded.select(*ENVELOPE, "member", kind.alias("value_type"), J.value_text(F.col("v"), kind).alias("value_text"))


HEARTBEAT_TEXT = ("byq", "status", "fw")


def heartbeat_values(df: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Typed heartbeat members and reject reason; the payload is not rewritten on this topic.

    byq and status are required strings, fw an optional string, uptime_s an
    optional 64-bit integer and rssi an optional 32-bit integer. Rejected rows
    carry NULL values.
    """
    obj = J.parse_object(F.col(payload_col))
    out = df.withColumn("obj", obj)
    names = (*HEARTBEAT_TEXT, "uptime_s", "rssi")
    for n in names:
        out = out.withColumn(f"m_{n}", J.member(F.col("obj"), n)).withColumn(f"k_{n}", J.json_kind(F.col(f"m_{n}")))
    missing = ~_present("byq") | ~_present("status")
    bad = F.lit(False)
    for n in HEARTBEAT_TEXT:
        bad = bad | (_present(n) & (F.col(f"k_{n}") != "string"))
    uptime = F.when(J.is_integer_value(F.col("m_uptime_s")), F.try_variant_get(F.col("m_uptime_s"), "$", "bigint"))
    rssi = F.when(J.is_integer_value(F.col("m_rssi")), F.try_variant_get(F.col("m_rssi"), "$", "int"))
    bad = bad | (_present("uptime_s") & uptime.isNull()) | (_present("rssi") & rssi.isNull())
    reason = _first_match(
        (F.col(payload_col).isNull(), "null_payload"),
        (F.col("obj").isNull(), "malformed"),
        (missing, "missing_required"),
        (bad, "bad_type"),
    )
    out = out.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    text = {n: F.when(ok, F.try_variant_get(F.col(f"m_{n}"), "$", "string")) for n in HEARTBEAT_TEXT}
    return out.select(
        *[c for c in df.columns],
        *[v.alias(n) for n, v in text.items()],
        F.when(ok, uptime).alias("uptime_s"),
        F.when(ok, rssi).alias("rssi"),
        "reject_reason",
    )
