"""Audits of the topic, the stream's offset and commit logs, and the stores.

Counts per key are computed in two levels where a key can be hot (one topic
partition or one device can hold a large share of the rows): first per record
position, which spreads evenly, then per key with map-side partial
aggregation. Ordered comparisons along a partition's offsets or a device's
heartbeats go through the chunked sequence operators, so no single key's
whole history lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import json as J
from ..functions.rows import keep_rows
from ..functions.text import utf8_text
from ..functions.time import seconds_between, utc_day, utc_minute
from ..operators import decode as D
from ..operators.sequence import with_previous, with_running
from ..sources.topic import HEARTBEATS, READINGS, read_table, subscribe
from ..streaming.runner import materialize, run_dir
from .decoding import distinct_records, heartbeats, prepared_readings, readings

ENV = list(D.ENVELOPE)
SINKS = ("sql", "points", "keyed")
# Offsets per chunk of a partition's log when walking it in order.
OFFSET_CHUNK = 100_000
# Batches per chunk of a partition's offset log when walking it in order.
BATCH_CHUNK = 10_000
# Offsets per chunk when records look for the batches that cover them.
RANGE_CHUNK = 1_000
# A heartbeat's status holds for 15 minutes at most, as a session does.
STATUS_HOLDS_US = 15 * 60 * 1_000_000


def messages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "messages")


# Reference SQL (DuckDB dialect, tables as views) stating what each audit below returns.
ENVELOPE_DEDUP_SQL = """
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp", timestampType
FROM messages
"""

OFFSET_GAP_AUDIT_SQL = """
SELECT topic, "partition",
       min("offset") AS first_offset,
       max("offset") AS last_offset,
       count(DISTINCT "offset") AS records,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
       count(*) - count(DISTINCT "offset") AS repeated_rows
FROM messages
GROUP BY topic, "partition"
"""

CONSUMER_LAG_SQL = """
WITH plan AS (
    SELECT stream_name, topic, "partition", max(end_offset) AS planned_end
    FROM checkpoint_offsets GROUP BY ALL
),
offs AS (SELECT DISTINCT topic, "partition", "offset" FROM messages),
ends AS (SELECT topic, "partition", max("offset") + 1 AS log_end FROM offs GROUP BY ALL)
SELECT p.stream_name, p.topic, p."partition", p.planned_end, e.log_end,
       e.log_end - p.planned_end AS lag_offsets,
       (SELECT count(*) FROM offs o
         WHERE o.topic = p.topic AND o."partition" = p."partition" AND o."offset" >= p.planned_end) AS lag_records
FROM plan p LEFT JOIN ends e ON e.topic = p.topic AND e."partition" = p."partition"
"""

UNCOMMITTED_BATCHES_SQL = """
WITH plan AS (SELECT DISTINCT * FROM checkpoint_offsets),
batches AS (
    SELECT stream_name, batch_id, sum(end_offset - start_offset) AS offsets_planned FROM plan GROUP BY ALL
),
sinks AS (SELECT * FROM (VALUES ('sql'), ('points'), ('keyed')) AS s(sink))
SELECT b.stream_name, s.sink, b.batch_id, b.offsets_planned
FROM batches b CROSS JOIN sinks s
WHERE NOT EXISTS (
    SELECT 1 FROM sink_commits c
    WHERE c.stream_name = b.stream_name AND c.sink = s.sink AND c.batch_id = b.batch_id
)
"""

PRODUCER_RETRY_DUPLICATES_SQL = """
WITH recs AS (SELECT DISTINCT * FROM messages)
SELECT topic, "partition", key, "timestamp",
       min("offset") AS first_offset, count(*) AS copies, list_sort(list("offset")) AS offsets
FROM recs
GROUP BY topic, "partition", key, value, "timestamp"
HAVING count(*) > 1
"""

INGEST_RATE_PER_MINUTE_SQL = """
WITH per AS (
    SELECT topic, date_trunc('minute', "timestamp") AS minute, "partition", "offset",
           count(*) AS n, sum(coalesce(octet_length(value), 0)) AS b
    FROM messages GROUP BY ALL
)
SELECT topic, minute, CAST(sum(n) AS BIGINT) AS records, count(*) AS distinct_records, CAST(sum(b) AS BIGINT) AS bytes
FROM per GROUP BY ALL
"""

FANOUT_RESTART_REPLAY_SQL = """
WITH plan AS (SELECT DISTINCT * FROM checkpoint_offsets),
last AS (SELECT stream_name, sink, max(batch_id) AS last_committed FROM sink_commits GROUP BY ALL)
SELECT p.stream_name, l.sink, p.topic, p."partition", max(l.last_committed) AS last_committed,
       count(DISTINCT p.batch_id) FILTER (WHERE p.batch_id > l.last_committed) AS pending_batches,
       min(p.start_offset) FILTER (WHERE p.batch_id > l.last_committed) AS replay_from,
       max(p.end_offset) FILTER (WHERE p.batch_id > l.last_committed) AS replay_until,
       max(p.end_offset) AS resume_offset
FROM plan p JOIN last l ON l.stream_name = p.stream_name
GROUP BY p.stream_name, l.sink, p.topic, p."partition"
"""

SQL_TABLE_DUPLICATE_ROWS_SQL = """
SELECT byq, address, temperature, humidity, count(*) AS copies
FROM reading_rows
GROUP BY ALL
HAVING count(*) > 1
"""

READING_ROWS_CLEANUP_SQL = """
SELECT DISTINCT
       CASE WHEN byq = 'null' THEN NULL ELSE byq END AS byq,
       CASE WHEN address = 'null' THEN NULL ELSE address END AS address,
       temperature, humidity
FROM reading_rows
"""

def envelope_dedup(spark: SparkSession, base: str) -> DataFrame:
    """One row per record position (topic, partition, offset); producer retries stay."""
    return distinct_records(messages(spark, base))


def producer_retry_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Groups of distinct records equal in topic, partition, key, value and timestamp at several offsets."""
    recs = distinct_records(messages(spark, base))
    groups = recs.groupBy("topic", "partition", "key", "value", "timestamp").agg(
        F.min("offset").alias("first_offset"),
        F.count(F.lit(1)).alias("copies"),
        F.array_sort(F.collect_list("offset")).alias("offsets"),
    )
    return groups.where(F.col("copies") > 1).select(
        "topic", "partition", "key", "timestamp", "first_offset", "copies", "offsets"
    )


def _position_counts(df: DataFrame, *keys: str) -> DataFrame:
    """Rows per record position (plus ``keys``): the first, evenly spread level of a two-level count."""
    return df.groupBy(*keys, "topic", "partition", "offset").agg(F.count(F.lit(1)).alias("_rows"))


def offset_gap_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per topic partition: offset range, distinct offsets, offsets never seen and repeated rows."""
    per = _position_counts(messages(spark, base))
    agg = per.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("records"),
        F.sum("_rows").alias("_rows"),
    )
    return agg.select(
        "topic",
        "partition",
        "first_offset",
        "last_offset",
        "records",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("missing"),
        (F.col("_rows") - F.col("records")).alias("repeated_rows"),
    )


def ingest_rate_per_minute(spark: SparkSession, base: str) -> DataFrame:
    """Records, distinct records and value bytes per topic and UTC minute of record time."""
    m = messages(spark, base).select(
        "topic", "partition", "offset", utc_minute(F.col("timestamp")).alias("minute"),
        F.coalesce(F.octet_length("value"), F.lit(0)).cast("bigint").alias("n"),
    )
    per = m.groupBy("topic", "minute", "partition", "offset").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("n").alias("_bytes")
    )
    return per.groupBy("topic", "minute").agg(
        F.sum("_rows").alias("records"),
        F.count(F.lit(1)).alias("distinct_records"),
        F.sum("_bytes").alias("bytes"),
    )


def late_record_report(spark: SparkSession, base: str) -> DataFrame:
    """Per device: create-time readings, those over a minute behind the partition's high-water time, and the largest lag."""
    recs = distinct_records(readings(spark, base).where(F.col("timestampType") == 0))
    recs = recs.withColumn("_chunk", F.floor(F.col("offset") / F.lit(OFFSET_CHUNK)))
    walked = with_running(
        recs, ["topic", "partition"], ["offset"], "_chunk", F.col("timestamp"), "high_water", how="max", inclusive=False
    )
    lateness = seconds_between(F.col("high_water"), F.col("timestamp"))
    rows = walked.select(utf8_text(F.col("key")).alias("device"), F.when(lateness > 60, lateness).alias("late_s"))
    return rows.groupBy("device").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("late_s").alias("late_records"),
        F.max("late_s").alias("max_lateness_s"),
    )


# ---------------------------------------------------------------- offset and commit logs


def planned_batches(spark: SparkSession, base: str) -> DataFrame:
    """The offset log with identical repeated rows counted once."""
    return read_table(spark, base, "checkpoint_offsets").distinct()


def commits(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sink_commits").select("stream_name", "sink", "batch_id").distinct()


def consumer_lag(spark: SparkSession, base: str) -> DataFrame:
    """Per stream and partition: planned end, log end, and how far the plan trails the log."""
    plan = planned_batches(spark, base).groupBy("stream_name", "topic", "partition").agg(
        F.max("end_offset").alias("planned_end")
    )
    offsets = messages(spark, base).select("topic", "partition", "offset")
    log_end = offsets.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("log_end"))
    behind = (
        offsets.join(plan, on=["topic", "partition"])
        .where(F.col("offset") >= F.col("planned_end"))
        .select("stream_name", "topic", "partition", "offset")
        .distinct()
        .groupBy("stream_name", "topic", "partition")
        .agg(F.count(F.lit(1)).alias("lag_records"))
    )
    return (
        plan.join(log_end, on=["topic", "partition"], how="left")
        .join(behind, on=["stream_name", "topic", "partition"], how="left")
        .select(
            "stream_name",
            "topic",
            "partition",
            "planned_end",
            "log_end",
            (F.col("log_end") - F.col("planned_end")).alias("lag_offsets"),
            F.coalesce("lag_records", F.lit(0)).cast("bigint").alias("lag_records"),
        )
    )


# Reference SQL (DuckDB dialect) for the offset-log check: a batch planned with
# several ranges is walked by its smallest start and largest end.
CHECKPOINT_RANGE_AUDIT_SQL = """
WITH plan AS (SELECT DISTINCT * FROM checkpoint_offsets),
per_batch AS (
    SELECT stream_name, topic, "partition", batch_id,
           min(start_offset) AS start_offset,
           max(end_offset) AS end_offset,
           count(*) AS ranges,
           bool_or(end_offset = start_offset) AS empty
    FROM plan
    GROUP BY stream_name, topic, "partition", batch_id
),
walked AS (
    SELECT *, lag(end_offset) OVER (PARTITION BY stream_name, topic, "partition" ORDER BY batch_id) AS prev_end
    FROM per_batch
)
SELECT stream_name, topic, "partition",
       count(*) AS batches,
       count(*) FILTER (WHERE empty) AS empty_ranges,
       count(*) FILTER (WHERE start_offset > prev_end) AS gaps,
       count(*) FILTER (WHERE start_offset < prev_end) AS overlaps,
       count(*) FILTER (WHERE ranges > 1) AS conflicting,
       max(end_offset) AS covered_until
FROM walked
GROUP BY stream_name, topic, "partition"
"""


def checkpoint_range_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per stream and partition: batches, empty ranges, gaps, overlaps, conflicting re-plans, coverage."""
    keys = ["stream_name", "topic", "partition"]
    plan = planned_batches(spark, base)
    per_batch = plan.groupBy(*keys, "batch_id").agg(
        F.min("start_offset").alias("start_offset"),
        F.max("end_offset").alias("end_offset"),
        F.count(F.lit(1)).alias("_ranges"),
        F.max(F.col("end_offset") == F.col("start_offset")).alias("_empty"),
    )
    per_batch = per_batch.withColumn("_chunk", F.floor(F.col("batch_id") / F.lit(BATCH_CHUNK)))
    walked = with_previous(per_batch, keys, ["batch_id"], "_chunk", ["end_offset"])
    return walked.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("batches"),
        F.count(F.when(F.col("_empty"), 1)).alias("empty_ranges"),
        F.count(F.when(F.col("start_offset") > F.col("prev_end_offset"), 1)).alias("gaps"),
        F.count(F.when(F.col("start_offset") < F.col("prev_end_offset"), 1)).alias("overlaps"),
        F.count(F.when(F.col("_ranges") > 1, 1)).alias("conflicting"),
        F.max("end_offset").alias("covered_until"),
    )


def _stream_sinks(plan: DataFrame) -> DataFrame:
    streams = plan.select("stream_name").distinct()
    return streams.select("stream_name", F.explode(F.array(*[F.lit(s) for s in SINKS])).alias("sink"))


def uncommitted_batches(spark: SparkSession, base: str) -> DataFrame:
    """Per stream, sink and planned batch the sink never committed: offsets the batch covers."""
    plan = planned_batches(spark, base)
    per_batch = plan.groupBy("stream_name", "batch_id").agg(
        F.sum(F.col("end_offset") - F.col("start_offset")).alias("offsets_planned")
    )
    expected = per_batch.join(_stream_sinks(plan), on="stream_name")
    return expected.join(commits(spark, base), on=["stream_name", "sink", "batch_id"], how="left_anti").select(
        "stream_name", "sink", "batch_id", "offsets_planned"
    )


def replay_plan(plan: DataFrame, committed: DataFrame) -> DataFrame:
    """Per stream, sink and partition: last committed batch, batches to replay, their offset range, resume point."""
    last = committed.groupBy("stream_name", "sink").agg(F.max("batch_id").alias("last_committed"))
    keys = ["stream_name", "sink", "topic", "partition"]
    joined = plan.join(last, on="stream_name")
    pending = F.col("batch_id") > F.col("last_committed")
    return joined.groupBy(*keys).agg(
        F.max("last_committed").alias("last_committed"),
        F.count_distinct(F.when(pending, F.col("batch_id"))).alias("pending_batches"),
        F.min(F.when(pending, F.col("start_offset"))).alias("replay_from"),
        F.max(F.when(pending, F.col("end_offset"))).alias("replay_until"),
        F.max("end_offset").alias("resume_offset"),
    )


def delivery_times(records: DataFrame, plan: DataFrame, marks: DataFrame) -> DataFrame:
    """(stream_name, sink, partition, offset, timestamp, delivered_at) for every record that a stream's sink should get.

    A record is delivered when the first batch that covers it is committed; null if none is. Ranges are cut at every
    ``RANGE_CHUNK`` offsets and listed per chunk, so each record meets one list, of the few ranges near it.
    """
    first = marks.groupBy("stream_name", "sink", "batch_id").agg(F.min("committed_at").alias("committed_at"))
    chunk = lambda c: F.floor(c / F.lit(RANGE_CHUNK))
    ranges = plan.where("end_offset > start_offset").join(first, ["stream_name", "batch_id"]).select(
        "topic", "partition", F.struct("stream_name", "sink", "start_offset", "end_offset", "committed_at").alias("range"),
        F.explode(F.sequence(chunk(F.col("start_offset")), chunk(F.col("end_offset") - 1))).alias("_chunk"),
    )
    near = ranges.groupBy("topic", "partition", "_chunk").agg(F.collect_list("range").alias("_near"))
    sinks = marks.select("stream_name", "sink").distinct().join(plan.select("stream_name", "topic", "partition").distinct(), "stream_name")
    # One row for each topic partition.
    sinks = F.broadcast(sinks.groupBy("topic", "partition").agg(F.collect_list(F.struct("stream_name", "sink")).alias("_sinks")))
    due = records.join(sinks, ["topic", "partition"]).withColumn("_chunk", chunk(F.col("offset")))
    due = due.join(near, ["topic", "partition", "_chunk"], "left").withColumn("_to", F.explode("_sinks"))
    covers = lambda r: (
        (F.col("offset") >= r["start_offset"]) & (F.col("offset") < r["end_offset"])
        & (r["stream_name"] == F.col("_to.stream_name")) & (r["sink"] == F.col("_to.sink"))
    )
    delivered = F.array_min(F.transform(F.filter("_near", covers), lambda r: r["committed_at"]))
    return due.select("_to.stream_name", "_to.sink", "partition", "offset", "timestamp", delivered.alias("delivered_at"))


def delivery_latency(spark: SparkSession, base: str) -> DataFrame:
    """Per stream, sink and day: readings, those delivered, and mean, 95th percentile and largest latency in seconds.

    The percentile is exact: latencies are counted and walked in order, an hour of latency at a time.
    """
    records = distinct_records(readings(spark, base).select(*ENV, "timestamp"))
    marks = read_table(spark, base, "sink_commits").select("stream_name", "sink", "batch_id", "committed_at").distinct()
    times = delivery_times(records, planned_batches(spark, base).where(F.col("topic") == READINGS), marks)
    group = ["stream_name", "sink", "day"]
    late = F.unix_micros("delivered_at") - F.unix_micros("timestamp")
    counted = times.select("stream_name", "sink", utc_day(F.col("timestamp")).alias("day"), late.alias("us")).groupBy(*group, "us").agg(F.count(F.lit(1)).alias("n"))
    # The totals and the walk in order both read the counts.
    counted = materialize(counted)
    total = counted.groupBy(*group).agg(
        F.sum("n").alias("records"),
        F.coalesce(F.sum(F.when(F.col("us").isNotNull(), F.col("n"))), F.lit(0)).alias("delivered"),
        (F.sum(F.col("us").cast("decimal(38,0)") * F.col("n")) / 1_000_000).cast("double").alias("_sum"),
        (F.max("us") / 1_000_000).alias("max_s"),
    )
    hours = counted.where("us IS NOT NULL").withColumn("_hour", F.floor(F.col("us") / 3_600_000_000))
    walked = with_running(hours, group, ["us"], "_hour", F.col("n"), "_upto").join(total, group)
    p95 = walked.where(F.col("_upto") * 100 >= F.col("delivered") * 95).groupBy(*group).agg((F.min("us") / 1_000_000).alias("p95_s"))
    mean = F.when(F.col("delivered") > 0, F.col("_sum") / F.col("delivered")).alias("mean_s")
    return total.join(p95, group, "left").select(*group, "records", "delivered", mean, "p95_s", "max_s")


# ---------------------------------------------------------------- heartbeats


def heartbeat_objects(spark: SparkSession, base: str) -> DataFrame:
    """Distinct heartbeat records whose payload is one JSON object with a JSON-string byq, typed members beside."""
    return typed_heartbeats(distinct_records(subscribe(messages(spark, base), [HEARTBEATS])))


def typed_heartbeats(recs: DataFrame) -> DataFrame:
    """Heartbeat records with a JSON-string byq: status and fw as sent strings, integer uptime_s (batch or stream)."""
    typed = recs.select(*ENV, "timestamp", J.parse_object(utf8_text(F.col("value"))).alias("_o"))
    for name in ("byq", "status", "fw", "uptime_s"):
        typed = typed.withColumn(f"m_{name}", J.member(F.col("_o"), name))
    typed = typed.select(
        *ENV,
        "timestamp",
        F.when(J.json_kind(F.col("m_byq")) == "string", F.try_variant_get("m_byq", "$", "string")).alias("byq"),
        F.when(J.json_kind(F.col("m_status")) == "string", F.try_variant_get("m_status", "$", "string")).alias("status"),
        F.when(J.json_kind(F.col("m_fw")) == "string", F.try_variant_get("m_fw", "$", "string")).alias("fw"),
        F.when(J.is_integer_value(F.col("m_uptime_s")), F.try_variant_get("m_uptime_s", "$", "bigint")).alias("uptime_s"),
    )
    return keep_rows(typed, F.col("byq").isNotNull())


def latest_status(beats: DataFrame) -> DataFrame:
    """Latest status per byq by (timestamp, partition, offset) and the number of distinct records."""
    order = F.struct("timestamp", "partition", "offset")
    latest = F.max_by(F.struct("status", "fw", "uptime_s", "timestamp"), order)
    return beats.groupBy("byq").agg(latest.alias("_l"), F.count(F.lit(1)).alias("beats")).select(
        "byq",
        F.col("_l.status").alias("status"),
        F.col("_l.fw").alias("fw"),
        F.col("_l.uptime_s").alias("uptime_s"),
        F.col("_l.timestamp").alias("seen_at"),
        "beats",
    )


def heartbeat_latest_status_batch(spark: SparkSession, base: str) -> DataFrame:
    """Latest reported status per device from the heartbeat topic, computed as one batch."""
    return latest_status(heartbeat_objects(spark, base))


def silent_devices(spark: SparkSession, base: str) -> DataFrame:
    """Devices with a heartbeat in the last hour whose SQL-route readings stopped over six hours ago or never came."""
    horizon = messages(spark, base).agg(F.max("timestamp")).scalar()
    beats = heartbeat_objects(spark, base).groupBy("byq").agg(F.max("timestamp").alias("last_beat"))
    reads = (
        sql_accepted_rows_with_time(spark, base)
        .where(F.col("byq").isNotNull())
        .groupBy("byq")
        .agg(F.max("timestamp").alias("last_reading"))
    )
    joined = beats.join(reads, on="byq", how="left")
    recent = F.col("last_beat") >= horizon - F.expr("INTERVAL 1 HOUR")
    quiet = F.col("last_reading").isNull() | (F.col("last_reading") < horizon - F.expr("INTERVAL 6 HOURS"))
    return joined.where(recent & quiet).select(
        "byq", "last_beat", "last_reading", (seconds_between(horizon, F.col("last_reading")) / 3600.0).alias("silent_hours")
    )


def sql_accepted_rows_with_time(spark: SparkSession, base: str) -> DataFrame:
    p = D.sql_values(prepared_readings(spark, base))
    return D.accepted(p.select(*ENV, "timestamp", "byq", "address", "temperature", "humidity", "reject_reason"))


def status_transition_log(spark: SparkSession, base: str) -> DataFrame:
    """Every change of a device's heartbeat status, in (timestamp, partition, offset) order per device."""
    hb = distinct_records(heartbeats(spark, base))
    ok = D.accepted(hb).select("byq", "status", "timestamp", "partition", "offset")
    ok = ok.withColumn("_day", utc_day(F.col("timestamp")))
    walked = with_previous(ok, ["byq"], ["timestamp", "partition", "offset"], "_day", ["status"])
    changed = F.col("prev_status").isNotNull() & ~F.col("status").eqNullSafe(F.col("prev_status"))
    return walked.where(changed).select(
        "byq",
        F.col("timestamp").alias("changed_at"),
        "partition",
        "offset",
        F.col("prev_status").alias("from_status"),
        F.col("status").alias("to_status"),
    )


def status_spans(beats: DataFrame) -> DataFrame:
    """(byq, status, start, stop): how long each heartbeat's status holds, in microseconds since the epoch.

    It holds until the device's next heartbeat, but no longer than the session timeout.
    """
    order = ["timestamp", "partition", "offset"]
    walked = with_previous(beats.withColumn("_day", utc_day(F.col("timestamp"))), ["byq"], order, "_day", ["status", "timestamp"])
    start = F.unix_micros("prev_timestamp")
    ended = walked.where("prev_timestamp IS NOT NULL").select(
        "byq", F.col("prev_status").alias("status"), start.alias("start"), F.least(F.unix_micros("timestamp"), start + STATUS_HOLDS_US).alias("stop")
    )
    last = beats.groupBy("byq").agg(F.max_by(F.struct("status", "timestamp"), F.struct(*order)).alias("_last"))
    at = F.unix_micros("_last.timestamp")
    return ended.unionByName(last.select("byq", F.col("_last.status").alias("status"), at.alias("start"), (at + STATUS_HOLDS_US).alias("stop")))


def device_status_time(spark: SparkSession, base: str) -> DataFrame:
    """Seconds that each device spent in each heartbeat status per UTC day."""
    day_us = 86_400_000_000
    first, last = F.floor(F.col("start") / day_us), F.floor((F.col("stop") - 1) / day_us)
    days = status_spans(heartbeat_objects(spark, base)).where("stop > start").withColumn("_n", F.explode(F.sequence(first, last)))
    held = F.least("stop", (F.col("_n") + 1) * day_us) - F.greatest("start", F.col("_n") * day_us)
    per = days.groupBy("byq", F.date_from_unix_date(F.col("_n").cast("int")).alias("day"), "status").agg(F.sum(held).alias("_held"))
    return per.select("byq", "day", "status", (F.col("_held") / 1_000_000).alias("seconds"))


# ---------------------------------------------------------------- stores


def sql_table_duplicate_rows(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the SQL readings table that occur more than once, with their count."""
    rows = read_table(spark, base, "reading_rows")
    cols = ["byq", "address", "temperature", "humidity"]
    return rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def repaired_reading_rows(rows: DataFrame) -> DataFrame:
    """The text 'null' in byq or address becomes NULL; exact repeated rows are dropped."""
    def fix(c: str):
        return F.when(F.col(c) == "null", F.lit(None).cast("string")).otherwise(F.col(c))

    return rows.select(fix("byq").alias("byq"), fix("address").alias("address"), "temperature", "humidity").distinct()


def reading_rows_cleanup(spark: SparkSession, base: str) -> DataFrame:
    """Repair the legacy SQL readings table and write the repaired rows as its new contents."""
    run = run_dir(spark, "reading_rows_cleanup")
    repaired_reading_rows(read_table(spark, base, "reading_rows")).write.parquet(f"{run}/reading_rows")
    return spark.read.parquet(f"{run}/reading_rows")


RQ_POSITION = r"^readings:([0-9]+):([0-9]+)$"


def keyed_source_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Each keyed row keyed by a record position compared with that record's strict decode."""
    keyed = read_table(spark, base, "keyed_readings").where(F.col("rq").rlike(RQ_POSITION))
    keyed = keyed.select(
        "rq",
        F.regexp_extract("rq", RQ_POSITION, 1).try_cast("int").alias("partition"),
        F.regexp_extract("rq", RQ_POSITION, 2).try_cast("bigint").alias("offset"),
        *[F.col(c).alias(f"old_{c}") for c in ("byq", "address", "temperature", "humidity")],
    )
    recs = D.keyed_values(D.prepare_readings(distinct_records(readings(spark, base))))
    recs = recs.select("partition", "offset", "byq", "address", "temperature", "humidity", "reject_reason", F.lit(True).alias("_seen"))
    joined = keyed.join(recs, on=["partition", "offset"], how="left")
    cols = ("address", "byq", "humidity", "temperature")
    diffs = F.filter(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"old_{c}")), F.lit(c)) for c in cols]), lambda x: x.isNotNull()
    )
    status = (
        F.when(F.col("_seen").isNull(), "missing_record")
        .when(F.col("reject_reason").isNotNull(), "rejected")
        .when(F.size(diffs) > 0, "differs")
        .otherwise("same")
    )
    empty = F.array().cast("array<string>")
    return joined.select(
        "rq", "partition", "offset", status.alias("status"), F.when(status == "differs", diffs).otherwise(empty).alias("diff_columns")
    )


def device_site_changes(spark: SparkSession, base: str) -> DataFrame:
    """Devices reporting under two or more exact site texts on the SQL route."""
    rows = sql_accepted_rows_with_time(spark, base).where(F.col("byq").isNotNull() & F.col("address").isNotNull())
    pairs = rows.groupBy("byq", "address").agg(F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"))
    per = pairs.groupBy("byq").agg(
        F.count(F.lit(1)).alias("sites"),
        F.array_sort(F.collect_list("address")).alias("addresses"),
        F.min("_first").alias("first_seen"),
        F.max("_last").alias("last_seen"),
    )
    return per.where(F.col("sites") >= 2)
