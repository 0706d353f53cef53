"""Analytics over decoded readings: device state, site summaries, alerts, smoothing, sketches.

Per-device sequences (episodes, gaps, smoothing) are ordered by
``(timestamp, partition, offset)``. One device can send a large share of all
readings, so those jobs never put a device's whole history in one task: they
cut it into one-minute chunks and carry state across chunks through one small
summary row per chunk (see ``operators.sequence``). Group counts use map-side
partial aggregation, and sketches keep a fixed memory per group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from ..functions.text import utf8_text
from ..functions.time import seconds_between, utc_day, utc_hour_of_day, utc_trunc
from ..operators import decode as D
from ..operators.sequence import with_previous, with_running
from ..operators.skew import salted_join, with_total
from ..streaming.runner import materialize
from .decoding import distinct_records, readings
from .ingest import SQL_COLUMNS

ENV = list(D.ENVELOPE)
ORDER = ["timestamp", "partition", "offset"]
# Seconds per chunk of a device's sequence; bounds the rows one window task sorts.
SEQUENCE_CHUNK_S = 60
THRESHOLD = 85.0
EWMA_ALPHA = 0.2
GAP_MINUTES = 30
TOP_DEVICES = 20


# ---------------------------------------------------------------- inputs


def keyed_rows(records: DataFrame) -> DataFrame:
    """Records accepted on the keyed route: envelope, timestamp and the four typed values."""
    routed = D.keyed_values(D.prepare_readings(records))
    return D.accepted(routed).select(*ENV, "timestamp", "byq", "address", "temperature", "humidity")


def sql_rows_timed(records: DataFrame) -> DataFrame:
    """Records accepted on the SQL route: envelope, timestamp and the four SQL values."""
    routed = D.sql_values(D.prepare_readings(records))
    return D.accepted(routed).select(*ENV, "timestamp", *SQL_COLUMNS)


def distinct_keyed(spark: SparkSession, base: str) -> DataFrame:
    """Keyed-route rows, each record position once.

    Copies of a record are identical, so decoding first and deduplicating the
    narrow typed rows gives the same result while the shuffle carries a few
    typed columns instead of the raw payload.
    """
    return distinct_records(keyed_rows(readings(spark, base)))


def distinct_sql(spark: SparkSession, base: str) -> DataFrame:
    """SQL-route rows, each record position once (decoded before the deduplicating shuffle)."""
    return distinct_records(sql_rows_timed(readings(spark, base)))


def _chunk(df: DataFrame) -> DataFrame:
    return df.withColumn("_chunk", utc_trunc(F.col("timestamp"), SEQUENCE_CHUNK_S))


# ---------------------------------------------------------------- device state


def latest_by(df: DataFrame, key: str, values: list[str], order: list[str], at: str) -> DataFrame:
    """One row per ``key``: ``values`` of the row with the largest ``order``, its time as ``at``.

    ``max_by`` aggregates partially on each task before the shuffle, so a hot
    key sends one row per task.
    """
    latest = F.max_by(F.struct(*values, F.col(order[0]).alias("_at")), F.struct(*order))
    agg = df.groupBy(key).agg(latest.alias("_l"))
    return agg.select(key, *[F.col(f"_l.{v}").alias(v) for v in values], F.col("_l._at").alias(at))


def device_latest(keyed: DataFrame) -> DataFrame:
    """Last known reading of every device by (timestamp, partition, offset)."""
    return latest_by(keyed, "byq", ["address", "temperature", "humidity"], ORDER, "reading_at")


def device_latest_reading(spark: SparkSession, base: str) -> DataFrame:
    """Device state table kept current by a stream; returns the table after the stream has run."""
    from ..streaming.state import latest_state_stream
    from .ingest import readings_stream

    stream = keyed_rows(readings_stream(spark, base))
    return latest_state_stream(
        spark, stream, "byq", ["address", "temperature", "humidity"], ORDER, "reading_at", "device_latest_reading"
    )


# ---------------------------------------------------------------- site summaries


def site_daily(sql_rows: DataFrame) -> DataFrame:
    """Readings, reporting devices and mean and peak metrics per site and UTC day."""
    return sql_rows.groupBy("address", utc_day(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("byq").alias("devices"),
        F.avg("temperature").alias("avg_temperature"),
        F.avg("humidity").alias("avg_humidity"),
        F.max("temperature").alias("max_temperature"),
    )


def site_daily_summary(spark: SparkSession, base: str) -> DataFrame:
    """Each site per UTC day from the SQL route, every distinct record once."""
    return site_daily(distinct_sql(spark, base))


def humidity_range_violations(spark: SparkSession, base: str) -> DataFrame:
    """Distinct keyed-route readings with humidity below 0 or above 100 percent."""
    rows = distinct_keyed(spark, base)
    return rows.where((F.col("humidity") < 0) | (F.col("humidity") > 100)).select(*ENV, "byq", "humidity", "timestamp")


def normalized_address(address: F.Column) -> F.Column:
    """Site text trimmed, inner white space runs made one space, Unicode lower case.

    ``(?U)`` makes ``\\s`` match every Unicode white space character (such as
    no-break and ideographic spaces), not only the ASCII ones; each run becomes
    one plain space, which ``trim`` then removes at the ends.
    """
    return F.lower(F.trim(F.regexp_replace(address, r"(?U)\s+", " ")))


def address_variants(spark: SparkSession, base: str) -> DataFrame:
    """Normalised site names that occur under two or more raw spellings on the SQL route."""
    rows = sql_rows_timed(readings(spark, base)).where(F.col("address").isNotNull())
    per_raw = rows.groupBy("address").agg(F.count(F.lit(1)).alias("_n"))
    per_norm = per_raw.groupBy(normalized_address(F.col("address")).alias("address_norm")).agg(
        F.array_sort(F.collect_list("address")).alias("variants"),
        F.sum("_n").alias("records"),
    )
    return per_norm.where(F.size("variants") >= 2)


# ---------------------------------------------------------------- alerts and series


def threshold_episodes(keyed: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Maximal runs of consecutive readings of a device at or above ``threshold``.

    A reading below the threshold separates runs, so every reading of one run
    has the same number of separators before it; that count names the run.
    """
    hot = F.col("temperature") >= F.lit(threshold)
    walked = with_running(
        _chunk(keyed), ["byq"], ORDER, "_chunk", F.when(hot, 0).otherwise(1), "_run", how="sum"
    )
    runs = walked.where(F.col("temperature") >= F.lit(threshold))
    return runs.groupBy("byq", "_run").agg(
        F.min("timestamp").alias("started_at"),
        F.max("timestamp").alias("ended_at"),
        F.count(F.lit(1)).alias("readings"),
        F.max("temperature").alias("peak"),
    ).drop("_run")


def temperature_threshold_alerts(spark: SparkSession, base: str) -> DataFrame:
    """One alert per episode of a device's temperature staying at or above 85.0."""
    return threshold_episodes(distinct_keyed(spark, base))


def reading_gaps(rows: DataFrame, minutes: float = GAP_MINUTES) -> DataFrame:
    """Consecutive timestamps of a device more than ``minutes`` apart."""
    walked = with_previous(_chunk(rows), ["device"], ORDER, "_chunk", ["timestamp"])
    gap = seconds_between(F.col("timestamp"), F.col("prev_timestamp")) / 60.0
    return walked.where(F.col("prev_timestamp").isNotNull() & (gap > minutes)).select(
        "device", F.col("prev_timestamp").alias("gap_start"), F.col("timestamp").alias("gap_end"), gap.alias("gap_minutes")
    )


def reading_gap_report(spark: SparkSession, base: str) -> DataFrame:
    """Gaps over thirty minutes between consecutive readings records of each device (record key)."""
    recs = distinct_records(readings(spark, base)).select(*ENV, "timestamp", utf8_text(F.col("key")).alias("device"))
    return reading_gaps(recs.where(F.col("device").isNotNull()))


EWMA_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("byq", StringType()),
        StructField("timestamp", LongType()),
        StructField("temperature", DoubleType()),
        StructField("ewma", DoubleType()),
    ]
)
CARRY_SCHEMA = StructType(
    [StructField("byq", StringType()), StructField("_chunk", LongType()), StructField("carry", DoubleType())]
)


def _chunk_carries(alpha: float):
    """Per device, in chunk order: the smoothed value entering each chunk.

    Input rows are chunk summaries sorted by device and chunk: the chunk's
    size ``n``, its end value from a zero start ``local_end``, and the
    device's first temperature. Only summaries pass through here, one row per
    device and minute.
    """

    def carries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        device, value = None, 0.0
        for pdf in batches:
            decay = (1.0 - alpha) ** pdf["n"].to_numpy(dtype="float64")
            local = pdf["local_end"].to_numpy(dtype="float64")
            first = pdf["first_temperature"].to_numpy(dtype="float64")
            devices = pdf["byq"].to_numpy()
            out = np.empty(len(pdf))
            for i in range(len(pdf)):
                if devices[i] != device:
                    device, value = devices[i], first[i]
                out[i] = value
                value = decay[i] * value + local[i]
            yield pd.DataFrame({"byq": pdf["byq"], "_chunk": pdf["_chunk"], "carry": out})

    return carries


def _smooth_chunks(alpha: float):
    """Exponential smoothing of readings sorted by device, chunk and order, each chunk from its carry.

    A chunk's first reading ``x`` becomes ``alpha * x + (1 - alpha) * carry``;
    the recurrence then advances one position at a time for all chunks of the
    Arrow batch together, so the Python steps number the longest chunk, not
    the rows. A chunk cut by a batch boundary continues from the last value
    before it.
    """

    def smooth(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last_key, last_value = None, 0.0
        for pdf in batches:
            n = len(pdf)
            if n == 0:
                continue
            byq = pdf["byq"].to_numpy()
            chunk = pdf["_chunk"].to_numpy()
            starts = np.ones(n, dtype=bool)
            starts[1:] = (byq[1:] != byq[:-1]) | (chunk[1:] != chunk[:-1])
            start_value = pdf["carry"].to_numpy(dtype="float64").copy()
            if last_key is not None and (byq[0], chunk[0]) == last_key:
                start_value[0] = last_value
            x = pdf["temperature"].to_numpy(dtype="float64")
            index = np.arange(n)
            position = index - np.maximum.accumulate(np.where(starts, index, 0))
            order = np.argsort(position, kind="stable")
            counts = np.bincount(position)
            y = np.empty(n)
            first = order[: counts[0]]
            y[first] = alpha * x[first] + (1.0 - alpha) * start_value[first]
            done = counts[0]
            for c in counts[1:]:
                idx = order[done : done + c]
                y[idx] = (1.0 - alpha) * y[idx - 1] + alpha * x[idx]
                done += c
            out = pdf[["topic", "partition", "offset", "byq", "timestamp", "temperature"]].copy()
            out["ewma"] = y
            last_key, last_value = (byq[-1], chunk[-1]), float(y[-1])
            yield out

    return smooth


def ewma(keyed: DataFrame, alpha: float = EWMA_ALPHA) -> DataFrame:
    """Exponentially weighted moving average of each device's temperature, in reading order.

    The first reading's value is its temperature; each next one is
    ``alpha * t + (1 - alpha) * previous``. Each one-minute chunk's end value
    from a zero start and its size are computed in the JVM; a pass over those
    small chunk summaries gives the value entering each chunk; the readings,
    spread over tasks by (device, chunk) and sorted, are then smoothed in
    Arrow batches with pandas. No task holds more than its share of chunks.
    """
    # Times travel as microseconds: pandas would take them for local time, which repeats an hour when clocks go back.
    chunked = _chunk(keyed.select(*ENV, "timestamp", "byq", "temperature"))
    rows = materialize(chunked.withColumns({c: F.unix_micros(c) for c in ("timestamp", "_chunk")}))
    w = Window.partitionBy("byq", "_chunk").orderBy(*ORDER)
    w_all = Window.partitionBy("byq", "_chunk")
    ranked = rows.withColumn("_i", F.row_number().over(w)).withColumn("_n", F.count(F.lit(1)).over(w_all))
    weight = F.lit(alpha) * F.pow(F.lit(1.0 - alpha), (F.col("_n") - F.col("_i")).cast("double"))
    summary = ranked.groupBy("byq", "_chunk").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(weight * F.col("temperature")).alias("local_end"),
        F.min_by("temperature", F.struct(*ORDER)).alias("_first"),
    )
    first = summary.groupBy("byq").agg(F.min_by("_first", "_chunk").alias("first_temperature"))
    ordered = summary.join(first, on="byq").repartition("byq").sortWithinPartitions("byq", "_chunk")
    carries = ordered.mapInPandas(_chunk_carries(alpha), CARRY_SCHEMA)
    with_carry = rows.join(carries, on=["byq", "_chunk"])
    sorted_rows = with_carry.repartition("byq", "_chunk").sortWithinPartitions("byq", "_chunk", *ORDER)
    smoothed = sorted_rows.mapInPandas(_smooth_chunks(alpha), EWMA_SCHEMA)
    return smoothed.withColumn("timestamp", F.timestamp_micros("timestamp"))


def temperature_ewma(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct keyed-route reading with its device's smoothed temperature (alpha 0.2)."""
    return ewma(distinct_keyed(spark, base))


def regular_series(keyed: DataFrame, step_s: int = 900, longest_gap_s: int = 1800) -> DataFrame:
    """Each device's temperature and humidity at every full step of time, on straight lines between its readings.

    Steps inside gaps of more than ``longest_gap_s`` stay empty, as do those before the first and after the last
    reading. Of readings with the same time the last by position counts.
    """
    values = ["timestamp", "temperature", "humidity"]
    best = keyed.groupBy("byq", "timestamp").agg(F.max_by(F.struct("temperature", "humidity"), F.struct("partition", "offset")).alias("v"))
    walked = with_previous(_chunk(best.select("byq", "timestamp", "v.*")), ["byq"], ["timestamp"], "_chunk", values)
    step, at, before = step_s * 1_000_000, F.unix_micros("timestamp"), F.unix_micros("prev_timestamp")
    near = F.coalesce(at - before <= longest_gap_s * 1_000_000, F.lit(False))
    last = F.floor(at / step)
    first = F.when(near, F.floor(before / step) + 1).otherwise(F.ceil(at / step))
    grid = walked.withColumn("_g", F.explode(F.when(first <= last, F.sequence(first, last)))).withColumn("_g", F.col("_g") * step)
    part = (F.col("_g") - before) / (at - before)
    line = lambda c: F.when(F.col("_g") == at, F.col(c)).otherwise(F.col(f"prev_{c}") + (F.col(c) - F.col(f"prev_{c}")) * part).alias(c)
    return grid.select("byq", F.timestamp_micros("_g").alias("time"), line("temperature"), line("humidity"))


def regular_interval_series(spark: SparkSession, base: str) -> DataFrame:
    """Keyed-route readings brought onto a common quarter-hour grid."""
    return regular_series(distinct_keyed(spark, base))


def anomaly_scores(keyed: DataFrame) -> DataFrame:
    """Robust score of each reading against its device's readings in the same UTC hour of day.

    The baseline is the median and the median absolute deviation of the
    device's temperatures at that hour of day (approximate percentiles with a
    fixed memory per group); ``score = 0.6745 * (t - median) / mad``, which is
    about a standard z-score for normal data and NULL when the device never
    varies at that hour. ``|score| > 3.5`` is flagged.
    """
    rows = keyed.withColumn("hour_of_day", utc_hour_of_day(F.col("timestamp")))
    group = ["byq", "hour_of_day"]
    base = rows.groupBy(*group).agg(
        F.percentile_approx("temperature", 0.5, 10000).alias("median"), F.count(F.lit(1)).alias("baseline_readings")
    )
    dev = salted_join(rows, base, group, ENV).withColumn("_absdev", F.abs(F.col("temperature") - F.col("median")))
    mad = dev.groupBy(*group).agg(F.percentile_approx("_absdev", 0.5, 10000).alias("mad"))
    scored = salted_join(dev, mad, group, ENV)
    score = F.when(F.col("mad") > 0, F.lit(0.6745) * (F.col("temperature") - F.col("median")) / F.col("mad"))
    return scored.select(
        *ENV,
        "byq",
        "timestamp",
        "hour_of_day",
        "temperature",
        "median",
        "mad",
        "baseline_readings",
        score.alias("score"),
        F.coalesce(F.abs(score) > 3.5, F.lit(False)).alias("anomalous"),
    )


def temperature_anomaly_scores(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct keyed-route reading scored against its device's same-hour baseline."""
    return anomaly_scores(distinct_keyed(spark, base))


# ---------------------------------------------------------------- volumes and sketches


# Reference SQL (DuckDB dialect) of the device volume reports.
TOP_DEVICES_BY_VOLUME_SQL = """
WITH recs AS (SELECT DISTINCT "partition", "offset", key FROM messages WHERE topic = 'readings'),
counts AS (SELECT decode(key) AS device, count(*) AS records FROM recs WHERE key IS NOT NULL GROUP BY 1)
SELECT device, records, CAST(row_number() OVER (ORDER BY records DESC, device ASC) AS INTEGER) AS rank
FROM counts
QUALIFY rank <= 20
"""

HEAVY_HITTER_DEVICES_SQL = """
WITH rows AS (SELECT decode(key) AS device FROM messages WHERE topic = 'readings' AND key IS NOT NULL),
counts AS (SELECT device, count(*) AS est_records FROM rows GROUP BY 1)
SELECT device, est_records FROM counts
WHERE est_records > 0.01 * (SELECT count(*) FROM rows)
"""

def device_record_counts(spark: SparkSession, base: str) -> DataFrame:
    """Distinct readings records per non-null record key."""
    recs = distinct_records(readings(spark, base)).select(utf8_text(F.col("key")).alias("device"))
    return recs.where(F.col("device").isNotNull()).groupBy("device").agg(F.count(F.lit(1)).alias("records"))


def top_devices_by_volume(spark: SparkSession, base: str, n: int = TOP_DEVICES) -> DataFrame:
    """The ``n`` devices with the most distinct readings records, ranked without gaps.

    A top-k: each task keeps its own ``n`` best rows, so only ``n`` rows per
    task are merged.
    """
    counts = device_record_counts(spark, base)
    top = counts.orderBy(F.col("records").desc(), F.col("device").asc()).limit(n)
    return top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("records").desc(), F.col("device").asc())).cast("int")
    )


def heavy_hitter_devices(spark: SparkSession, base: str, support: float = 0.01) -> DataFrame:
    """Devices with more than ``support`` of all readings rows (NULL keys excluded).

    One pass: per-device counts are combined on each task before the shuffle,
    so the hot device costs one row per task, and the total comes from the same
    aggregation. Counts are exact, which satisfies any error bound.
    """
    rows = readings(spark, base).select(utf8_text(F.col("key")).alias("device")).where(F.col("device").isNotNull())
    counts = rows.groupBy("device").agg(F.count(F.lit(1)).alias("est_records"))
    return with_total(counts, "est_records", "_total").where(F.col("est_records") > F.lit(support) * F.col("_total")).drop(
        "_total"
    )


def approx_distinct_devices_per_site(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct devices per site and UTC day on the SQL route."""
    rows = sql_rows_timed(readings(spark, base))
    return rows.groupBy("address", utc_day(F.col("timestamp")).alias("day")).agg(
        F.approx_count_distinct("byq", rsd).cast("double").alias("devices_est")
    )


def approx_temperature_quantiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Median, 95th and 99th percentile of SQL-route temperature per site, with a rank error under 1%.

    ``percentile_approx`` keeps a fixed-size summary per group whose relative
    rank error is ``1 / accuracy``.
    """
    rows = distinct_sql(spark, base).where(F.col("temperature").isNotNull())
    q = F.percentile_approx("temperature", [0.5, 0.95, 0.99], accuracy)
    agg = rows.groupBy("address").agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
    return agg.select(
        "address", "readings", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(("p50", "p95", "p99"))]
    )
