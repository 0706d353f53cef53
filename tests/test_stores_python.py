"""Archive, retention, rename repair, delivery latency and the regular grid against plain-Python versions."""

from __future__ import annotations

import json
import math
import os
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F
from gridpulse.plans import analytics, archive, audits
from gridpulse.sources.topic import ENVELOPE_COLUMNS, READINGS, read_table, topic_stream
from gridpulse.streaming.runner import run_dir

from .test_devices_python import DAY, records

HOUR = DAY // 24


@pytest.fixture(params=["tables", "odd_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def points(frame) -> dict:
    """{(measurement, byq, address, microseconds): (temperature, humidity)}, values rounded."""
    rows = frame.select("measurement", "byq", "address", F.unix_micros("time"), "temperature", "humidity").collect()
    found = {tuple(r)[:4]: tuple(None if v is None else round(v, 6) for v in r[4:]) for r in rows}
    assert len(found) == len(rows)
    return found


def test_archive_holds_every_record_once(spark, folder):
    run = run_dir(spark, "archive")
    every = read_table(spark, folder, "messages").select(*ENVELOPE_COLUMNS)
    for part in (1, 0):
        every.where(F.pmod("offset", F.lit(2)) == part).write.mode("append").parquet(f"{run}/topic")
        archive.archive_records(topic_stream(spark, f"{run}/topic"), f"{run}/archive")
    found = archive.archived(spark, f"{run}/archive")
    assert found.where(F.col("day") != F.to_date(F.col("timestamp"))).count() == 0
    rows = lambda df: sorted(map(tuple, df.select(*ENVELOPE_COLUMNS).collect()), key=repr)
    assert rows(found) == rows(every.dropDuplicates(["topic", "partition", "offset"]))
    want = defaultdict(list)
    for topic, partition, offset, at, size in {(r.topic, r.partition, r.offset, r.at, r.n or 0) for r in every.select("*", F.unix_micros("timestamp").alias("at"), F.octet_length("value").alias("n")).collect()}:
        want[topic, at // DAY, partition].append((offset, size))
    manifest = archive.topic_archive(spark, folder).withColumn("day", F.unix_date("day")).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in manifest} == {k: (len(v), min(v)[0], max(v)[0], sum(n for _, n in v)) for k, v in want.items()}


def test_delivery_latency(spark, folder):
    micros = lambda column: column.astype("datetime64[us]" if column.dt.tz is None else "datetime64[us, UTC]").astype("int64")
    plan = pd.read_parquet(os.path.join(folder, "checkpoint_offsets.parquet")).drop_duplicates()
    marks = pd.read_parquet(os.path.join(folder, "sink_commits.parquet"))
    first = marks.assign(at=micros(marks.committed_at)).groupby(["stream_name", "sink", "batch_id"]).at.min()
    ranges = defaultdict(list)
    for r in plan.itertuples():
        ranges[r.stream_name, r.partition].append((r.start_offset, r.end_offset, r.batch_id))
    want = defaultdict(list)
    for _, partition, offset, at in {r[:4] for r in records(folder, READINGS)}:
        for stream, sink in {k[:2] for k in first.index}:
            if (stream, partition) in ranges:
                times = [first[stream, sink, b] for a, z, b in ranges[stream, partition] if a <= offset < z and (stream, sink, b) in first.index]
                want[stream, sink, at // DAY].append(min(times) - at if times else None)
    found = {(r.stream_name, r.sink, r.day): r for r in audits.delivery_latency(spark, folder).withColumn("day", F.unix_date("day")).collect()}
    assert found.keys() == want.keys()
    for key, every in want.items():
        r, late = found[key], sorted(x for x in every if x is not None)
        assert (r.records, r.delivered) == (len(every), len(late))
        if late:
            assert round(r.p95_s * 10**6) == late[-(-95 * len(late) // 100) - 1] and round(r.max_s * 10**6) == late[-1]
            assert math.isclose(r.mean_s, sum(late) / len(late) / 10**6, rel_tol=1e-9, abs_tol=1e-6)
        else:
            assert r.mean_s is r.p95_s is r.max_s is None


def test_regular_series(spark, folder):
    series, step, want = defaultdict(dict), 900 * 10**6, {}
    rows = analytics.distinct_keyed(spark, folder).withColumn("at", F.unix_micros("timestamp")).collect()
    for r in sorted(rows, key=lambda r: (r.partition, r.offset)):
        series[r.byq][r.at] = (r.temperature, r.humidity)
    for byq, values in series.items():
        order = sorted(values)
        want |= {(byq, at): values[at] for at in order if at % step == 0}
        for a, b in zip(order, order[1:]):
            if b - a <= 1800 * 10**6:
                for g in range((a // step + 1) * step, b, step):
                    want[byq, g] = tuple(x + (y - x) * (g - a) / (b - a) for x, y in zip(values[a], values[b]))
    found = {(r.byq, r.at): (r.temperature, r.humidity) for r in analytics.regular_interval_series(spark, folder).withColumn("at", F.unix_micros("time")).collect()}
    assert found.keys() == want.keys()
    assert all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) for k in want for x, y in zip(found[k], want[k]))
