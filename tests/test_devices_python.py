"""Device registry, status times, payload styles and divergence repairs against plain-Python versions."""

from __future__ import annotations

import json
import os
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridpulse.plans import audits, decoding, registry
from gridpulse.sources.topic import HEARTBEATS, READINGS

from .test_routes_python import DECIMAL_TEXT, _is_number, _reject_constant, expected

HOLDS = 15 * 60 * 10**6
DAY = 86_400 * 10**6


@pytest.fixture(params=["tables", "odd_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def records(folder: str, topic: str | None = None) -> list:
    """(topic, partition, offset, microseconds, payload text or None), copies included."""
    m = pd.read_parquet(os.path.join(folder, "messages.parquet"))
    at = m.timestamp.astype("datetime64[us]" if m.timestamp.dt.tz is None else "datetime64[us, UTC]").astype("int64")
    text = [None if v is None else bytes(v).decode("utf-8", "replace") for v in m.value]
    rows = zip(m.topic, m.partition, m.offset, at, text)
    return [r for r in rows if topic in (None, r[0])]


def parsed(text: str | None) -> dict | None:
    try:
        value = json.loads(text or "", parse_constant=_reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def registered(folder: str) -> dict:
    devices = defaultdict(lambda: {"times": []})
    for topic, partition, offset, at, text in records(folder):
        o = parsed(text)
        if o is None or not isinstance(o.get("byq"), str):
            continue
        device = devices[o["byq"]]
        device["times"].append(at)
        for name in ("address",) if topic == READINGS else ("status", "fw"):
            if isinstance(o.get(name), str):
                device[name] = max(device.get(name, ((-1,), None)), ((at, partition, offset), o[name]), key=lambda x: x[0])
    latest = lambda d, name: d[name][1] if name in d else None
    return {k: (latest(d, "address"), latest(d, "status"), latest(d, "fw"), min(d["times"]), max(d["times"])) for k, d in devices.items()}


def by_device(frame) -> dict:
    rows = frame.select("byq", "address", "status", "fw", F.unix_micros("first_seen"), F.unix_micros("last_seen")).collect()
    assert len({r[0] for r in rows}) == len(rows)
    return {r[0]: tuple(r)[1:] for r in rows}


def test_status_time(spark, folder):
    beats, want = defaultdict(dict), Counter()
    for _, partition, offset, at, text in records(folder, HEARTBEATS):
        o = parsed(text)
        if o is not None and isinstance(o.get("byq"), str):
            beats[o["byq"]][at, partition, offset] = o["status"] if isinstance(o.get("status"), str) else None
    for byq, held in beats.items():
        order = sorted(held)
        for here, after in zip(order, [*order[1:], None]):
            start, stop = here[0], here[0] + HOLDS if after is None else min(after[0], here[0] + HOLDS)
            while start < stop:
                end = min(stop, (start // DAY + 1) * DAY)
                want[byq, start // DAY, held[here]] += end - start
                start = end
    found = audits.device_status_time(spark, folder).withColumn("day", F.unix_date("day")).collect()
    assert {(r.byq, r.day, r.status): round(r.seconds * 10**6) for r in found} == dict(want)
    sessions = {}
    for byq, held in beats.items():
        times = sorted(at for at, *_ in held)
        sessions[byq] = sum(min(b - a, HOLDS) for a, b in zip(times, times[1:])) + HOLDS
    total = Counter()
    for r in found:
        total[r.byq] += round(r.seconds * 10**6)
    assert total == sessions


def test_reject_reasons_by_payload_style(spark, folder):
    outcomes, counted, styles = expected(folder), Counter(), Counter()
    for partition, offset, text in {(r[1], r[2], r[4]) for r in records(folder, READINGS)}:
        o = parsed(text)
        named = None if o is None else ("msg" in o, "humidity" in o)
        style = {None: "unparsed", (True, True): "both", (True, False): "msg", (False, True): "humidity", (False, False): "neither"}[named]
        styles[style] += 1
        for route, outcome in zip(("sql", "points", "keyed"), outcomes[partition, offset]):
            counted[route, style, outcome] += 1
    found = {(r.route, r.style, r.outcome): (r.records, round(r.share, 9)) for r in decoding.reject_reason_by_firmware(spark, folder).collect()}
    assert found == {k: (n, round(n / styles[k[1]], 9)) for k, n in counted.items()}


def _number(value) -> float | None:
    if _is_number(value):
        return float(value)
    return float(value) if isinstance(value, str) and DECIMAL_TEXT.match(value) else None
