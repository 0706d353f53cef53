"""Data-quality reports over the three routes against plain-Python versions built on the test decoder."""

from __future__ import annotations

import json
import os
from collections import Counter, defaultdict

import pandas as pd
import pytest

from gridpulse.plans import analytics, audits, decoding, ingest

from .test_routes_python import _reject_constant, _text, expected

ROUTES = ("sql", "points", "keyed")


@pytest.fixture(params=["tables", "odd_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_route_divergence(spark, folder):
    exp = {}
    for (partition, offset), v in expected(folder).items():
        outcomes = v[:3]
        if "ok" in outcomes and any(o != "ok" for o in outcomes):
            exp[("readings", partition, offset)] = outcomes
    got = {
        (x.topic, x.partition, x.offset): (x.sql_outcome, x.points_outcome, x.keyed_outcome)
        for x in decoding.route_divergence(spark, folder).collect()
    }
    assert got == exp


def test_device_reject_rates(spark, folder):
    outcomes = expected(folder)
    m = pd.read_parquet(os.path.join(folder, "messages.parquet"))
    records = defaultdict(int)
    rejected = defaultdict(int)
    for r in m[m.topic == "readings"].itertuples():
        device = None if r.key is None else bytes(r.key).decode("utf-8", "replace")
        for i, route in enumerate(ROUTES):
            records[(device, route)] += 1
            rejected[(device, route)] += outcomes[(r.partition, r.offset)][i] != "ok"
    exp = {k: (n, rejected[k], round(rejected[k] / n, 9)) for k, n in records.items()}
    got = {
        (x.device, x.route): (x.records, x.rejected, round(x.reject_rate, 9))
        for x in decoding.device_reject_rates(spark, folder).collect()
    }
    assert got == exp


def test_reject_reason_summary(spark, folder):
    outcomes = expected(folder)
    m = pd.read_parquet(os.path.join(folder, "messages.parquet"))
    records = defaultdict(int)
    positions = defaultdict(set)
    totals = defaultdict(int)
    for r in m[m.topic == "readings"].itertuples():
        ts = r.timestamp.tz_convert("UTC") if r.timestamp.tzinfo is not None else r.timestamp
        day = ts.date()
        for i, route in enumerate(ROUTES):
            k = (route, day, outcomes[(r.partition, r.offset)][i])
            records[k] += 1
            positions[k].add((r.partition, r.offset))
            totals[(route, day)] += 1
    exp = {k: (n, len(positions[k]), round(n / totals[k[:2]], 9)) for k, n in records.items()}
    got = {
        (x.route, x.day, x.outcome): (x.records, x.distinct_records, round(x.share, 9))
        for x in decoding.reject_reason_summary(spark, folder).collect()
    }
    assert got == exp


def test_key_byq_mismatch(spark, folder):
    m = pd.read_parquet(os.path.join(folder, "messages.parquet"))
    exp = {}
    for r in m[m.topic == "readings"].itertuples():
        if r.key is None or r.value is None:
            continue
        try:
            o = json.loads(bytes(r.value).decode("utf-8", "replace").replace("msg", "humidity"), parse_constant=_reject_constant)
        except ValueError:
            continue
        if not isinstance(o, dict) or o.get("byq") is None:
            continue
        key_text, byq = bytes(r.key).decode("utf-8", "replace"), _text(o["byq"])
        if key_text != byq:
            exp[("readings", r.partition, r.offset)] = (key_text, byq)
    got = {
        (x.topic, x.partition, x.offset): (x.key_text, x.byq) for x in decoding.key_byq_mismatch(spark, folder).collect()
    }
    assert got == exp


KNOWN = {"byq", "address", "temperature", "humidity"}


def _members(value: bytes, rewrite: bool):
    """Top-level member names of a payload that is one JSON object, else None."""
    text = bytes(value).decode("utf-8", "replace")
    if rewrite:
        text = text.replace("msg", "humidity")
    try:
        pairs = json.loads(text, parse_constant=_reject_constant, object_pairs_hook=lambda p: p)
    except ValueError:
        return None
    return [n for n, _ in pairs] if isinstance(pairs, list) and text.lstrip().startswith("{") else None


def _utc_naive(ts):
    return (ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo is not None else ts).to_pydatetime()


def _readings(folder):
    m = pd.read_parquet(os.path.join(folder, "messages.parquet"))
    return m[m.topic == "readings"]


def test_unknown_key_inventory(spark, folder):
    acc = {}
    for r in _readings(folder).itertuples():
        names = None if r.value is None else _members(r.value, rewrite=True)
        for name in set(names or ()) - KNOWN:
            n, devices, first, last = acc.get(name, (0, set(), r.timestamp, r.timestamp))
            if r.key is not None:
                devices.add(bytes(r.key))
            acc[name] = (n + 1, devices, min(first, r.timestamp), max(last, r.timestamp))
    exp = {k: (n, len(d), _utc_naive(f), _utc_naive(la)) for k, (n, d, f, la) in acc.items()}
    got = {
        x.member: (x.records, x.devices, x.first_seen, x.last_seen)
        for x in decoding.unknown_key_inventory(spark, folder).collect()
    }
    assert got == exp


def test_firmware_payload_mix(spark, folder):
    counts = defaultdict(int)
    per_day = defaultdict(int)
    for r in _readings(folder).drop_duplicates(["partition", "offset"]).itertuples():
        names = None if r.value is None else _members(r.value, rewrite=False)
        if names is None:
            style = "unparsed"
        else:
            has_msg, has_humidity = "msg" in names, "humidity" in names
            style = "both" if has_msg and has_humidity else "msg" if has_msg else "humidity" if has_humidity else "neither"
        day = _utc_naive(r.timestamp).date()
        counts[(day, style)] += 1
        per_day[day] += 1
    exp = {k: (n, round(n / per_day[k[0]], 9)) for k, n in counts.items()}
    got = {(x.day, x.style): (x.records, round(x.share, 9)) for x in decoding.firmware_payload_mix(spark, folder).collect()}
    assert got == exp


def test_device_site_changes(spark, folder):
    outcomes = expected(folder)
    seen = {}
    for r in _readings(folder).itertuples():
        sql, _, _, values = outcomes[(r.partition, r.offset)]
        if sql != "ok" or values[0] is None or values[1] is None:
            continue
        byq, address = values[0], values[1]
        addresses, first, last = seen.get(byq, (set(), r.timestamp, r.timestamp))
        addresses.add(address)
        seen[byq] = (addresses, min(first, r.timestamp), max(last, r.timestamp))
    exp = {
        b: (len(a), tuple(sorted(a)), _utc_naive(f), _utc_naive(la)) for b, (a, f, la) in seen.items() if len(a) >= 2
    }
    got = {
        x.byq: (x.sites, tuple(x.addresses), x.first_seen, x.last_seen)
        for x in audits.device_site_changes(spark, folder).collect()
    }
    assert got == exp


# Unicode White_Space: what Python's isspace() accepts, less the four ASCII information separators.
def _white(ch: str) -> bool:
    return ch.isspace() and ch not in "\x1c\x1d\x1e\x1f"


def _normalized(address: str) -> str:
    words, word = [], []
    for ch in address:
        if _white(ch):
            if word:
                words.append("".join(word))
                word = []
        else:
            word.append(ch)
    if word:
        words.append("".join(word))
    return " ".join(words).lower()


def test_normalized_address_handles_unicode_space(spark):
    # Made-up site names with tabs, no-break, ideographic and line-separator spaces.
    names = ["  Main\tSt\u00a0 1 ", "main st 1", "MAIN ST\u30001", "Main \u2028 St 1 ", "\u00dcnter\u3000 Weg", None]
    df = spark.createDataFrame([(n,) for n in names], "address STRING")
    got = [r[0] for r in df.select(analytics.normalized_address(df["address"])).collect()]
    assert got == [None if n is None else _normalized(n) for n in names]
    assert len(set(got[:4])) == 1


def test_address_variants(spark, folder):
    outcomes = expected(folder)
    raw = defaultdict(int)
    for r in _readings(folder).itertuples():
        sql, _, _, values = outcomes[(r.partition, r.offset)]
        if sql == "ok" and values[1] is not None:
            raw[values[1]] += 1
    groups = defaultdict(list)
    for address, n in raw.items():
        groups[_normalized(address)].append((address, n))
    exp = {
        k: (tuple(sorted(a for a, _ in v)), sum(n for _, n in v)) for k, v in groups.items() if len(v) >= 2
    }
    got = {x.address_norm: (tuple(x.variants), x.records) for x in analytics.address_variants(spark, folder).collect()}
    assert got == exp


def test_payload_text(spark, folder):
    m = pd.read_parquet(os.path.join(folder, "messages.parquet"))
    text = lambda b: None if b is None else bytes(b).decode("utf-8", "replace")
    exp = sorted(
        ((r.topic, r.partition, r.offset, _utc_naive(r.timestamp), text(r.key), text(r.value)) for r in m.itertuples()),
        key=repr,
    )
    got = sorted(
        (tuple(x) for x in decoding.payload_text(spark, folder)
         .select("topic", "partition", "offset", "timestamp", "key_text", "payload").collect()),
        key=repr,
    )
    assert got == exp


def test_humidity_range_violations(spark, folder):
    outcomes = expected(folder)
    exp = {}
    for r in _readings(folder).itertuples():
        if outcomes[(r.partition, r.offset)][2] != "ok":
            continue
        o = json.loads(bytes(r.value).decode("utf-8", "replace").replace("msg", "humidity"))
        h = float(o["humidity"])
        if h < 0 or h > 100:
            exp[("readings", r.partition, r.offset)] = (o["byq"], h, _utc_naive(r.timestamp))
    got = {
        (x.topic, x.partition, x.offset): (x.byq, x.humidity, x.timestamp)
        for x in analytics.humidity_range_violations(spark, folder).collect()
    }
    assert got == exp


def _json_type(v) -> str:
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    return {str: "string", dict: "object", list: "array"}[type(v)]


def _comparable(value_type: str, text):
    """Number formatting is open, so numbers compare by value and nested values by structure."""
    if value_type == "number":
        return float(text)
    if value_type in ("object", "array"):
        return json.dumps(json.loads(text), sort_keys=True)
    return text


def test_map_decode(spark, folder):
    exp = Counter()
    for r in _readings(folder).itertuples():
        if r.value is None:
            continue
        try:
            o = json.loads(bytes(r.value).decode("utf-8", "replace").replace("msg", "humidity"), parse_constant=_reject_constant)
        except ValueError:
            continue
        if not isinstance(o, dict):
            continue
        for name, v in o.items():
            t = _json_type(v)
            text = v if t == "string" else json.dumps(v)
            exp[(r.topic, r.partition, r.offset, name, t, _comparable(t, text))] += 1
    got = Counter(
        (x.topic, x.partition, x.offset, x.member, x.value_type, _comparable(x.value_type, x.value_text))
        for x in decoding.map_decode(spark, folder).collect()
    )
    assert got == exp


def test_sql_table_append(spark, folder):
    stored = pd.read_parquet(os.path.join(folder, "reading_rows.parquet"))
    exp = Counter(
        tuple(None if pd.isna(v) else v for v in (r.byq, r.address, r.temperature, r.humidity))
        for r in stored.itertuples()
    )
    outcomes = expected(folder)
    exp.update(
        v[3] for v in (outcomes[(r.partition, r.offset)] for r in _readings(folder).itertuples()) if v[0] == "ok"
    )
    got = Counter(
        (x.byq, x.address, x.temperature, x.humidity) for x in ingest.sql_table_append(spark, folder).collect()
    )
    assert got == exp
