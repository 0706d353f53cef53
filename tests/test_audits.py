"""Sequence-based audits against pandas versions that walk each whole sequence in order."""

from __future__ import annotations

import json
import os

import pandas as pd
import pytest

from gridpulse.plans import audits, decoding

from .test_routes_python import _reject_constant, expected


@pytest.fixture(params=["tables", "odd_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_late_record_report(spark, folder):
    m = pd.read_parquet(os.path.join(folder, "messages.parquet"))
    r = m[(m.topic == "readings") & (m.timestampType == 0)].drop_duplicates(["topic", "partition", "offset"])
    r = r.sort_values(["partition", "offset"])
    r["hw"] = r.groupby("partition")["timestamp"].transform(lambda s: s.cummax().shift())
    r["lat"] = (r["hw"] - r["timestamp"]).dt.total_seconds()
    r["device"] = r["key"].map(lambda k: None if k is None else bytes(k).decode("utf-8", "replace"))
    r["late"] = r["lat"] > 60
    exp = {}
    for dev, g in r.groupby("device", dropna=False):
        lat = g.loc[g["late"], "lat"]
        exp[dev if isinstance(dev, str) else None] = (len(g), int(g["late"].sum()), None if lat.empty else round(lat.max(), 3))
    got = {
        x.device: (x.records, x.late_records, None if x.max_lateness_s is None else round(x.max_lateness_s, 3))
        for x in audits.late_record_report(spark, folder).collect()
    }
    assert got == exp


def test_checkpoint_range_audit(spark, folder):
    c = pd.read_parquet(os.path.join(folder, "checkpoint_offsets.parquet")).drop_duplicates()
    exp = {}
    for key, g in c.groupby(["stream_name", "topic", "partition"]):
        per = g.groupby("batch_id").agg(s=("start_offset", "min"), e=("end_offset", "max"), n=("start_offset", "size"))
        empty = (g.end_offset == g.start_offset).groupby(g.batch_id).any()
        prev_end = per["e"].shift()
        exp[key] = (
            len(per), int(empty.sum()), int((per["s"] > prev_end).sum()), int((per["s"] < prev_end).sum()),
            int((per["n"] > 1).sum()), int(g.end_offset.max()),
        )
    got = {
        (x.stream_name, x.topic, x.partition): (x.batches, x.empty_ranges, x.gaps, x.overlaps, x.conflicting, x.covered_until)
        for x in audits.checkpoint_range_audit(spark, folder).collect()
    }
    assert got == exp


def test_status_transition_log(spark, folder):
    hb = decoding.heartbeats(spark, folder).where("reject_reason IS NULL")
    hb = hb.select("byq", "status", "timestamp", "partition", "offset").toPandas()
    hb = hb.drop_duplicates(["partition", "offset"]).sort_values(["byq", "timestamp", "partition", "offset"])
    hb["prev"] = hb.groupby("byq")["status"].shift()
    changed = hb[hb["prev"].notna() & (hb["prev"] != hb["status"])]
    exp = sorted(zip(changed.partition.astype(int), changed.offset.astype(int), changed.prev, changed.status))
    got = sorted((x.partition, x.offset, x.from_status, x.to_status) for x in audits.status_transition_log(spark, folder).collect())
    assert got == exp


def _silent_devices_python(folder):
    """Silent devices by plain Python: heartbeats parsed with ``json``, SQL-route acceptance from the test decoder."""
    m = pd.read_parquet(os.path.join(folder, "messages.parquet"))
    horizon = m["timestamp"].max()
    last_beat = {}
    for r in m[m.topic == "heartbeats"].itertuples():
        if r.value is None:
            continue
        try:
            o = json.loads(bytes(r.value).decode("utf-8", "replace"), parse_constant=_reject_constant)
        except ValueError:
            continue
        if isinstance(o, dict) and isinstance(o.get("byq"), str):
            b = o["byq"]
            last_beat[b] = max(last_beat.get(b, r.timestamp), r.timestamp)
    times = {(r.partition, r.offset): r.timestamp for r in m[m.topic == "readings"].itertuples()}
    last_reading = {}
    for k, v in expected(folder).items():
        if v[0] == "ok" and v[3][0] is not None:
            b = v[3][0]
            last_reading[b] = max(last_reading.get(b, times[k]), times[k])
    out = {}
    for b, beat in last_beat.items():
        seen = last_reading.get(b)
        if beat >= horizon - pd.Timedelta(hours=1) and (seen is None or seen < horizon - pd.Timedelta(hours=6)):
            hours = None if seen is None else round((horizon - seen).total_seconds() / 3600.0, 6)
            out[b] = (_utc_naive(beat), None if seen is None else _utc_naive(seen), hours)
    return out


def _utc_naive(ts):
    """A pandas time as the naive UTC datetime Spark returns under a UTC session."""
    return (ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo is not None else ts).to_pydatetime()


@pytest.mark.parametrize("which", ["tables", "odd_tables", "sf0.1"])
def test_silent_devices(spark, request, which):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1") if which == "sf0.1" else request.getfixturevalue(which)
    got = {
        x.byq: (x.last_beat, x.last_reading, None if x.silent_hours is None else round(x.silent_hours, 6))
        for x in audits.silent_devices(spark, folder).collect()
    }
    assert got == _silent_devices_python(folder)
