"""Store loads replayed in plain Python from the same candidates: keyed insert and upsert, and the point merge."""

from __future__ import annotations

import hashlib
import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridpulse.operators import decode as D
from gridpulse.plans import decoding, ingest


@pytest.fixture(params=["tables", "odd_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def _bucket(rq: str) -> int:
    return int(hashlib.md5(rq.encode("utf-8")).hexdigest()[:8], 16) % 6


def _candidates(spark, folder):
    c = D.accepted(D.keyed_values(decoding.prepared_readings(spark, folder)))
    c = c.select("topic", "partition", "offset", "byq", "address", "temperature", "humidity").toPandas()
    c["rq"] = c.topic + ":" + c.partition.astype(str) + ":" + c.offset.astype(str)
    return c.sort_values(["partition", "offset"])


def _stored(folder):
    kr = pd.read_parquet(os.path.join(folder, "keyed_readings.parquet"))
    return {r.rq: (r.byq, r.address, r.temperature, r.humidity) for r in kr.itertuples()}


def test_keyed_insert_and_conflicts(spark, folder):
    stored = _stored(folder)
    table, conflicts = dict(stored), []
    for r in _candidates(spark, folder).itertuples():
        if r.rq in stored:
            conflicts.append((r.rq, "existing", stored[r.rq][2], r.temperature))
        elif r.rq in table:
            conflicts.append((r.rq, "repeat", None, r.temperature))
        else:
            table[r.rq] = (r.byq, r.address, r.temperature, r.humidity)
    got = sorted(tuple(x) for x in ingest.readings_keyed_insert(spark, folder).collect())
    assert got == sorted((k, *v, _bucket(k)) for k, v in table.items())
    got_c = ingest.keyed_insert_conflicts(spark, folder).select("rq", "conflict", "old_temperature", "new_temperature")
    assert sorted(map(tuple, got_c.collect()), key=str) == sorted(conflicts, key=str)


def test_keyed_upsert_and_changes(spark, folder):
    stored = _stored(folder)
    table, changes = dict(stored), {}
    for r in _candidates(spark, folder).itertuples():
        v = (r.byq, r.address, r.temperature, r.humidity)
        changes[r.rq] = "insert" if r.rq not in stored else ("same" if stored[r.rq] == v else "update")
        table[r.rq] = v
    got = sorted(tuple(x) for x in ingest.readings_keyed_upsert(spark, folder).collect())
    assert got == sorted((k, *v, _bucket(k)) for k, v in table.items())
    got_ch = sorted(tuple(x) for x in ingest.keyed_upsert_changes(spark, folder).select("rq", "change", "bucket").collect())
    assert got_ch == sorted((k, c, _bucket(k)) for k, c in changes.items())


def _num(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else round(float(v), 9)


def _txt(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


def test_point_merge(spark, folder):
    pts = D.accepted(D.point_values(decoding.prepared_readings(spark, folder))).select(
        "partition", "offset", F.col("tags")["byq"].alias("byq"), F.col("tags")["address"].alias("address"),
        F.col("timestamp").alias("time"), F.col("fields")["temperature"].alias("temperature"),
        F.col("fields")["humidity"].alias("humidity"),
    ).toPandas()
    store = {}
    for r in pd.read_parquet(os.path.join(folder, "series_points.parquet")).itertuples():
        store[(r.measurement, _txt(r.byq), _txt(r.address), pd.Timestamp(r.time).tz_localize(None))] = [r.temperature, r.humidity]
    for r in pts.sort_values(["partition", "offset"]).itertuples():
        cur = store.setdefault(("telemetry", _txt(r.byq), _txt(r.address), pd.Timestamp(r.time)), [None, None])
        for i, v in enumerate((r.temperature, r.humidity)):
            if _num(v) is not None:
                cur[i] = v
    exp = sorted((repr(k), _num(v[0]), _num(v[1])) for k, v in store.items())
    got_df = ingest.readings_to_time_series(spark, folder).toPandas()
    got = sorted(
        (repr((r.measurement, _txt(r.byq), _txt(r.address), pd.Timestamp(r.time))), _num(r.temperature), _num(r.humidity))
        for r in got_df.itertuples()
    )
    assert got == exp
