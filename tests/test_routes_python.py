"""The three decode routes against an independent decoder built on Python's json module.

The rules below are written from the route definitions, not from the Spark
expressions, so a shared mistake in the column code would show up here.
"""

from __future__ import annotations

import json
import os
import re
from decimal import Decimal

import pandas as pd
import pytest

from gridpulse.plans import analytics, decoding

KNOWN = {"byq", "address", "temperature", "humidity"}
DECIMAL_TEXT = re.compile(r"^-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?$")


def _reject_constant(name):
    raise ValueError(name)


def _is_number(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _metric(v):
    """SQL-route metric: (value truncated toward zero, bad)."""
    if v is None:
        return None, False
    if _is_number(v):
        d = Decimal(v) if isinstance(v, int) else Decimal(repr(v))
    elif isinstance(v, str) and DECIMAL_TEXT.match(v):
        d = Decimal(v)
    else:
        return None, True
    i = int(d)
    return (None, True) if not -(2**31) <= i < 2**31 else (i, False)


def _text(v):
    return v if v is None or isinstance(v, str) else json.dumps(v, separators=(",", ":"))


def expected(folder):
    m = pd.read_parquet(os.path.join(folder, "messages.parquet"))
    out = {}
    for r in m[m.topic == "readings"].itertuples():
        k = (r.partition, r.offset)
        if r.value is None:
            out[k] = ("null_payload", "null_payload", "null_payload", None)
            continue
        try:
            o = json.loads(bytes(r.value).decode("utf-8", "replace").replace("msg", "humidity"), parse_constant=_reject_constant)
            if not isinstance(o, dict):
                raise ValueError("not an object")
        except ValueError:
            out[k] = ("malformed", "malformed", "malformed", None)
            continue
        present = {n: v for n, v in o.items() if v is not None}
        t, t_bad = _metric(o.get("temperature"))
        h, h_bad = _metric(o.get("humidity"))
        sql = "bad_type" if t_bad or h_bad else "ok"
        wrong_tag = any(n in present and not isinstance(present[n], str) for n in ("byq", "address"))
        wrong_field = any(n in present and not _is_number(present[n]) for n in ("temperature", "humidity"))
        if set(present) - KNOWN:
            points = "unknown_key"
        elif wrong_tag or wrong_field:
            points = "bad_type"
        elif "temperature" not in present and "humidity" not in present:
            points = "no_fields"
        else:
            points = "ok"
        keyed = "missing_required" if KNOWN - set(present) else ("bad_type" if wrong_tag or wrong_field else "ok")
        values = (_text(o.get("byq")), _text(o.get("address")), t, h) if sql == "ok" else None
        out[k] = (sql, points, keyed, values)
    return out


@pytest.fixture(params=["tables", "odd_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_route_reasons_and_sql_values(spark, folder):
    exp = expected(folder)
    jobs = (decoding.sql_route_quarantine, decoding.point_route_quarantine, decoding.keyed_route_quarantine)
    for i, job in enumerate(jobs):
        got = {(x.partition, x.offset): x.reject_reason or "ok" for x in job(spark, folder).collect()}
        assert got == {k: v[i] for k, v in exp.items()}, job.__name__
    rows = analytics.sql_rows_timed(decoding.readings(spark, folder)).collect()
    got_values = {(x.partition, x.offset): (x.byq, x.address, x.temperature, x.humidity) for x in rows}
    assert got_values == {k: v[3] for k, v in exp.items() if v[0] == "ok"}
