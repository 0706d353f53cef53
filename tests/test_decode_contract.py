"""The three decode contracts, cell by cell, on payloads written for the test.

Every payload below is made up for the test. Each case gives the payload and
the expected outcome on the SQL, point and keyed routes ("ok" or the reason).
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gridpulse.operators import decode as D
from tests.helpers import envelope

CASES = [
    # name, payload, sql, points, keyed
    ("integer metric", '{"byq":"TR1","address":"A","temperature":21,"msg":50}', "ok", "ok", "ok"),
    ("fractions", '{"byq":"TR1","address":"A","temperature":21.9,"msg":-3.9}', "ok", "ok", "ok"),
    ("quoted metric", '{"byq":"TR1","address":"A","temperature":"21","msg":50}', "ok", "bad_type", "bad_type"),
    ("text metric", '{"byq":"TR1","address":"A","temperature":"hot","msg":50}', "bad_type", "bad_type", "bad_type"),
    ("one metric missing", '{"byq":"TR1","address":"A","temperature":21}', "ok", "ok", "missing_required"),
    ("both metrics missing", '{"byq":"TR1","address":"A"}', "ok", "no_fields", "missing_required"),
    ("byq missing", '{"address":"A","temperature":21,"msg":50}', "ok", "ok", "missing_required"),
    ("numeric byq", '{"byq":7,"address":"A","temperature":21,"msg":50}', "ok", "bad_type", "bad_type"),
    ("extra member", '{"byq":"TR1","address":"A","temperature":21,"msg":50,"voltage":220}', "ok", "unknown_key", "ok"),
    ("msg inside a value", '{"byq":"msg-1","address":"A","temperature":21,"msg":50}', "ok", "ok", "ok"),
    ("humidity and msg", '{"byq":"TR1","address":"A","temperature":21,"humidity":10,"msg":20}', "ok", "ok", "ok"),
    ("apostrophe", '{"byq":"TR1","address":"O\'Hare, bay=2","temperature":21,"msg":50}', "ok", "ok", "ok"),
    ("truncated", '{"byq":"TR1",', "malformed", "malformed", "malformed"),
    ("empty", "", "malformed", "malformed", "malformed"),
    ("array", "[1,2]", "malformed", "malformed", "malformed"),
    ("text null", "null", "malformed", "malformed", "malformed"),
    ("bare NaN", '{"byq":"TR1","address":"A","temperature":NaN,"msg":50}', "malformed", "malformed", "malformed"),
    ("null payload", None, "null_payload", "null_payload", "null_payload"),
    ("json null member", '{"byq":"TR1","address":"A","temperature":null,"msg":50}', "ok", "ok", "missing_required"),
    ("boolean metric", '{"byq":"TR1","address":"A","temperature":true,"msg":50}', "bad_type", "bad_type", "bad_type"),
    ("beyond INT", '{"byq":"TR1","address":"A","temperature":3000000000,"msg":50}', "bad_type", "ok", "ok"),
    ("pretty printed", '{\n  "byq" : "TR1",\n  "address" : "A",\n  "temperature" : 21,\n  "msg" : 50\n}', "ok", "ok", "ok"),
]


@pytest.fixture(scope="module")
def outcomes(spark):
    df = envelope(spark, [c[1] for c in CASES])
    out = D.route_outcomes(D.prepare_readings(df)).select("offset", "sql_outcome", "points_outcome", "keyed_outcome")
    return {r["offset"]: r for r in out.collect()}


@pytest.mark.parametrize("i", range(len(CASES)), ids=[c[0] for c in CASES])
def test_route_outcome(outcomes, i):
    _, _, sql, points, keyed = CASES[i]
    row = outcomes[i]
    assert (row["sql_outcome"], row["points_outcome"], row["keyed_outcome"]) == (sql, points, keyed)


def _values(spark, payload):
    df = D.prepare_readings(envelope(spark, [payload]))
    sql = D.sql_values(df).select("byq", "address", "temperature", "humidity").first()
    keyed = D.keyed_values(df).select("byq", "address", "temperature", "humidity").first()
    points = D.point_values(df).select("tags", "fields").first()
    return sql, keyed, points


def test_sql_truncates_toward_zero(spark):
    sql, keyed, points = _values(spark, '{"byq":"TR1","address":"A","temperature":21.9,"msg":-3.9}')
    assert (sql["temperature"], sql["humidity"]) == (21, -3)
    assert (keyed["temperature"], keyed["humidity"]) == (21.9, -3.9)
    assert points["fields"] == {"temperature": 21.9, "humidity": -3.9}


def test_quoted_metric_is_a_number_on_the_sql_route(spark):
    sql, _, _ = _values(spark, '{"byq":"TR1","address":"A","temperature":"21.7","msg":50}')
    assert sql["temperature"] == 21


def test_rewrite_reaches_values_and_last_duplicate_wins(spark):
    sql, keyed, points = _values(spark, '{"byq":"msg-1","address":"A","temperature":21,"humidity":10,"msg":20}')
    assert sql["byq"] == "humidity-1" and sql["humidity"] == 20
    assert keyed["byq"] == "humidity-1" and keyed["humidity"] == 20.0
    assert points["tags"]["byq"] == "humidity-1"


def test_missing_text_member_is_null_not_text(spark):
    sql, _, points = _values(spark, '{"address":"A","temperature":21,"msg":50}')
    assert sql["byq"] is None
    assert "byq" not in points["tags"]


def test_numeric_byq_is_text_on_sql_route(spark):
    sql, _, _ = _values(spark, '{"byq":7,"address":"A","temperature":21,"msg":50}')
    assert sql["byq"] == "7"


def test_apostrophe_is_stored_as_sent(spark):
    sql, keyed, _ = _values(spark, '{"byq":"TR1","address":"O\'Hare, bay=2 北京","temperature":21,"msg":50}')
    assert sql["address"] == keyed["address"] == "O'Hare, bay=2 北京"


def test_invalid_utf8_is_replaced_not_lost(spark):
    df = envelope(spark, [b'{"byq":"TR\xff","address":"A","temperature":21,"msg":50}'])
    row = D.sql_values(D.prepare_readings(df)).select("byq", "reject_reason").first()
    assert row["reject_reason"] is None and row["byq"] == "TR�"


def test_accepted_plus_rejected_equals_input(spark):
    df = D.prepare_readings(envelope(spark, [c[1] for c in CASES]))
    for route in D.ROUTE_REASONS:
        q = D.quarantine(df, route)
        ok = q.where(F.col("reject_reason").isNull()).count()
        bad = q.where(F.col("reject_reason").isNotNull()).count()
        assert ok + bad == len(CASES)
