"""Payload parsing at its edges: exactly one object, and exact truncation."""

from __future__ import annotations

from pyspark.sql import functions as F

from gridpulse.functions.json import json_kind, member, parse_object, truncated_int

#: Made up for the test: payloads damaged by text after the object.
DAMAGED = ['{"a":1} x', '{"a":1}{"a":2}', '{"a":1},{"a":2}', '{"a":1},"q":{"a":2}', '{"a":1}} x {"b":1}', '{"a":1}] [{"b":1}', '{"a":1}}', '{"a":1', "[1]", ""]
WHOLE = ['{"a":1}', ' {"a":1}\r\n', '{"a":{"b":{"c":1}}}', '{"a":[{"b":1},{"b":2}],"c":"}} ,"}', "{}", '{"p":1,"a":2}']


def test_only_one_whole_object_is_taken(spark):
    rows = spark.createDataFrame([(x, True) for x in WHOLE] + [(x, False) for x in DAMAGED], "payload string, whole boolean")
    assert rows.where(parse_object(F.col("payload")).isNotNull() != F.col("whole")).collect() == []


def test_metrics_are_truncated_not_rounded(spark):
    numbers = {"21.99999999999": 21, "-0.999999999999999": 0, "2147483647.9": 2147483647, "2147483648": None, '"21.99999999999"': 21, "1e3": 1000}
    rows = spark.createDataFrame([(f'{{"a":{x}}}', n) for x, n in numbers.items()], "payload string, want int")
    value = member(parse_object(F.col("payload")), "a")
    found = rows.select("payload", "want", truncated_int(value, json_kind(value))[0].alias("found"))
    assert found.where(~F.col("want").eqNullSafe(F.col("found"))).collect() == []
