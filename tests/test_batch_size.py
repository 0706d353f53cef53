"""Tasks of a batch stay small however large the batch is."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from gridpulse.plans.audits import delivery_times
from tests.helpers import envelope


def batch(spark):
    """Made-up readings."""
    payloads = [f'{{"byq": "D{n}", "address": "site {n * n}", "temperature": {n}.5, "humidity": 40}}' for n in range(400)]
    return envelope(spark, payloads)


def test_delivery_times_read_the_records_once(spark):
    """The earliest commit of the ranges around an offset counts, and the records are not joined with themselves."""
    records = spark.range(3000).selectExpr("'readings' AS topic", "0 AS partition", "id AS offset", "timestamp_seconds(id) AS timestamp")
    plan = spark.createDataFrame(
        [("s", 0, "readings", 0, 0, 1500), ("s", 1, "readings", 0, 1400, 2500)],
        "stream_name STRING, batch_id INT, topic STRING, partition INT, start_offset BIGINT, end_offset BIGINT",
    )
    marks = spark.sql("SELECT 's' AS stream_name, 'sql' AS sink, id AS batch_id, timestamp_seconds(9000 - id) AS committed_at FROM VALUES (0), (1) AS v(id)")
    times = delivery_times(records, plan, marks)
    found = {(r.at, r.n) for r in times.groupBy(F.unix_seconds("delivered_at").alias("at")).agg(F.count("*").alias("n")).collect()}
    assert found == {(9000, 1400), (8999, 1100), (None, 500)}
    assert times._jdf.queryExecution().optimizedPlan().toString().count("Range (0, 3000") == 1
