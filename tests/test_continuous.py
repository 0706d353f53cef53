"""The continuous ingest: stopped, broken off and started again, it ends where an ingest in one go does."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gridpulse.plans import ingest
from gridpulse.plans.analytics import ewma


def rows(df) -> list:
    return sorted(map(tuple, df.collect()), key=repr)


def test_smoothing_keeps_times_apart_when_clocks_go_back(spark):
    """Half past two comes twice on that night in Berlin."""
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        at = [1761438600 + 3600 * n for n in range(3)]
        frame = spark.createDataFrame([("t", 0, n, s, "a", 10.0 * n) for n, s in enumerate(at)], "topic STRING, partition INT, offset BIGINT, s BIGINT, byq STRING, temperature DOUBLE")
        found = ewma(frame.withColumn("timestamp", F.timestamp_seconds("s"))).orderBy("offset").select(F.unix_seconds("timestamp"), "ewma").collect()
        assert [(s, round(y, 6)) for s, y in found] == list(zip(at, (0.0, 2.0, 5.6)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
