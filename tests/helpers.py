"""Building small topic frames by hand for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gridpulse.sources.topic import ENVELOPE_SCHEMA

T0 = dt.datetime(2025, 3, 3, 12, 0, 0)


def envelope(spark: SparkSession, payloads, topic: str = "readings", keys=None, times=None, partition: int = 0) -> DataFrame:
    """One record per payload (text, bytes or None) at offsets 0, 1, ... of one partition."""
    rows = []
    for i, p in enumerate(payloads):
        value = p.encode("utf-8") if isinstance(p, str) else p
        key = keys[i].encode("utf-8") if keys and keys[i] is not None else None
        ts = times[i] if times else T0 + dt.timedelta(seconds=i)
        rows.append((key, value, topic, partition, i, ts, 0))
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)
