"""The device registry: site, firmware and status of every device, kept current from readings and heartbeats."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions import json as J
from ..functions.text import utf8_text
from ..sinks.tables import write_batch
from ..sources.topic import HEARTBEATS, READINGS, spread, table_path, topic_stream
from ..streaming.runner import run_available, run_dir

REGISTRY_SCHEMA = (
    StructType()
    .add("byq", "string", False)
    .add("address", "string")
    .add("status", "string")
    .add("fw", "string")
    .add("first_seen", "timestamp", False)
    .add("last_seen", "timestamp", False)
)


def _text(obj: Column, name: str) -> Column:
    """A member that is a JSON string, as sent; else NULL."""
    value = J.member(obj, name)
    return F.when(J.json_kind(value) == "string", F.try_variant_get(value, "$", "string"))


def registry_changes(records: DataFrame) -> DataFrame:
    """What each record of the readings and heartbeats topics says of its device; other payloads name none."""
    parsed = records.select("topic", "partition", "offset", "timestamp", J.parse_object(utf8_text(F.col("value"))).alias("obj"))
    obj, beat = F.col("obj"), F.col("topic") == HEARTBEATS
    return parsed.select(
        _text(obj, "byq").alias("byq"),
        F.when(~beat, _text(obj, "address")).alias("address"),
        F.when(beat, _text(obj, "status")).alias("status"),
        F.when(beat, _text(obj, "fw")).alias("fw"),
        F.col("timestamp").alias("first_seen"),
        F.col("timestamp").alias("last_seen"),
        F.struct("timestamp", "partition", "offset").alias("position"),
    )
