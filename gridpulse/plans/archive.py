"""The archive of the record topic, from which every store can be rebuilt once the topic has expired."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.time import utc_day
from ..sources.topic import ENVELOPE_SCHEMA, table_path, topic_stream
from ..streaming.runner import run_available, run_dir
from ..streaming.state import dedup_positions


def archive_records(stream: DataFrame, folder: str) -> None:
    """Add what a stream of records has available to the archive in `folder`, each record position once.

    Records keep their whole envelope and lie in folders by topic and day of their own time, however late they come.
    The folder also keeps the progress, so a later call goes on where this one ends.
    """
    dated = dedup_positions(stream).withColumn("day", utc_day(F.col("timestamp")))
    run_available(dated, f"{folder}/progress", path=f"{folder}/records", partition_by=["topic", "day"])


def archived(spark: SparkSession, folder: str) -> DataFrame:
    """The records of an archive, with their envelope and `day`."""
    schema = StructType([*ENVELOPE_SCHEMA.fields]).add("day", "date")
    return spark.read.schema(schema).parquet(f"{folder}/records")


def manifest(records: DataFrame) -> DataFrame:
    """Records, offsets and payload bytes per topic, day and partition."""
    size = F.coalesce(F.octet_length("value"), F.lit(0)).cast("bigint")
    return records.groupBy("topic", "day", "partition").agg(
        F.count(F.lit(1)).alias("records"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.sum(size).alias("value_bytes")
    )


def topic_archive(spark: SparkSession, base: str) -> DataFrame:
    """Archive the whole topic and return the manifest of what was written."""
    folder = run_dir(spark, "archive")
    archive_records(topic_stream(spark, table_path(base, "messages")), folder)
    return manifest(archived(spark, folder))
