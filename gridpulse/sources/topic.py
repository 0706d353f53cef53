"""The record-topic source with the envelope schema.

Production reads a broker with ``format("kafka")``; the same envelope columns
come from Parquet snapshots of a topic, read as a batch for backfills or as a
file stream with a checkpoint. Either way the topic filter is a plain
predicate that reaches the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from ..functions.json import allow_last_duplicate

ENVELOPE_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE_SCHEMA.fields]

READINGS = "readings"
HEARTBEATS = "heartbeats"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one Parquet table ``<base>/<name>.parquet``, spread over the cluster's cores (see ``spread``)."""
    return spread(spark.read.parquet(table_path(base, name)))


def spread(df: DataFrame) -> DataFrame:
    """Spread a batch frame read from too few splits over all cores, before costly per-row work.

    A table stored as one large file with one row group is read by a single
    task, and every payload would then be parsed in that task. When the
    frame has fewer partitions than the cluster has cores, the rows are dealt
    round-robin to that many partitions. Large inputs already have many
    splits and pass through unchanged, without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def subscribe(df: DataFrame, topics: Iterable[str]) -> DataFrame:
    """Keep records of the given topics (exact, case-sensitive names) with the envelope columns."""
    topics = list(topics)
    return df.where(F.col("topic").isin(topics)).select(*ENVELOPE_COLUMNS)


def stream_path(path: str) -> str:
    """A glob matching ``path`` itself, so a file stream accepts a single file as well as a folder."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def topic_stream(
    spark: SparkSession,
    path: str,
    topics: Iterable[str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of topic snapshot files with the envelope schema.

    A streaming query runs on a copy of the session taken when it starts, so
    the JSON setting the decoders rely on (the last of repeated members wins)
    is made here, before any query over this source starts.
    """
    allow_last_duplicate(spark)
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.parquet(stream_path(path))
    return subscribe(df, topics) if topics is not None else df


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topics: Iterable[str], **options: str) -> DataFrame:
    """Streaming read from a Kafka cluster (needs the spark-sql-kafka package on the cluster)."""
    allow_last_duplicate(spark)
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(*ENVELOPE_COLUMNS)
