"""Table writers for the stores, on Parquet folders or over JDBC.

Micro-batch writers take the batch id so that a replayed batch rewrites its own
output instead of adding it twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ..streaming.runner import path_exists


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``<path>/batch_id=<n>``, replacing an earlier attempt of that batch."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")


def kept_batch(df: DataFrame, path: str, batch_id: int) -> DataFrame:
    """One micro-batch's rows, computed once, written as by ``write_batch`` and read back for several uses.

    Files are read in splits of bounded size. A cached frame instead keeps the partitions of its input, each of which
    holds many times the bytes of the compressed file split it came from.
    """
    write_batch(df, path, batch_id)
    return df.sparkSession.read.schema(df.schema).parquet(f"{path.rstrip('/')}/batch_id={batch_id}")


def append_rows(df: DataFrame, path: str) -> None:
    """Append rows to a Parquet table folder."""
    df.write.mode("append").parquet(path)


def balanced(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rows regrouped by the storage partition columns before a partitioned write.

    The ``rebalance`` hint lets adaptive execution size the output: a small
    partition value becomes one file instead of one file per upstream task,
    and a large one is split across tasks instead of landing in one.
    """
    return df.hint("rebalance", *partition_by)


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str], mode: str = "errorifexists") -> None:
    """Write ``df`` as Parquet partitioned by ``partition_by``, with balanced files per partition."""
    balanced(df, partition_by).write.mode(mode).partitionBy(*partition_by).parquet(path)


def staged_once(spark: SparkSession, build: Callable[[], DataFrame], staging: str) -> DataFrame:
    """The rows of ``build()``, written to ``staging`` once; a finished copy is read back instead of built again.

    A merge reads the store that it then changes. If the change is interrupted, the store may lack rows, so a replay
    must not merge again but apply the finished copy. ``staging`` has to belong to one batch of one stream checkpoint.
    """
    if not path_exists(spark, f"{staging}/_SUCCESS"):
        build().write.mode("overwrite").parquet(staging)
    return spark.read.parquet(staging)


def overwrite_partitions(
    spark: SparkSession, build: Callable[[], DataFrame], path: str, partition_by: Sequence[str], staging: str
) -> None:
    """Replace only the partitions of ``path`` that ``build()`` holds rows for; safe to repeat after an interruption.

    The rows are staged first (see ``staged_once``), then written with dynamic partition overwrite.
    """
    rows = balanced(staged_once(spark, build, staging), partition_by)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


def jdbc_append(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 10_000,
    num_partitions: int | None = None,
) -> None:
    """Append rows to an existing SQL table by column name, with bound parameters and batched inserts.

    Values travel as statement parameters, so quotes in text are stored as
    sent. A write error fails the task and so the batch, which the stream then
    retries, instead of silently dropping rows.
    """
    writer = df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
    writer = writer.option("batchsize", str(batch_size))
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
