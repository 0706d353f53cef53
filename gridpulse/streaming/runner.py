"""Running Structured Streaming queries to completion and reading back what they wrote.

Jobs write into a fresh folder under the session's checkpoint directory
(``spark.checkpoint.dir``), which on a cluster is shared storage visible to
every executor. Each run takes its own sub-folder, so reruns never collide and
nothing is deleted.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def work_root(spark: SparkSession) -> str:
    """The shared work folder: ``spark.checkpoint.dir``.

    Only a session in local mode, where driver and executors share one disk,
    falls back to a new local folder when the setting is unset. A cluster
    session without it fails here, since a folder on one machine is not seen by
    the others and does not survive losing that machine.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder on shared storage; "
            "stream checkpoints and written stores are kept there"
        )
    local = tempfile.mkdtemp(prefix="gridpulse-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders right below ``path``, in order; none if it does not exist."""
    if not path_exists(spark, path):
        return []
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(hadoop_path)
    return sorted(f.getPath().getName() for f in files if f.isDirectory())


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of a job."""
    return f"{work_root(spark)}/gridpulse/{name}-{uuid.uuid4().hex[:12]}"


def run_available(
    stream: DataFrame,
    checkpoint: str,
    *,
    sink: Callable[[DataFrame, int], None] | None = None,
    path: str | None = None,
    output_mode: str = "append",
    partition_by: list[str] | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Process everything available now, then stop; return the finished query.

    Either ``sink`` (a ``foreachBatch`` function) or ``path`` (a Parquet file
    sink) receives the data. The checkpoint makes a rerun resume where the
    last one stopped: committed batches are not processed again, and a batch
    that failed half-way is replayed.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if query_name:
        writer = writer.queryName(query_name)
    if sink is not None:
        writer = writer.foreachBatch(sink)
    else:
        writer = writer.format("parquet").option("path", path)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def start_every(
    stream: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None], interval: str = "5 seconds"
) -> StreamingQuery:
    """Start a batch every ``interval`` until the returned query is stopped.

    ``checkpoint`` is a folder that the caller chooses. A later start with the same folder goes on after the last
    committed batch and repeats one that was cut short.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    return writer.trigger(processingTime=interval).start()


def stream_to_parquet(spark: SparkSession, stream: DataFrame, name: str, output_mode: str = "append") -> DataFrame:
    """Write a stream to a new Parquet folder to completion and read the result back as a batch."""
    base = run_dir(spark, name)
    run_available(stream, f"{base}/_checkpoint", path=f"{base}/out", output_mode=output_mode)
    return spark.read.schema(stream.schema).parquet(f"{base}/out")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it back, cutting its lineage.

    For inputs that several branches of one plan read, which the optimizer
    would otherwise recompute per branch. The files survive the loss of any
    executor.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
