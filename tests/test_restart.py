"""A stream that fails half-way through a micro-batch resumes from its checkpoint without loss or repeats."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from gridpulse.operators import decode as D
from gridpulse.plans import ingest
from gridpulse.sources.topic import READINGS, read_table, topic_stream
from gridpulse.streaming.runner import run_available, run_dir


@pytest.fixture(scope="module")
def split_topic(spark, tables):
    """The readings topic of the smallest tables written as three files, so a stream sees three batches."""
    folder = run_dir(spark, "split_topic")
    m = read_table(spark, tables, "messages").where(F.col("topic") == READINGS)
    m.repartition(3, "partition", "offset").write.parquet(folder)
    return folder


def test_failure_between_sinks_then_restart(spark, tables, split_topic):
    run = run_dir(spark, f"restart-{uuid.uuid4().hex[:6]}")
    checkpoint = f"{run}/_checkpoint"
    to_sql = ingest.sql_writer(f"{run}/table", f"{run}/quarantine")
    failed = []

    def flaky(batch, batch_id):
        to_sql(batch, batch_id)
        if batch_id == 1 and not failed:
            failed.append(batch_id)
            raise RuntimeError("injected failure after the SQL write")

    stream = topic_stream(spark, split_topic, [READINGS], max_files_per_trigger=1)
    with pytest.raises(Exception):
        run_available(stream, checkpoint, sink=flaky)
    assert failed == [1]
    run_available(topic_stream(spark, split_topic, [READINGS], max_files_per_trigger=1), checkpoint, sink=flaky)

    table = spark.read.option("basePath", f"{run}/table").parquet(f"{run}/table/batch_id=*")
    assert table.select("batch_id").distinct().count() == 3
    expected = D.accepted(ingest.sql_rows(D.prepare_readings(spark.read.parquet(split_topic))))
    cols = ["topic", "partition", "offset", *ingest.SQL_COLUMNS]
    got = sorted(map(tuple, table.select(*cols).collect()), key=repr)
    want = sorted(map(tuple, expected.select(*cols).collect()), key=repr)
    assert got == want


def _keyed_run(spark, tables, split_topic, fail_after_batch=None):
    run = run_dir(spark, f"keyed-restart-{uuid.uuid4().hex[:6]}")
    table = ingest._load_keyed_table(spark, tables, run)
    to_keyed = ingest.keyed_insert_writer(spark, table, f"{run}/quarantine", f"{run}/keyed_log")
    failed = []

    def flaky(batch, batch_id):
        to_keyed(batch, batch_id)
        if batch_id == fail_after_batch and not failed:
            failed.append(batch_id)
            raise RuntimeError("injected failure after the keyed insert")

    def start():
        stream = topic_stream(spark, split_topic, [READINGS], max_files_per_trigger=1)
        run_available(stream, f"{run}/_checkpoint", sink=flaky)

    if fail_after_batch is not None:
        with pytest.raises(Exception):
            start()
    start()
    rows = sorted(map(tuple, spark.table(table).collect()), key=repr)
    q = spark.read.option("basePath", f"{run}/quarantine").parquet(f"{run}/quarantine/batch_id=*")
    reasons = sorted(map(tuple, q.groupBy("reject_reason").count().collect()))
    return rows, reasons


def test_keyed_insert_replay_is_exact(spark, tables, split_topic):
    clean = _keyed_run(spark, tables, split_topic)
    replayed = _keyed_run(spark, tables, split_topic, fail_after_batch=1)
    assert replayed == clean


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _damage(rows, path, partition_by):
    """Leave one row in each of two partitions, as an overwrite that stopped between partitions may."""
    one = rows.dropDuplicates(partition_by).limit(2).checkpoint()
    one.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)
