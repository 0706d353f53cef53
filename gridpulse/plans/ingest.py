"""Ingest jobs: the readings topic streamed into the SQL table, the time-series store and the keyed table.

Each job reads the topic as a stream with the envelope schema and hands every
micro-batch to a ``foreachBatch`` writer. Writers are idempotent on replay
where the store allows it: SQL rows and quarantine rows of batch ``N`` go to
``batch_id=N`` folders that a retry overwrites, points merge by series and
time, keyed rows are decided by a replay-safe key. The checkpoint lets a
restart resume where the last committed batch ended.

Stores live in a fresh run folder under the session's checkpoint directory
(shared storage on a cluster). A store's current content is loaded into it
once; the jobs then return what the store holds afterwards.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import decode as D
from ..operators import keyed as K
from ..operators import timeseries as TS
from ..sinks.tables import append_rows, balanced, kept_batch, staged_once, write_batch, write_partitioned
from ..sinks.merged import MergedTable
from ..sources.files import clean_lines, load_once
from ..sources.topic import READINGS, read_table, spread, table_path, topic_stream
from ..streaming.runner import path_exists, run_available, run_dir
from .continuous import point_store
from .decoding import distinct_records, prepared_readings, readings

ENV = list(D.ENVELOPE)
SQL_COLUMNS = ["byq", "address", "temperature", "humidity"]
PREVIEW_ROWS = 10
PREVIEW_LOG = logging.getLogger("gridpulse.preview")


def readings_stream(spark: SparkSession, base: str) -> DataFrame:
    """The readings topic as a stream with the envelope schema."""
    return topic_stream(spark, table_path(base, "messages"), [READINGS])


def _quarantine_rows(routed: DataFrame, route: str) -> DataFrame:
    return routed.where(F.col("reject_reason").isNotNull()).select(
        *ENV, "timestamp", F.lit(route).alias("route"), "reject_reason", "raw"
    )


# ---------------------------------------------------------------- SQL route


def sql_rows(prepared: DataFrame) -> DataFrame:
    """SQL-route rows of prepared readings with their reason (NULL when accepted)."""
    return D.sql_values(prepared).select(*ENV, "timestamp", *SQL_COLUMNS, "reject_reason", "raw")


def sql_writer(table: str, quarantine: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer of the SQL route: accepted rows to ``table``, rejects to ``quarantine``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        routed = kept_batch(sql_rows(D.prepare_readings(spread(batch))), f"{quarantine}_parsed", batch_id)
        write_batch(D.accepted(routed).select(*ENV, *SQL_COLUMNS), table, batch_id)
        write_batch(_quarantine_rows(routed, "sql"), quarantine, batch_id)

    return write


def readings_to_sql_table(spark: SparkSession, base: str) -> DataFrame:
    """Stream readings into the SQL table and return the rows it received."""
    run = run_dir(spark, "sql_table")
    run_available(readings_stream(spark, base), f"{run}/_checkpoint", sink=sql_writer(f"{run}/table", f"{run}/quarantine"))
    return _read_batches(spark, f"{run}/table").select(*ENV, *SQL_COLUMNS)


def _read_batches(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("basePath", path).parquet(f"{path}/batch_id=*")


def sql_accepted_rows(spark: SparkSession, base: str) -> DataFrame:
    """Batch form of the SQL route: accepted readings with the four table columns and the envelope."""
    return D.accepted(sql_rows(prepared_readings(spark, base))).select(*ENV, *SQL_COLUMNS)


def sql_table_append(spark: SparkSession, base: str) -> DataFrame:
    """Append the accepted readings to the SQL table by column name; return the table afterwards.

    Existing data files are never rewritten: the appended rows land in new
    files beside them, and the table is every file together. Over a database
    connection the same rows go through ``sinks.tables.jdbc_append``.
    """
    run = run_dir(spark, "sql_append")
    new_rows = sql_accepted_rows(spark, base).select(*SQL_COLUMNS)
    append_rows(new_rows, f"{run}/appended")
    existing = read_table(spark, base, "reading_rows").select(*SQL_COLUMNS)
    return existing.unionByName(spark.read.parquet(f"{run}/appended"))


def file_backfill_to_sql(spark: SparkSession, base: str) -> DataFrame:
    """Backfill from JSON-lines files: blank lines skipped, re-delivered files loaded once, SQL decoding.

    Accepted lines are appended to the SQL table and rejected lines written to
    a quarantine table with path, line and reason; the accepted rows are returned.
    """
    run = run_dir(spark, "file_backfill")
    lines = load_once(clean_lines(read_table(spark, base, "file_lines")))
    prepared = D.prepare_readings(lines.withColumnRenamed("file", "path"), payload_col="text")
    routed = D.sql_values(prepared).select("path", "line", *SQL_COLUMNS, "reject_reason").persist()
    try:
        D.accepted(routed).select("path", "line", *SQL_COLUMNS).write.parquet(f"{run}/table")
        routed.where(F.col("reject_reason").isNotNull()).select("path", "line", "reject_reason").write.parquet(f"{run}/quarantine")
    finally:
        routed.unpersist()
    return spark.read.parquet(f"{run}/table")


def batch_preview(spark: SparkSession, base: str) -> DataFrame:
    """Stream the readings topic and preview every micro-batch; return the preview rows of all batches."""
    run = run_dir(spark, "batch_preview")
    run_available(readings_stream(spark, base), f"{run}/_checkpoint", sink=preview_writer(spark, f"{run}/preview"))
    return _read_batches(spark, f"{run}/preview").select("topic", "partition", "offset", "payload")


def preview(batch: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """First ``n`` distinct records of a batch by (partition, offset), payload before any rewrite.

    The positions are found first, so payloads of other records are not moved.
    """
    top = F.broadcast(batch.select(*ENV).distinct().orderBy("partition", "offset").limit(n))
    return distinct_records(batch.join(top, ENV)).select(*ENV, D.utf8_text(F.col("value")).alias("payload"))


def preview_writer(spark: SparkSession, path: str, n: int = PREVIEW_ROWS) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer that logs the first ``n`` raw payloads of each batch and keeps them under ``path``.

    At most ``n`` rows reach the driver, which logs them for an operator
    watching the stream.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        shown = preview(batch, n)
        rows = shown.collect()
        for r in sorted(rows, key=lambda r: (r["partition"], r["offset"])):
            PREVIEW_LOG.info("batch %d %s:%d:%d %s", batch_id, r["topic"], r["partition"], r["offset"], r["payload"])
        write_batch(spark.createDataFrame(rows, shown.schema), path, batch_id)

    return write


# ---------------------------------------------------------------- point route


def accepted_flat_points(prepared: DataFrame) -> DataFrame:
    """Accepted point-route records as flat points with their record position."""
    return TS.flatten_points(TS.build_points(D.accepted(D.point_values(prepared))))


def series_store_after(spark: SparkSession, base: str) -> DataFrame:
    """The time-series store after the readings are merged in (batch form of the stream job)."""
    stored = read_table(spark, base, "series_points")
    return TS.merge_points(stored, accepted_flat_points(prepared_readings(spark, base)))


def point_writer(store: MergedTable, quarantine: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer of the point route: accepted points as a change of the store, rejects to ``quarantine``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = D.point_values(D.prepare_readings(spread(batch))).select(*ENV, "timestamp", "tags", "fields", "reject_reason", "raw")
        routed = kept_batch(parsed, f"{quarantine}_parsed", batch_id)
        points = TS.flatten_points(TS.build_points(D.accepted(routed))).withColumn("position", F.struct("partition", "offset"))
        store.write(points, f"batch-{batch_id:012d}")
        write_batch(_quarantine_rows(routed, "points"), quarantine, batch_id)

    return write


def readings_to_time_series(spark: SparkSession, base: str) -> DataFrame:
    """Stream readings into the time-series store; return the store afterwards."""
    run = run_dir(spark, "series_store")
    store = point_store(f"{run}/store")
    store.write(read_table(spark, base, "series_points"), "before")
    run_available(readings_stream(spark, base), f"{run}/_checkpoint", sink=point_writer(store, f"{run}/quarantine"))
    return store.read(spark).select(*TS.STORE_COLUMNS)


def line_protocol_export(spark: SparkSession, base: str) -> DataFrame:
    """Line protocol of each distinct accepted point-route record, also written as text files."""
    recs = distinct_records(readings(spark, base))
    points = TS.build_points(D.accepted(D.point_values(D.prepare_readings(recs))))
    lines = TS.line_protocol(points)
    run = run_dir(spark, "line_protocol")
    lines.select("line").write.text(f"{run}/lines")
    return lines


def series_latest_values(spark: SparkSession, base: str) -> DataFrame:
    """Latest value of every field of every series in the store after the merge."""
    return TS.latest_values(series_store_after(spark, base))


def hourly_downsample(spark: SparkSession, base: str) -> DataFrame:
    """Hourly count, mean, minimum and maximum per series and field of the merged store."""
    return TS.hourly_rollup(series_store_after(spark, base))


# ---------------------------------------------------------------- keyed route


def keyed_candidates(spark: SparkSession, base: str) -> DataFrame:
    return K.candidates(prepared_readings(spark, base))


def keyed_existing(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "keyed_readings").select(*K.DEFAULT_SPEC.columns)


def _load_keyed_table(spark: SparkSession, base: str, run: str) -> str:
    """Create the run's keyed table (6 buckets on rq) and load the current content once."""
    name = f"keyed_{run.rsplit('-', 1)[-1]}"
    K.create_if_absent(spark, name, location=f"{run}/keyed")
    K.with_bucket(keyed_existing(spark, base)).select(*K.DEFAULT_SPEC.columns, "bucket").transform(lambda d: balanced(d, ["bucket"])).write.insertInto(name)
    return name


def keyed_insert_writer(
    spark: SparkSession, table: str, quarantine: str, log: str
) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer of insert-only loads, exact when a batch is replayed.

    Each batch's candidates are classified once, against the table as it was
    before the batch, and the classification is written to
    ``<log>/batch_id=<n>``. The insert and the duplicate-key rejects are both
    read from that file. So inserting cannot change the classification, and a
    replay of the batch reuses it: it inserts only the planned rows the table
    still lacks and reports the same rejects, whether the first attempt
    stopped before or after its insert.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        prepared = D.prepare_readings(spread(batch))
        routed = D.keyed_values(prepared).select(*ENV, "timestamp", *K.VALUE_COLUMNS, "reject_reason", "raw").persist()
        try:
            planned = f"{log}/batch_id={batch_id}"
            if not path_exists(spark, f"{planned}/_SUCCESS"):
                cands = D.row_key(D.accepted(routed)).select("rq", *K.VALUE_COLUMNS, "partition", "offset", "timestamp", "raw")
                K.insert_plan(spark.table(table), cands).write.mode("overwrite").parquet(planned)
            plan = spark.read.parquet(planned)
            stored_keys = spark.table(table).select("rq")
            new_rows = plan.where(F.col("conflict").isNull()).join(stored_keys, on="rq", how="left_anti")
            balanced(new_rows.select(*K.DEFAULT_SPEC.columns, "bucket"), ["bucket"]).write.insertInto(table)
            dup = plan.where(F.col("conflict").isNotNull()).select(
                F.lit(READINGS).alias("topic"), "partition", "offset", "timestamp", F.lit("keyed").alias("route"),
                F.lit("duplicate_key").alias("reject_reason"), "raw",
            )
            write_batch(_quarantine_rows(routed, "keyed").unionByName(dup), quarantine, batch_id)
        finally:
            routed.unpersist()

    return write


def readings_keyed_insert(spark: SparkSession, base: str) -> DataFrame:
    """Stream readings into the keyed table, insert only; return the table afterwards."""
    run = run_dir(spark, "keyed_insert")
    table = _load_keyed_table(spark, base, run)
    writer = keyed_insert_writer(spark, table, f"{run}/quarantine", f"{run}/keyed_log")
    run_available(readings_stream(spark, base), f"{run}/_checkpoint", sink=writer)
    return spark.table(table).select(*K.DEFAULT_SPEC.columns, "bucket")


def keyed_upsert_writer(spark: SparkSession, table: str, location: str, quarantine: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer of upserts: only the buckets that receive keys are rewritten."""

    def write(batch: DataFrame, batch_id: int) -> None:
        prepared = D.prepare_readings(spread(batch))
        routed = D.keyed_values(prepared).select(*ENV, "timestamp", *K.VALUE_COLUMNS, "reject_reason", "raw").persist()
        try:
            cands = D.row_key(D.accepted(routed)).select("rq", *K.VALUE_COLUMNS, "partition", "offset")
            upsert_buckets(spark, table, cands, f"{location}_staging/batch_id={batch_id}")
            write_batch(_quarantine_rows(routed, "keyed"), quarantine, batch_id)
        finally:
            routed.unpersist()

    return write


def upsert_buckets(spark: SparkSession, table: str, cands: DataFrame, staging: str) -> None:
    """Upsert candidates into a keyed table, overwriting only the touched buckets; a replay applies the staged rows again."""

    def merged() -> DataFrame:
        touched = K.with_bucket(cands).select("bucket").distinct()
        stored = spark.table(table).join(touched, on="bucket", how="left_semi").drop("bucket")
        return K.upsert_merge(stored, cands)

    rows = staged_once(spark, merged, staging).select(*K.DEFAULT_SPEC.columns, "bucket")
    balanced(rows, ["bucket"]).write.insertInto(table, overwrite=True)


def readings_keyed_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Stream readings into the keyed table as upserts; return the table afterwards."""
    run = run_dir(spark, "keyed_upsert")
    table = _load_keyed_table(spark, base, run)
    run_available(
        readings_stream(spark, base), f"{run}/_checkpoint", sink=keyed_upsert_writer(spark, table, f"{run}/keyed", f"{run}/quarantine")
    )
    return spark.table(table).select(*K.DEFAULT_SPEC.columns, "bucket")


# Reference SQL (DuckDB dialect): an existing keyed table comes back unchanged.
KEYED_TABLE_CREATE_IF_ABSENT_SQL = """
SELECT rq, byq, address, temperature, humidity
FROM keyed_readings
"""


def keyed_table_create_if_absent(spark: SparkSession, base: str) -> DataFrame:
    """Create the keyed table when missing (twice, to show the second call leaves it alone); return its rows.

    The existing keyed table is registered over its current files; a call
    finds it present and neither changes nor compares it.
    """
    run = run_dir(spark, "keyed_create")
    name = f"keyed_{run.rsplit('-', 1)[-1]}"
    keyed_existing(spark, base).write.parquet(f"{run}/existing")
    spark.catalog.createTable(name, path=f"{run}/existing", source="parquet")
    K.create_if_absent(spark, name, location=f"{run}/new")
    K.create_if_absent(spark, name, location=f"{run}/new")
    return spark.table(name).select(*K.DEFAULT_SPEC.columns)


# Reference SQL (DuckDB dialect): the md5 bucket of every keyed row.
KEYED_BUCKET_ASSIGN_SQL = """
SELECT rq, CAST((('0x' || substr(md5(rq), 1, 8))::UBIGINT) % 6 AS INTEGER) AS bucket
FROM keyed_readings
"""


def keyed_bucket_assign(spark: SparkSession, base: str) -> DataFrame:
    """Bucket of every keyed row; the rows are also stored partitioned by bucket."""
    run = run_dir(spark, "keyed_buckets")
    rows = K.with_bucket(keyed_existing(spark, base))
    write_partitioned(rows, f"{run}/keyed", ["bucket"])
    return spark.read.parquet(f"{run}/keyed").select("rq", "bucket")


def keyed_bucket_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows, written keys and legacy keys per bucket after an upsert of the readings."""
    existing = keyed_existing(spark, base)
    cands = keyed_candidates(spark, base)
    after = K.upsert_merge(existing, cands)
    per_bucket = after.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(~F.col("rq").startswith(f"{READINGS}:"), 1)).alias("legacy"),
    )
    written = K.with_bucket(cands.select("rq").distinct()).groupBy("bucket").agg(F.count(F.lit(1)).alias("written"))
    return per_bucket.join(written, on="bucket", how="left").select(
        "bucket", "rows", F.coalesce("written", F.lit(0)).cast("bigint").alias("written"), "legacy"
    )


def keyed_insert_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Candidates an insert-only load rejects as duplicate keys, with stored and incoming temperature."""
    plan = K.insert_plan(keyed_existing(spark, base), keyed_candidates(spark, base))
    return plan.where(F.col("conflict").isNotNull()).select(
        "rq",
        "conflict",
        F.when(F.col("conflict") == "existing", F.col("old_temperature")).alias("old_temperature"),
        F.col("temperature").alias("new_temperature"),
    )


def keyed_upsert_changes(spark: SparkSession, base: str) -> DataFrame:
    """Per distinct candidate key: insert, update or same, with its bucket."""
    return K.upsert_changes(keyed_existing(spark, base), keyed_candidates(spark, base))
