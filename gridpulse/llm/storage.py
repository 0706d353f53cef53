"""Intermediate tables in the shared work folder, and joins with a checked broadcast."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.streaming.runner import run_dir

#: Rows of one or two numbers that every executor can hold (at most some 100 MB as a hash table).
BROADCAST_ROWS = 2_000_000
#: Whether shuffle files go at the end of a query, not when the driver next collects garbage.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Folders that `stored` made since the innermost `only_last_kept` began.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


@contextmanager
def only_last_kept(spark: SparkSession, for_now: bool = False) -> Iterator[None]:
    """Of the tables that `stored` writes inside, all but the last leave the disk at the end. Nothing may read them later.

    Blocks can be nested: the last table of an inner one stays too, or until the outer one ends if it is kept `for_now`.
    """
    outer, made = _made.get(), []
    token = _made.set(made)
    try:
        yield
    finally:
        _made.reset(token)
    if for_now and outer is not None:
        outer[:0] = made[-1:]
    for path in made[:-1]:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def stored(rows: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """`rows` written once to a new folder below spark.checkpoint.dir and read back.

    Branches of a plan then read files that outlive any executor, instead of computing the rows again. `compression`
    is a codec of Parquet; without one, the session's setting holds. What Spark shuffled to compute the rows leaves the
    disk as soon as they are written.
    """
    spark = rows.sparkSession
    path = run_dir(spark, name)
    if (made := _made.get()) is not None:
        made.append(path)
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        rows.write.parquet(path, compression=compression)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(rows.schema).parquet(path)


def small_side(rows: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """`rows` of a few numbers, marked for broadcast if a count shows that they are few; else a plain join side."""
    return F.broadcast(rows) if rows.count() <= limit else rows
