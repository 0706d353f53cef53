"""Event-time windows that no record comes too late for.

A window is kept as pieces: partial results that can be combined in any order. After each batch, pieces of windows that
the watermark has passed are emitted, and the others are carried on to the next batch. A record for a window that was
emitted before makes a further piece of it, which is combined with the others when the result is read. So the state
stays as small as the set of open windows, and the result equals that of a batch job whatever the lateness.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sinks.tables import write_batch
from .runner import folder_names, path_exists, run_available
from .state import dedup_positions

#: How far the watermark trails the newest record. It decides when a window is emitted, not what is in it.
WATERMARK_DELAY = "10 minutes"


@dataclass(frozen=True)
class WindowStream:
    """Windows of rows with a `timestamp`, kept below `folder`.

    `pieces` turns rows into pieces and `combine` merges pieces of the same window; `end` is the pieces' column that the
    watermark must pass.
    """

    folder: str
    pieces: Callable[[DataFrame], DataFrame]
    combine: Callable[[DataFrame], DataFrame]
    end: str

    def _read(self, spark: SparkSession, kind: str, batch_id: int | None = None) -> DataFrame | None:
        path = f"{self.folder}/{kind}" + ("" if batch_id is None else f"/batch_id={batch_id}")
        return spark.read.parquet(path) if path_exists(spark, path) else None

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Add a batch: emit the pieces of windows that are over and keep the rest open."""
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            newest = batch.agg(F.max("timestamp").alias("newest"))
            before = self._read(spark, "newest", batch_id - 1)
            if before is not None:
                newest = newest.unionByName(before).agg(F.max("newest").alias("newest"))
            write_batch(newest, f"{self.folder}/newest", batch_id)
            mark = self._read(spark, "newest", batch_id).select(F.col("newest") - F.expr(f"INTERVAL {WATERMARK_DELAY}"))
            write_batch(self.pieces(batch), f"{self.folder}/new", batch_id)
            now, opened = self._read(spark, "new", batch_id), self._read(spark, "open", batch_id - 1)
            merged = self.combine(now if opened is None else now.unionByName(opened)).persist()
            try:
                over = F.coalesce(F.col(self.end) <= mark.scalar(), F.lit(False))
                write_batch(merged.where(over), f"{self.folder}/closed", batch_id)
                write_batch(merged.where(~over), f"{self.folder}/open", batch_id)
            finally:
                merged.unpersist()
        finally:
            batch.unpersist()

    def run(self, rows: DataFrame) -> DataFrame:
        """Read what is available of a stream of rows, each record position once; return all windows so far."""
        run_available(dedup_positions(rows), f"{self.folder}/progress", sink=self.write)
        return self.result(rows)

    def result(self, rows: DataFrame) -> DataFrame:
        """All windows, those still open included; `rows` gives the columns if there are none."""
        spark = rows.sparkSession
        batches = [int(name.partition("=")[2]) for name in folder_names(spark, f"{self.folder}/open")]
        if not batches:
            none = self.pieces(spark.createDataFrame([], rows.schema))
            return self.combine(spark.createDataFrame([], none.schema))
        closed = self._read(spark, "closed").drop("batch_id")
        return self.combine(closed.unionByName(self._read(spark, "open", max(batches))))
