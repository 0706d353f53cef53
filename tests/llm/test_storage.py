"""Intermediate tables: what is left on disk once they are written."""

from __future__ import annotations

import os
import tempfile
import time
from pathlib import Path

from gridpulse.llm.storage import CLEANUP, stored


def shuffled() -> set:
    """Shuffle files in the local folders of Spark."""
    folders = os.environ.get("SPARK_LOCAL_DIRS", tempfile.gettempdir()).split(",")
    return {path for folder in folders for path in Path(folder).glob("**/blockmgr-*/*/shuffle_*")}


def test_shuffle_files_go_once_rows_are_written(spark):
    before, setting = shuffled(), spark.conf.get(CLEANUP)
    spark.range(1000).repartition(3, "id").write.format("noop").mode("overwrite").save()
    plain = shuffled()
    assert plain - before
    rows = stored(spark.range(1000).repartition(3, "id"), "numbers")
    end = time.time() + 20
    while shuffled() - plain and time.time() < end:
        time.sleep(0.2)
    assert not shuffled() - plain
    assert rows.count() == 1000
    assert spark.conf.get(CLEANUP) == setting
