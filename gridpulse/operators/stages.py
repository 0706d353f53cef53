"""User-supplied transformation stages, applied the same way to batch and streaming frames."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame

Stage = Callable[[DataFrame], DataFrame]


def apply_stages(df: DataFrame, *stages: Stage) -> DataFrame:
    """Chain ``stages`` (each DataFrame -> DataFrame) with ``DataFrame.transform``, in order.

    A stage only adds to the logical plan, so Catalyst optimizes the whole
    chain as one query, whether ``df`` is a batch backfill or a stream.
    """
    return reduce(lambda acc, stage: acc.transform(stage), stages, df)
