"""Row selection on computed columns, evaluated once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` for which ``condition`` is true, with the columns of ``df``.

    A plain ``where`` on a derived column is pushed below the projection that
    derives it, and the whole expression is copied into the filter: for a
    decode reason that means parsing each payload again inside the scan
    filter. Here a row is kept by exploding an array of one element, and
    dropped by exploding none, so the condition is evaluated above the
    projection on values already computed, and only columns that are read
    later pass through. There is no shuffle.
    """
    flag = "__keep"
    return df.select("*", F.explode(F.when(condition, F.array(F.lit(1)))).alias(flag)).drop(flag)
