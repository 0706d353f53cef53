"""Ordered-sequence operators that stay balanced when one key holds most rows.

A window ``partitionBy(key)`` sends every row of a key to one task, which does
not scale when a single device or topic partition carries a large share of the
data. These operators split each key's ordered sequence into chunks (a time or
offset bucket chosen by the caller), work inside ``(key, chunk)`` windows, and
carry state across chunks through one small summary row per chunk. The result
equals the whole-sequence window, while the largest task is bounded by the
chunk size instead of the key size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    chunk: str,
    values: Sequence[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<v>`` for each value: the value on the previous row of the key's sequence.

    Rows are ordered by ``order`` within each key; ``chunk`` must be
    non-decreasing along that order (for example a time bucket of the first
    order column). The first row of a key gets NULLs.
    """
    keys, order, values = list(keys), list(order), list(values)
    packed = F.struct(*_cols(values))
    w_in = Window.partitionBy(*keys, chunk).orderBy(*_cols(order))
    rows = df.withColumn("_rn", F.row_number().over(w_in)).withColumn("_prev", F.lag(packed).over(w_in))
    last = (
        df.groupBy(*keys, chunk)
        .agg(F.max_by(packed, F.struct(*_cols(order))).alias("_last"))
        .withColumn("_carry", F.lag("_last").over(Window.partitionBy(*keys).orderBy(chunk)))
        .select(*keys, chunk, "_carry")
    )
    joined = rows.join(last, on=[*keys, chunk], how="left")
    prev = F.when(F.col("_rn") == 1, F.col("_carry")).otherwise(F.col("_prev"))
    out = joined.withColumn("_p", prev)
    for v in values:
        out = out.withColumn(f"{prefix}{v}", F.col(f"_p.{v}"))
    return out.drop("_rn", "_prev", "_carry", "_p")


def with_running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    chunk: str,
    value: Column,
    out: str,
    how: str = "sum",
    inclusive: bool = True,
) -> DataFrame:
    """Add ``out``: running sum or max of ``value`` along each key's ordered sequence.

    ``inclusive=False`` excludes the current row (NULL for the first row of a
    key when ``how='max'``, 0 when ``how='sum'``).
    """
    keys, order = list(keys), list(order)
    agg = F.sum if how == "sum" else F.max
    frame_end = Window.currentRow if inclusive else -1
    w_in = Window.partitionBy(*keys, chunk).orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, frame_end)
    rows = df.withColumn("_v", value).withColumn("_in", agg("_v").over(w_in))
    before = (
        rows.groupBy(*keys, chunk)
        .agg(agg("_v").alias("_tot"))
        .withColumn(
            "_before",
            agg("_tot").over(Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)),
        )
        .select(*keys, chunk, "_before")
    )
    joined = rows.join(before, on=[*keys, chunk], how="left")
    if how == "sum":
        res = F.coalesce(F.col("_before"), F.lit(0)) + F.coalesce(F.col("_in"), F.lit(0))
    else:
        res = F.greatest(F.col("_before"), F.col("_in"))
    return joined.withColumn(out, res).drop("_v", "_in", "_before")
