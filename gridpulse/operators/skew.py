"""Joins that stay balanced when one key holds a large share of the rows.

A shuffle join sends every row of a key to one task. When a per-key table
(a baseline, a profile) is joined back to the rows it came from, a hot key
makes that task as large as the key. Salting spreads the large side over
``salts`` sub-keys chosen from a deterministic hash of each row, and repeats
each small-side row once per salt, so a retried task sees the same split.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALTS = 32
# Rows of some hundred bytes that one task sorts at most when `dealt` has parted them.
ROWS_PER_TASK = 1_000_000


def salted_join(
    big: DataFrame,
    small: DataFrame,
    keys: Sequence[str],
    salt_from: Sequence[str],
    salts: int = SALTS,
    how: str = "inner",
) -> DataFrame:
    """Equi-join ``big`` with ``small`` on ``keys``, splitting each key of ``big`` into ``salts`` parts.

    ``salt_from`` names columns of ``big`` that vary within a key (a record
    position, say); their hash picks the part. ``how`` is ``inner`` or ``left``.
    """
    keys = list(keys)
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in salt_from]), F.lit(salts)).cast("int"))
    spread_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted_big.join(spread_small, on=[*keys, "_salt"], how=how).drop("_salt")


def with_total(df: DataFrame, value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows of ``df``.

    The total is one row, so it is joined to every row by broadcast; the rows
    themselves stay where they are.
    """
    total = df.agg(F.sum(value).alias(out)).withColumn("_one", F.lit(1))
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(total), on="_one").drop("_one")


def dealt(df: DataFrame, rows: int, keys: Sequence[str]) -> DataFrame:
    """`df` parted by `keys` into so many tasks that `rows` rows give each about ``ROWS_PER_TASK`` at most.

    The number of shuffle partitions is a setting, so without this a task that sorts its rows grows with the data. Joins
    and groups on `keys`, or on more columns, need no further shuffle.
    """
    tasks = max(math.ceil(rows / ROWS_PER_TASK), int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(tasks, *keys)
