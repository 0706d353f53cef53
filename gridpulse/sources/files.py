"""JSON-lines files of the legacy collector, as (path, line, value) rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip_line

RETRY_MARK = ".retry"


def clean_lines(lines: DataFrame) -> DataFrame:
    """Strip a byte-order mark and trailing carriage return; drop blank lines.

    Adds ``file`` (the path with ``.retry`` removed, naming the logical file)
    and ``is_retry``.
    """
    text = strip_line(F.col("value"))
    return (
        lines.select(
            F.replace(F.col("path"), F.lit(RETRY_MARK), F.lit("")).alias("file"),
            F.col("path").contains(RETRY_MARK).alias("is_retry"),
            "line",
            text.alias("text"),
        )
        .where(F.trim(F.col("text"), F.lit(" \t\n\r\u000b\u000c")) != "")
    )


def load_once(cleaned: DataFrame) -> DataFrame:
    """One row per (file, line): a re-delivered or twice-listed file counts once.

    When copies disagree the one whose path lacks ``.retry`` wins. A plain
    aggregation with map-side combine; no row is collected anywhere.
    """
    best = F.min_by(F.struct("is_retry", "text"), F.struct("is_retry", "text"))
    return cleaned.groupBy("file", "line").agg(best.alias("b")).select("file", "line", F.col("b.text").alias("text"))
