"""Text columns derived from binary record keys and values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(col: Column) -> Column:
    """Decode bytes as UTF-8; each invalid byte becomes U+FFFD and NULL stays NULL."""
    return F.make_valid_utf8(col.cast("string"))


def replace_text(col: Column, old: str, new: str) -> Column:
    """Replace every occurrence of ``old`` by ``new``, left to right, case-sensitive."""
    return F.replace(col, F.lit(old), F.lit(new))


def rewrite_msg(col: Column) -> Column:
    """The ingest rewrite: older firmware names humidity ``msg``; the text is replaced everywhere."""
    return replace_text(col, "msg", "humidity")


def strip_line(col: Column) -> Column:
    """Drop one leading byte-order mark and one trailing carriage return from a text line."""
    return F.regexp_replace(F.regexp_replace(col, "^﻿", ""), "\r$", "")
