"""Line-first quality rules: bad lines go first, then the documents that lost too much of their text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridpulse.llm.words import SPACE, TextBytes, blocks, mixed, sequences

#: A line of prose holds the end of a sentence, closing quotes and brackets aside.
SENTENCE_END = r"""[.!?…。！？]["'”’»)\]]*(\s|$)"""
#: Runs of marks that prose seldom holds.
LOUD_MARKS = r"[#*$%&|<>]+|!!+"
#: Separators between the entries of a menu or a breadcrumb trail.
MENU_MARKS = r"(^|\s)[|»›•·>](\s|$)"
#: Phrases of page furniture; they count in short lines only.
BOILERPLATE = (
    r"(?i)all rights reserved|(accept|use of|uses|our) cookies|cookie (policy|settings)|privacy policy"
    r"|terms (of (use|service)|and conditions)|click here|read more|sign (in|up)\b|log ?in\b|subscribe (to|now)"
    r"|share (on|this)|skip to (main )?content|enable javascript|lorem ipsum|back to top|add to cart"
)
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long,"
    " n_bad_lines long, lost double, base_failed boolean, kept boolean"
)


def _bad_lines(lines: pa.Array, loud: float, short: int) -> np.ndarray:
    words = pc.count_substring_regex(lines, r"[^ \t-\r]+").to_numpy(zero_copy_only=False)
    marks = pc.count_substring_regex(lines, LOUD_MARKS).to_numpy(zero_copy_only=False)
    menu = pc.count_substring_regex(lines, MENU_MARKS).to_numpy(zero_copy_only=False)
    ends = pc.match_substring_regex(lines, SENTENCE_END).to_numpy(zero_copy_only=False)
    few = np.flatnonzero(words <= short)
    furniture = np.zeros(len(words), bool)
    furniture[few] = pc.match_substring_regex(lines.take(pa.array(few)), BOILERPLATE).to_numpy(zero_copy_only=False)
    return (words > 0) & (~ends | (marks > loud * words) | (menu >= 3) | furniture)


def _repeats(texts: TextBytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text: words, repeated lines, and words in three-word sequences that the text holds twice or more."""
    n = len(texts.bounds) - 1
    starts, ends = texts.words()
    owner = texts.owner(starts)
    key, first = sequences(texts.hashes(starts, ends), owner, 3)
    _, at, count = np.unique(mixed(key + owner[first].astype(np.uint64)), return_inverse=True, return_counts=True)
    again = np.zeros(len(starts), bool)
    for k in range(3):
        again[first[count[at] > 1] + k] = True

    begin, end = texts.runs(texts.data != 10)
    filled = np.concatenate([[0], np.cumsum(~SPACE[texts.data])])
    begin, end = begin[some := filled[end] > filled[begin]], end[some]
    lines = texts.owner(begin)
    _, new = np.unique(mixed(texts.hashes(begin, end) + lines.astype(np.uint64)), return_index=True)
    return (
        np.bincount(owner, minlength=n),
        np.bincount(lines, minlength=n) - np.bincount(lines[new], minlength=n),
        np.bincount(owner[again], minlength=n),
    )


def clean_lines(
    docs: DataFrame,
    text: str = "text",
    into: str = "quality",
    max_lost: float = 0.3,
    loud: float = 0.25,
    short_line: int = 20,
    min_words: int = 50,
    max_repeated: float = 0.5,
) -> DataFrame:
    """Every document with its bad lines taken out of `text`, and its measures and verdict in the struct `into`.

    A line is bad if no sentence ends in it, has more than `loud` runs of symbols a word, holds three menu
    separators or more, or has at most `short_line` words and a boilerplate phrase. Lines without words stay.
    `lost` is the share of bytes in bad lines. A document is kept if `lost` is at most `max_lost` and it passes two
    base rules: `min_words` words or more, and at most `max_repeated` of them in repeated three-word sequences.
    All measures describe the text before cleaning.

    A null text stays null, has zero words and is not kept. Rows are judged one by one, so repeated rows and null or
    repeated ids have no effect on others. Other columns pass through; one named like `into` is replaced.
    """
    docs = docs.drop(into)
    schema = StructType(list(docs.schema.fields)).add(into, StructType.fromDDL(MEASURES))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, text):
            column = batch[text]
            whole = TextBytes(column)
            n_words, n_dup, n_again = _repeats(whole)
            split = pc.split_pattern(column.fill_null(""), "\n")
            lines, owner = split.flatten(), pc.list_parent_indices(split).to_numpy()
            bad = _bad_lines(lines, loud, short_line)
            size = pc.binary_length(lines).to_numpy(zero_copy_only=False)
            count = lambda weights=None, n=len(batch), owner=owner: np.bincount(owner, weights, n)
            lost = count(size * bad) / np.maximum(count(size), 1)
            left = np.concatenate([[0], np.cumsum(count(~bad))]).astype(np.int32)
            rest = pa.ListArray.from_arrays(left, lines.filter(pa.array(~bad)).cast(pa.string()))
            failed = (n_words < min_words) | (n_again > max_repeated * n_words)
            measures = [
                n_words,
                whole.count(~SPACE[whole.data] & (whole.data & 0xC0 != 0x80)),
                whole.count(SYMBOLS[whole.data]),
                n_dup,
                n_again,
                count().astype(np.int64),
                count(bad).astype(np.int64),
                lost,
                failed,
                ~failed & (lost <= max_lost),
            ]
            names = [field.name for field in schema[into].dataType.fields]
            columns = {name: batch[name] for name in batch.schema.names}
            columns[text] = pc.if_else(column.is_valid(), pc.binary_join(rest, "\n"), pa.scalar(None, pa.string()))
            columns[into] = pa.StructArray.from_arrays([pa.array(x) for x in measures], names)
            yield pa.RecordBatch.from_pydict(columns)

    return docs.mapInArrow(clean, schema)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality measures and the verdict of the line rules for every document."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    return clean_lines(docs).select("doc_id", F.col("quality.*"))
