"""An order of word sequences from rare to frequent, from counts over the whole corpus in fixed memory."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridpulse.llm.words import TextBytes, blocks, sequences

#: Sequences are counted in so many shared counters, whatever the size of the corpus: 16 MB in each Python worker.
COUNTERS = 1 << 22
PARTS = 64


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(COUNTERS)).astype(np.int64)


def sequence_counts(texts: DataFrame, width: int) -> np.ndarray:
    """How often the sequences of `width` words (A-Z as a-z) that share a counter occur in the column `text`."""
    size = COUNTERS // PARTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.uint32)
        for block in blocks(batches, "text"):
            text = TextBytes(block["text"])
            starts, ends = text.words()
            values, _ = sequences(text.hashes(starts, ends, lower=True), text.owner(starts), width)
            total += np.bincount(_slot(values), minlength=COUNTERS).astype(np.uint32)
        parts = [zlib.compress(part.tobytes(), 1) for part in np.split(total, PARTS)]
        yield pa.RecordBatch.from_pydict({"part": pa.array(range(PARTS), pa.int32()), "counts": parts})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["part"].to_pylist(), batch["counts"]):
                total.setdefault(part, np.zeros(size, np.uint64))
                total[part] += np.frombuffer(zlib.decompress(counts.as_buffer()), np.uint32)
        counts = [np.minimum(x, 2**32 - 1).astype(np.uint32).tobytes() for x in total.values()]
        yield pa.RecordBatch.from_pydict({"part": pa.array(list(total), pa.int32()), "counts": pa.array(counts, pa.binary())})

    schema = "part int, counts binary"
    rows = texts.select("text").mapInArrow(count, schema).repartition(PARTS, "part").mapInArrow(add, schema).collect()
    total = np.zeros((PARTS, size), np.uint32)
    for part, counts in rows:
        total[part] = np.frombuffer(counts, np.uint32)
    return total.reshape(-1)


def rare_first(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A positive 64-bit key for each sequence: its count in the high bits, then 43 bits of its hash."""
    often = np.minimum(counts[_slot(hashes)], 2**20 - 1).astype(np.uint64)
    return (often << np.uint64(43)) | (hashes >> np.uint64(21))
