"""Removal of passages that occur more than once, by super-k-mer partitioning of word windows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.llm.rarity import rare_first, sequence_counts
from gridpulse.llm.storage import small_side, stored
from gridpulse.llm.words import TextBytes, blocks, mixed, sequences

#: Words in the sequences that minimisers are chosen from.
SEED = 8
#: Keys that are sent to every executor at most.
FEW_KEYS = 300_000


def _runs(marked: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of every run of marked items of one owner."""
    joined = marked[1:] & marked[:-1] & (owner[1:] == owner[:-1])
    first = np.flatnonzero(marked & ~np.concatenate([[False], joined]))
    last = np.flatnonzero(marked & ~np.concatenate([joined, [False]]))
    return first, last - first + 1


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[: len(values) - (width - size)], values[width - size :])


def _super_windows(docs: DataFrame, width: int) -> DataFrame:
    """(row, start, windows, key): every longest run of consecutive windows around one minimiser, the rarest seed in them."""
    counts = docs.sparkSession.sparkContext.broadcast(sequence_counts(docs, SEED))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            text = TextBytes(block["text"])
            starts, ends = text.words()
            owner = text.owner(starts)
            if len(owner) < width:
                continue
            values, first = sequences(text.hashes(starts, ends, lower=True), owner, SEED)
            seeds = np.full(len(owner) - SEED + 1, np.iinfo(np.uint64).max)
            seeds[first] = rare_first(values, counts.value)
            keys = _sliding_min(seeds, width - SEED + 1)
            whole = owner[: len(keys)] == owner[width - 1 :]
            left_behind = seeds[: len(keys) - 1] == keys[:-1]
            change = np.concatenate([[0], np.cumsum(left_behind | (keys[1:] != keys[:-1]))])
            at, windows = _runs(whole, owner[: len(keys)] * (len(keys) + 1) + change)
            begin = np.searchsorted(owner, np.arange(len(block)))
            yield pa.RecordBatch.from_pydict(
                {
                    "row": block["row"].take(pa.array(owner[at])),
                    "start": (at - begin[owner[at]]).astype(np.int32),
                    "windows": windows.astype(np.int32),
                    "key": keys[at].view(np.int64),
                }
            )

    return docs.mapInArrow(cut, "row long, start int, windows int, key long")


def _pack(width: int):
    """Cuts the words of each run of windows out of its text, as one string."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            out: dict[str, list] = {"row": [], "start": [], "key": [], "words": []}
            for row, text, runs in zip(*(block[c].to_pylist() for c in ("row", "text", "runs"))):
                words = text.encode().split()
                for run in runs:
                    out["row"].append(row)
                    out["start"].append(run["start"])
                    out["key"].append(run["key"])
                    out["words"].append(b" ".join(words[run["start"] : run["start"] + run["windows"] + width - 1]))
            types = {"row": pa.int64(), "start": pa.int32(), "key": pa.int64(), "words": pa.binary()}
            packed = pa.RecordBatch.from_pydict({c: pa.array(v, types[c]) for c, v in out.items()})
            yield packed.set_column(3, "words", packed["words"].cast(pa.string()))

    return pack


def _count(width: int):
    """In each bucket, finds the words of every string that lie in a window found twice or more in the bucket."""

    def bucket(batch: pa.RecordBatch) -> pa.RecordBatch:
        text = TextBytes(batch["words"])
        starts, ends = text.words()
        owner = text.owner(starts)
        values, first = sequences(text.hashes(starts, ends), owner, width)
        key = batch["key"].to_numpy().view(np.uint64)[owner[first]]
        order = np.lexsort((values, key))
        new = np.ones(len(order), bool)
        new[1:] = (values[order][1:] != values[order][:-1]) | (key[order][1:] != key[order][:-1])
        group = np.cumsum(new) - 1
        total = np.bincount(group, batch["count"].to_numpy()[owner[first]][order])
        again = np.zeros(len(starts) + 1, np.int64)
        hit = first[order[total[group] > 1]]
        np.add.at(again, hit, 1)
        np.add.at(again, hit + width, -1) if len(hit) and hit.max() + width <= len(starts) else None
        at, size = _runs(np.cumsum(again[:-1]) > 0, owner)
        begin = np.searchsorted(owner, owner[at])
        picked = pa.array(owner[at])
        return pa.RecordBatch.from_pydict(
            {
                "key": batch["key"].take(picked),
                "string": batch["string"].take(picked),
                "first": (at - begin).astype(np.int32),
                "size": size.astype(np.int32),
            }
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by key; a bucket that goes on in the next batch waits for it."""
        held: list[pa.RecordBatch] = []
        for batch in batches:
            keys = batch["key"].to_numpy()
            cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if cut or (held and len(keys) and held[-1]["key"][-1].as_py() != keys[0]):
                yield bucket(pa.concat_batches([*held, batch.slice(0, cut)]))
                held = []
            held.append(batch.slice(cut))
        if held:
            yield bucket(pa.concat_batches(held))

    return count


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "text"):
        counts, removed, kept = [], [], []
        for text, runs in zip(block["text"].to_pylist(), block["runs"].to_pylist()):
            words = (text or "").encode().split()
            gone = np.zeros(len(words), bool)
            for run in runs or ():
                gone[run["first"] : run["first"] + run["size"]] = True
            counts.append(len(words))
            removed.append(int(gone.sum()))
            kept.append(b" ".join(words[i] for i in np.flatnonzero(~gone)) if removed[-1] else b" ".join(words))
        kept = pa.array(kept, pa.binary()).cast(pa.string())
        columns = {"id": block["id"], "n_words": pa.array(counts, pa.int64()), "n_removed": pa.array(removed, pa.int64())}
        yield pa.RecordBatch.from_pydict(columns | {"kept": kept})


def without_repeated_passages(docs: DataFrame, id: str = "doc_id", text: str = "text", width: int = 50) -> DataFrame:
    """(id, n_words, n_removed, kept): every text without the passages that occur more than once.

    A word goes if a window of `width` consecutive words around it also starts anywhere else, in this document or
    another one. `kept` has the other words, joined by one space. Windows are judged on the whole input.

    Consecutive windows with the same minimiser, their rarest short sequence, travel as one string to the minimiser's
    bucket. A minimiser found once has no repeated window, so its string stays at home. Equal strings are counted
    before the shuffle. A window that reaches beyond a frequent passage has a rarer minimiser outside it, so the bucket
    of a frequent passage holds few different strings, however many copies there are.

    A null text has no words and gives an empty `kept`. Texts shorter than `width` words are kept whole. Ids may be
    null or repeated: rows are told apart by id and text, and a repeated row counts as a copy. Other columns are unread.
    """
    docs = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).withColumn("row", F.xxhash64("id", "text"))
    runs = stored(_super_windows(docs, width), "windows")
    # Stored first: a join of its own lets Spark split the runs of a frequent key over many tasks.
    several = small_side(stored(runs.groupBy("key").count().where("count > 1").select("key"), "repeated-keys"), FEW_KEYS)
    runs = runs.join(several, "key", "left_semi").groupBy("row")
    runs = stored(runs.agg(F.collect_set(F.struct("start", "windows", "key")).alias("runs")), "candidates")
    texts = docs.join(small_side(runs.select("row")), "row", "left_semi")
    packed = texts.join(runs, "row").select("row", "text", "runs").mapInArrow(_pack(width), "row long, start int, key long, words string")
    packed = stored(packed.withColumn("string", F.xxhash64("words")), "strings")

    strings = packed.groupBy("key", "string", "words").count().repartition("key").sortWithinPartitions("key")
    found = strings.mapInArrow(_count(width), "key long, string long, first int, size int")
    found = packed.select("row", "start", "key", "string").join(found, ["key", "string"])
    found = found.groupBy("row").agg(F.collect_set(F.struct((F.col("start") + F.col("first")).alias("first"), "size")).alias("runs"))
    found = stored(found, "repeats")
    rows = small_side(found.select("row"))
    touched = docs.join(rows, "row", "left_semi").join(found, "row").select("id", "text", "runs")
    rest = docs.join(rows, "row", "left_anti").select("id", "text", F.lit(None).cast(found.schema["runs"].dataType).alias("runs"))
    result = touched.union(rest).mapInArrow(_remove, "id long, n_words long, n_removed long, kept string")
    return result.withColumnRenamed("id", id)


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Words in each document, how many lie in repeated windows of 35 words, and a digest of the others."""
    found = without_repeated_passages(spark.read.parquet(f"{base}/documents.parquet"), width=35)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
