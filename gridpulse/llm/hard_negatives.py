"""Hard negatives: for an anchor and one of its positives, rows of other labels that score nearly as high.

Angles of all rows to a few reference directions are stored. By the triangle inequality they bound the angle between an
anchor and a whole block of rows; with the lengths of the vectors this bounds their scores. A block is scored only for
anchors whose window of wanted scores it can reach.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.llm.files import map_arrays, write_arrays
from gridpulse.llm.storage import stored
from gridpulse.streaming.runner import run_dir

#: Reference directions, and the rows that they are chosen from.
REFERENCES, SAMPLE_ROWS = 24, 2_000
#: Rows that share bounds, and anchors that are compared with them at a time.
BLOCK_ROWS, ANCHORS = 512, 1_024
#: Bytes of blocks that a task searches at a time.
SEARCHED_BYTES = 1 << 25
#: Added to angles and, relative to both lengths, to scores, so that rounding never rules out a row.
SLACK = 1e-6

BLOCKS = "label long, ids binary, vectors binary, near binary, far binary, shortest double, longest double"
SCORED = "anchor long, {}other long, score long"


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(1))


def angles(vectors: np.ndarray, references: np.ndarray) -> np.ndarray:
    """The angle of each row to each reference direction, which are unit vectors; 0 for a row of zeros."""
    length = _lengths(vectors)[:, None]
    return np.arccos(np.clip(np.divide(vectors @ references.T, length, out=np.ones((len(vectors), len(references))), where=length > 0), -1, 1))


def chosen_references(vectors: np.ndarray, count: int) -> np.ndarray:
    """Directions among `vectors` that lie far apart: each is the one with the widest angle to all before it."""
    length = _lengths(vectors)
    units = vectors[length > 0] / length[length > 0, None]
    chosen, closest = [], np.full(len(units), -2.0)
    while len(chosen) < min(count, len(units)):
        chosen.append(units[int(closest.argmin())])
        closest = np.maximum(closest, units @ chosen[-1])
    return np.array(chosen).reshape(len(chosen), vectors.shape[1])


def score_bounds(anchors: dict[str, np.ndarray], block: dict) -> tuple[np.ndarray, np.ndarray]:
    """The least and largest score that each anchor can have with a row of the block."""
    near, far = block["near"][None, :], block["far"][None, :]
    least = np.maximum(np.maximum(anchors["angles"] - far, near - anchors["angles"]).max(1, initial=0) - SLACK, 0)
    turned = np.minimum(anchors["angles"] + far, 2 * np.pi - anchors["angles"] - near)
    most = np.minimum(turned.min(1, initial=np.pi) + SLACK, np.pi)
    shortest, longest = anchors["length"] * block["shortest"], anchors["length"] * block["longest"]
    low, high = np.cos(most), np.cos(least)
    slack = SLACK * longest + SLACK
    return np.minimum(low * shortest, low * longest) - slack, np.maximum(high * shortest, high * longest) + slack


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products; floating point numbers hold them exactly up to 2^53."""
    if float(_lengths(a).max(initial=0)) * float(_lengths(b).max(initial=0)) < 2**52:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def _first(groups: list[np.ndarray], scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the first `count` of each group, higher scores first, then smaller ids."""
    order = np.lexsort((ids, -scores, *groups))
    changed = np.zeros(len(order), bool)
    for group in groups:
        changed[1:] |= group[order[1:]] != group[order[:-1]]
    start = np.maximum.accumulate(np.where(changed, np.arange(len(order)), 0))
    return order[np.arange(len(order)) - start < count]


def _quantised(vector: pa.Array, dims: int, scale: int) -> np.ndarray:
    """Vectors as rows of whole numbers floor(scale * x); shorter ones are filled with zeros."""
    sizes = vector.value_lengths().to_numpy().astype(np.int64)
    rows = np.zeros((len(vector), dims))
    inside = np.arange(dims)[None, :] < sizes[:, None]
    rows[inside] = np.floor(scale * vector.flatten().to_numpy().astype(np.float64))
    return rows


class VectorIndex:
    """Vectors (id, label, vector) in blocks of rows of one label and similar direction.

    Rows with a null in any column or component, or with a component that is not finite, take no part. Reference
    directions are chosen from about SAMPLE_ROWS rows; every row is indexed.
    """

    def __init__(self, rows: DataFrame, scale: int):
        spark = rows.sparkSession
        sound = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & sound)
        rows = rows.select(F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), F.col("vector").cast("array<double>").alias("vector"))
        self.rows, self.scale = stored(rows, "vectors"), scale
        total, dims = self.rows.agg(F.count("*"), F.max(F.size("vector"))).first()
        self.dims = dims or 0
        every = max(1, total // SAMPLE_ROWS)
        sample = self.rows.where(F.pmod(F.xxhash64("id"), F.lit(every)) == 0).orderBy("id").select("vector").toArrow()
        sample = _quantised(sample["vector"].combine_chunks(), self.dims, scale)
        self.references = spark.sparkContext.broadcast(chosen_references(sample, REFERENCES))
        self.blocks = stored(self._blocks(), "vector-blocks")

    def _blocks(self) -> DataFrame:
        dims, scale, references = self.dims, self.scale, self.references

        def direct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = _quantised(batch["vector"], dims, scale)
                to = angles(vectors, references.value)
                closest = to.argmin(1) if to.shape[1] else np.zeros(len(to), np.int64)
                angle = to[np.arange(len(to)), closest] if to.shape[1] else np.zeros(len(to))
                packed = pa.array([row.tobytes() for row in vectors], pa.binary())
                yield pa.RecordBatch.from_pydict({"id": batch["id"], "label": batch["label"], "closest": closest, "angle": angle, "packed": packed})

        def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, label, closest = (batch[c].to_numpy() for c in ("id", "label", "closest"))
                vectors = np.frombuffer(b"".join(batch["packed"].to_pylist()), np.float64).reshape(len(batch), dims)
                cuts = np.flatnonzero((np.diff(label) != 0) | (np.diff(closest) != 0)) + 1
                for first, last in zip([0, *cuts.tolist()], [*cuts.tolist(), len(batch)]):
                    for at in range(first, last, BLOCK_ROWS):
                        part = slice(at, min(at + BLOCK_ROWS, last))
                        to, length = angles(vectors[part], references.value), _lengths(vectors[part])
                        row = [int(label[at]), ids[part].tobytes(), vectors[part].tobytes(), to.min(0).tobytes(), to.max(0).tobytes(), length.min(), length.max()]
                        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in row], names=[c.split()[0] for c in BLOCKS.split(", ")])

        directed = self.rows.mapInArrow(direct, "id long, label long, closest long, angle double, packed binary")
        ordered = directed.repartitionByRange("label", "closest", "angle", "id").sortWithinPartitions("label", "closest", "angle", "id")
        return ordered.mapInArrow(gather, BLOCKS)

    def anchor_files(self, anchors: DataFrame) -> list[str]:
        """Write anchors (id, label, vector, positives: array of (score, id)) to files of about ANCHORS each."""
        folder, dims, scale, references = run_dir(self.rows.sparkSession, "anchors"), self.dims, self.scale, self.references

        def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, len(batch), ANCHORS):
                    part = batch.slice(at, ANCHORS)
                    vectors = _quantised(part["vector"], dims, scale)
                    pairs = part["positives"].flatten()
                    arrays = {"id": part["id"].to_numpy(), "label": part["label"].to_numpy(), "vectors": vectors.ravel(), "angles": angles(vectors, references.value).ravel(), "length": _lengths(vectors)}
                    arrays |= {"owner": np.repeat(np.arange(len(part)), part["positives"].value_lengths().to_numpy()), "score": pairs.field("score").to_numpy(), "positive": pairs.field("other").to_numpy()}
                    path = f"{folder}/{uuid.uuid4().hex}.anchors"
                    write_arrays(path, arrays)
                    yield pa.RecordBatch.from_pydict({"path": [path]})

        return [path for (path,) in stored(anchors.mapInArrow(write, "path string"), "anchor-files").collect()]

    def search(self, files: list[str], find: Callable[[dict, list[dict]], Iterator[dict]], schema: str) -> DataFrame:
        """What `find` gives for each file of anchors and each part of the blocks."""
        dims, sent = self.dims, self.rows.sparkSession.sparkContext.broadcast(files)

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in _parts(batches, dims):
                for path in sent.value:
                    anchors = dict(map_arrays(path))
                    for name in ("vectors", "angles"):
                        anchors[name] = anchors[name].reshape(len(anchors["id"]), -1)
                    for found in find(anchors, part):
                        yield pa.RecordBatch.from_pydict(found)

        return self.blocks.mapInArrow(scan, schema)


def _parts(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[list[dict]]:
    """Blocks as arrays, in lists of about SEARCHED_BYTES."""
    part, size = [], 0
    for batch in batches:
        for row in batch.to_pylist():
            arrays = {"ids": np.frombuffer(row["ids"], np.int64), "vectors": np.frombuffer(row["vectors"], np.float64).reshape(-1, dims)}
            part.append(row | arrays | {name: np.frombuffer(row[name], np.float64) for name in ("near", "far")})
            size += len(row["vectors"])
            if size >= SEARCHED_BYTES:
                yield part
                part, size = [], 0
    if part:
        yield part


def _positives(count: int) -> Callable[[dict, list[dict]], Iterator[dict]]:
    """For each anchor, its first `count` other rows of the same label among the blocks."""

    def find(anchors: dict, part: list[dict]) -> Iterator[dict]:
        who, ids, scores = (np.zeros(0, np.int64) for _ in range(3))
        least = np.full(len(anchors["id"]), -np.inf)
        for block in part:
            wanted = np.flatnonzero((anchors["label"] == block["label"]) & (score_bounds(anchors, block)[1] >= least))
            if not len(wanted):
                continue
            score = _scores(anchors["vectors"][wanted], block["vectors"])
            a, b = np.nonzero((score >= least[wanted, None]) & (anchors["id"][wanted, None] != block["ids"][None, :]))
            who, ids, scores = np.append(who, wanted[a]), np.append(ids, block["ids"][b]), np.append(scores, score[a, b])
            kept = _first([who], scores, ids, count)
            who, ids, scores = who[kept], ids[kept], scores[kept]
            full = np.bincount(who, minlength=len(least)) == count
            worst = np.full(len(least), np.inf)
            np.minimum.at(worst, who, scores)
            least = np.where(full, worst, -np.inf)
        yield {"anchor": anchors["id"][who], "other": ids, "score": scores}

    return find


def _negatives(count: int, percent: int) -> Callable[[dict, list[dict]], Iterator[dict]]:
    """For each anchor and positive, the first `count` rows of other labels within the window of scores."""

    def find(anchors: dict, part: list[dict]) -> Iterator[dict]:
        owner, high = anchors["owner"], anchors["score"]
        low = -(-percent * high // 100)
        lowest, highest = np.full(len(anchors["id"]), np.inf), np.full(len(anchors["id"]), -np.inf)
        np.minimum.at(lowest, owner[low <= high], low[low <= high])
        np.maximum.at(highest, owner[low <= high], high[low <= high])
        windows, ids, scores = (np.zeros(0, np.int64) for _ in range(3))
        for block in part:
            least, most = score_bounds(anchors, block)
            wanted = np.flatnonzero((anchors["label"] != block["label"]) & (most >= lowest) & (least <= highest))
            if not len(wanted):
                continue
            score = _scores(anchors["vectors"][wanted], block["vectors"])
            a, b = np.nonzero((score >= lowest[wanted, None]) & (score <= highest[wanted, None]))
            score, a, b = score[a, b], wanted[a], block["ids"][b]
            begin = np.searchsorted(owner, a)
            for turn in range(int(np.bincount(owner).max(initial=0))):
                window = np.minimum(begin + turn, len(owner) - 1)
                inside = np.flatnonzero((begin + turn < len(owner)) & (owner[window] == a) & (score >= low[window]) & (score <= high[window]))
                windows, ids, scores = np.append(windows, window[inside]), np.append(ids, b[inside]), np.append(scores, score[inside])
            kept = _first([windows], scores, ids, count)
            windows, ids, scores = windows[kept], ids[kept], scores[kept]
        yield {"anchor": anchors["id"][owner[windows]], "positive": anchors["positive"][windows], "positive_score": high[windows], "other": ids, "score": scores}

    return find


def _ranked(found: DataFrame, by: list[str], count: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "other")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(
    rows: DataFrame, anchor_every: int = 100, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256,
    id: str = "vec_id", label: str = "label", vector: str = "embedding",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for anchors among labelled vectors.

    A score is the inner product of two vectors of whole numbers floor(scale * x). Higher scores come first, then
    smaller ids. Anchors are the rows whose id is divisible by `anchor_every`. An anchor's positives are its first
    other rows of the same label. The negatives of an anchor and a positive are the first rows of other labels that
    score at least `percent` per cent of the positive's score and no more than it; there are none if that is negative.

    Every anchor is compared with all rows, in blocks, so work grows with the product of both. Rows with a null, or with
    a component that is not finite, take no part; a shorter vector counts as followed by zeros. Ids and labels are whole
    numbers and ids are unique. Scores must fit 64 bits. Other columns are not read.
    """
    index = VectorIndex(rows.select(F.col(id).alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector")), scale)
    anchors = index.rows.where(F.pmod("id", F.lit(anchor_every)) == 0)
    none = F.array().cast("array<struct<score: bigint, other: bigint>>")
    found = index.search(index.anchor_files(anchors.withColumn("positives", none)), _positives(positives), SCORED.format(""))
    best = _ranked(found, ["anchor"], positives).groupBy("anchor").agg(F.collect_list(F.struct("score", "other")).alias("positives"))
    files = index.anchor_files(anchors.join(best.withColumnRenamed("anchor", "id"), "id").select("id", "label", "vector", "positives"))
    found = index.search(files, _negatives(negatives, percent), SCORED.format("positive long, positive_score long, "))
    return _ranked(found, ["anchor", "positive"], negatives).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("other").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
