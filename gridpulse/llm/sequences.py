"""Training sequences of a fixed size, filled with whole documents as fully as possible.

Only documents longer than a sequence are cut. Which lengths share a sequence is decided once, for the histogram of all
lengths, by a linear program over configurations: the multisets of lengths that fit into one sequence. Its work and
memory depend on the size of a sequence, not on the number of documents.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpulse.llm.storage import small_side, stored
from gridpulse.llm.token_files import encoded, known_words, word_vocabulary
from gridpulse.llm.words import blocks

#: Times that the linear program is solved and rounded, and price changes before each rounding.
ROUNDINGS, PRICE_CHANGES = 2, 40
#: How far a price may leave the share of a sequence that its length takes up, at first.
HEAT = 2e-5

#: Lengths that share a sequence, and the number of such sequences.
Group = tuple[tuple[int, ...], int]


def _best_fillings(lengths: np.ndarray, prices: np.ndarray, ties: np.ndarray, noise: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For every room up to `size`: the worth of its best filling, and the place of one length in it (-1: none).

    A knapsack by dynamic programming. `ties` and `noise` are tiny and choose among fillings of nearly equal worth.
    """
    worth, choice = np.zeros(size + 1), np.full(size + 1, -1)
    fitting = np.searchsorted(lengths, np.arange(size + 1), "right")
    for room in range(int(lengths[0]), size + 1):
        fits = fitting[room]
        worths = worth[room - lengths[:fits]] + prices[:fits]
        best = int((worths + ties[:fits] + noise[room : room + fits]).argmax())
        if worths[best] >= worth[room - 1]:
            worth[room], choice[room] = worths[best], best
        else:
            worth[room], choice[room] = worth[room - 1], choice[room - 1]
    return worth, choice


def _configurations(lengths: np.ndarray, counts: np.ndarray, size: int, heat: float, rng: np.random.Generator) -> dict[tuple[int, ...], float]:
    """Places of lengths that share a sequence, and how many such sequences a fractional solution has.

    Multiplicative weights: after each choice of configurations, the weight of a length grows by the factor by which
    its pieces lag behind, and falls where too many were placed. Weights set the prices at which the knapsack finds the
    next configurations, the best one around each length.
    """
    weights, placed = np.zeros(len(lengths)), np.zeros(len(lengths))
    found: dict[tuple[int, ...], float] = defaultdict(float)
    each = float(lengths @ counts) / size / PRICE_CHANGES
    for change in range(1, PRICE_CHANGES + 1):
        prices = lengths / size * np.exp(heat * weights)
        noise = heat * rng.gumbel(size=size + len(lengths) + 1)
        worth, choice = _best_fillings(lengths, prices, heat * (np.log(counts) + weights), noise, size)
        around = np.flatnonzero(prices + worth[size - lengths] >= worth[size] - 40 * heat)
        share = counts[around] * np.exp(np.minimum(weights[around], 20))
        share *= each / share.sum()
        members, room = [around], size - lengths[around]
        while (choice[room] >= 0).any():
            members.append(choice[room])
            room = room - np.where(members[-1] < 0, 0, lengths[members[-1]])
        rows = np.sort(np.stack(members, 1), 1)[:, ::-1]
        placed += np.bincount(rows.ravel() + 1, np.repeat(share, rows.shape[1]), len(lengths) + 1)[1:]
        for row, times in zip(rows.tolist(), share.tolist()):
            found[tuple(row)] += times
        due = counts * change / PRICE_CHANGES
        weights += np.clip(np.log((due + 1e-9) / (placed + 1e-9)), -3, 1)
    return found


def _best_fit(left: np.ndarray, size: int) -> list[Group]:
    """Groups for the pieces that rounding leaves: the longest first, each into the smallest room that takes it."""
    rooms, groups = np.zeros(size + 1, np.int64), defaultdict(list)

    def add(room: int, members: tuple[int, ...], times: int) -> None:
        if times:
            rooms[room] += times
            groups[room].append((members, times))

    for length in np.flatnonzero(left)[::-1].tolist():
        rest = int(left[length])
        while rest:
            fitting = np.flatnonzero(rooms[length:])
            if not len(fitting):
                whole, more = divmod(rest, size // length)
                add(size % length, (length,) * (size // length), whole)
                add(size - more * length, (length,) * more, int(more > 0))
                break
            room = length + int(fitting[0])
            members, times = groups[room].pop()
            rooms[room] -= times
            used = min(rest, times)
            add(room, members, times - used)
            add(room - length, (*members, length), used)
            rest -= used
    return [group for room in sorted(groups) for group in groups[room]]


def sequence_plan(histogram: dict[int, int], size: int) -> list[Group]:
    """Groups of lengths that together hold all pieces of `histogram` in as few sequences of `size` as can be found.

    Solutions are rounded to whole sequences, running sums carrying the fractions on. What no whole sequence holds is
    solved again or placed by best fit, whichever takes fewer sequences.
    """
    left = np.zeros(size + 1, np.int64)
    for length, count in histogram.items():
        left[length] = count
    rng, plan, plans, heat = np.random.default_rng(0), [], [], HEAT
    for _ in range(ROUNDINGS):
        lengths = np.flatnonzero(left)
        if not len(lengths):
            break
        found, carry = _configurations(lengths, left[lengths].astype(float), size, heat, rng), 0.0
        for row, share in sorted(found.items(), key=lambda item: -item[1]):
            whole, carry = divmod(carry + share, 1)
            if whole:
                members = lengths[[place for place in row if place >= 0]]
                kinds, each = np.unique(members, return_counts=True)
                times = min(int(whole), int((left[kinds] // each).min()))
                if times:
                    left[kinds] -= times * each
                    plan.append((tuple(members.tolist()), times))
        plans.append(plan + _best_fit(left, size))
        heat *= 2
    return min(plans, key=lambda groups: sum(times for _, times in groups), default=[])


def _places(plan: list[Group]) -> np.ndarray:
    """Rows (length, rank, sequence, each, offset), sorted: where pieces of a length go from the given rank on.

    `each` pieces of the length follow one another in every sequence of a group, from `offset` on.
    """
    rows, ranks, sequence = [], defaultdict(int), 0
    for members, times in plan:
        offset = 0
        for length, each in zip(*(x.tolist() for x in np.unique(members, return_counts=True))):
            rows.append((length, ranks[length], sequence, each, offset))
            ranks[length] += times * each
            offset += length * each
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def document_pieces(docs: DataFrame, vocabulary: str, size: int, end: int, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, piece, start, length, ids_crc32, part, nth): the token ids of each whole text, cut after every `size`.

    Each text closes with the id `end`; a null text is empty. `nth` numbers the pieces of one length in one `part`.
    """
    sent = docs.sparkSession.sparkContext.broadcast(word_vocabulary(vocabulary))
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, part = known_words(sent.value), TaskContext.get().partitionId()
        seen = np.zeros(size + 1, np.int64)
        for block in blocks(batches, "text"):
            tokens, count = encoded(block["text"], known, end)
            pieces = -(-count // size)
            owner = np.repeat(np.arange(len(count)), pieces)
            piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            length = np.minimum(count[owner] - piece * size, size)
            ends = np.cumsum(length)
            data = memoryview(tokens.astype("<u4").tobytes())
            digests = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip((ends - length).tolist(), ends.tolist())]
            order = np.argsort(length, kind="stable")
            sizes, first, total = np.unique(length[order], return_index=True, return_counts=True)
            nth = np.empty(len(length), np.int64)
            nth[order] = np.arange(len(length)) - np.repeat(first - seen[sizes], total)
            seen[sizes] += total
            columns = {"id": block["id"].take(pa.array(owner)), "piece": piece.astype(np.int32), "start": piece * size, "length": length}
            yield pa.RecordBatch.from_pydict(columns | {"ids_crc32": pa.array(digests, pa.int64()), "part": np.full(len(piece), part, np.int32), "nth": nth})

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"id {kind}, piece int, start long, length long, ids_crc32 long, part int, nth long")


def packed_sequences(docs: DataFrame, vocabulary: str, size: int = 2048, end: int = 0, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, piece, start, length, ids_crc32, sequence_id, offset): the place of every document in sequences of `size`.

    Texts are encoded whole with `vocabulary`, a file of the tokenizers library that drops white space, and close with
    the id `end`; a null text is empty. Documents of more than `size` tokens are cut into pieces of `size` and a rest.
    `start` counts the document's tokens before a piece, `offset` the tokens before it in its sequence.

    Ids may be null or repeated: every row is packed by itself. An empty table gives no sequences. Other columns are
    not read.
    """
    pieces = stored(document_pieces(docs, vocabulary, size, end, id, text), "pieces")
    counts = stored(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "piece-lengths")
    histogram = dict(counts.groupBy("length").agg(F.sum("n")).collect())
    places = docs.sparkSession.sparkContext.broadcast(_places(sequence_plan(histogram, size)))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = stored(counts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")), "pieces-before")
    ranked = pieces.join(small_side(before), ["length", "part"]).withColumn("rank", F.col("before") + F.col("nth"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, ranks, sequences, each, offsets = places.value.T
        keys = lengths << 44 | ranks
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            at = np.searchsorted(keys, length << 44 | rank, "right") - 1
            sequence, turn = np.divmod(rank - ranks[at], each[at])
            placed = {"sequence_id": sequences[at] + sequence, "offset": offsets[at] + turn * length}
            yield pa.RecordBatch.from_pydict({c: batch[c] for c in ("id", "piece", "start", "length", "ids_crc32")} | placed)

    kind = pieces.schema["id"].dataType.simpleString()
    columns = ranked.select("id", "piece", "start", "length", "ids_crc32", "rank")
    return columns.mapInArrow(place, f"id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def document_sequences(spark: SparkSession, base: str, vocabulary: str | None = None) -> DataFrame:
    """The place of every document in training sequences of 2048 tokens."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed_sequences(spark.read.parquet(f"{base}/documents.parquet"), vocabulary).withColumnRenamed("id", "doc_id")
