"""A bigram language model of the corpus, kept as Elias-Fano tries in memory-mapped files."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.llm.bits import EliasFano
from gridpulse.llm.files import map_arrays, write_arrays
from gridpulse.llm.storage import stored
from gridpulse.llm.words import TextBytes, blocks
from gridpulse.streaming.runner import run_dir

#: Stands for the end of a text, and before the first word of the next one.
END = np.uint64(0x5851F42D4C957F2D)
DISCOUNT = 0.75
#: Probabilities are stored as 16-bit steps of their logarithm.
STEP = 10 / 65535
SHARD_BYTES = 32 << 20
TRAIN_TOKENS, SCORE_TOKENS = 3_000_000, 1_000_000


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (A-Z as a-z) with an end after each text, and the text each belongs to."""
    text = TextBytes(texts)
    starts, ends = text.words()
    owner = text.owner(starts)
    last = np.searchsorted(owner, np.arange(len(texts)), "right")
    return np.insert(text.hashes(starts, ends, lower=True), last, END), np.insert(owner, last, np.arange(len(texts)))


def _before(tokens: np.ndarray) -> np.ndarray:
    """The context of each token. Whole texts begin the array, so that of the first is an end."""
    return np.concatenate([[END], tokens[:-1]]) if len(tokens) else tokens


def _pairs(context: np.ndarray, token: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct contexts, and for each token its context's rank with the high half of the token's hash below it."""
    contexts, rank = np.unique(context, return_inverse=True)
    return contexts, (rank.astype(np.uint64) << np.uint64(32)) | (token >> np.uint64(32))


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts[order], first)


def train(docs: DataFrame, text: str = "text") -> DataFrame:
    """(path, low, tokens, types): the files of a model of all texts, with the tokens and distinct tokens in each.

    Each file is a trie of the contexts from the hash `low` on. Its first level holds the context words and their
    counts; monotone pointers lead to the second, the words seen after each context with their discounted, quantised
    probability. Both levels are Elias-Fano sequences. The number of files grows with the corpus, and pairs are counted
    before they are shuffled, so a frequent word costs no more than its distinct successors.
    """
    docs = docs.select(F.col(text).alias("text"))
    shards = 1 + (docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0) // SHARD_BYTES
    edges = np.array([(k << 64) // shards for k in range(shards)], np.uint64)
    folder = run_dir(docs.sparkSession, "model")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def counted() -> pa.RecordBatch:
            tokens = np.concatenate(held)
            contexts, keys = _pairs(_before(tokens), tokens)
            keys, counts = np.unique(keys, return_counts=True)
            sizes = np.bincount((keys >> np.uint64(32)).astype(np.int64), minlength=len(contexts))
            cut = np.append(np.searchsorted(contexts, edges), len(contexts))
            place = np.concatenate([[0], np.cumsum(sizes)])[cut]
            slices = lambda values, at, kind: [values[a:b].astype(kind).tobytes() for a, b in zip(at[:-1], at[1:])]
            columns = {"contexts": slices(contexts, cut, np.uint64), "sizes": slices(sizes, cut, np.uint32)}
            columns |= {"words": slices(keys & np.uint64(2**32 - 1), place, np.uint32), "counts": slices(counts, place, np.uint32)}
            return pa.RecordBatch.from_pydict({"shard": pa.array(range(shards), pa.int32())} | columns)

        for block in blocks(batches, "text"):
            held.append(_tokens(block["text"])[0])
            if sum(map(len, held)) >= TRAIN_TOKENS:
                yield counted()
                held.clear()
        if held:
            yield counted()

    def build(key: tuple, table: pa.Table) -> pa.Table:
        read = lambda name, kind: np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in table[name]])
        contexts = np.repeat(read("contexts", np.uint64), read("sizes", np.uint32))
        if not len(contexts):
            return pa.table({"path": pa.array([], pa.string()), "low": pa.array([], pa.int64()), "tokens": pa.array([], pa.int64()), "types": pa.array([], pa.int64())})
        contexts, keys = _pairs(contexts, read("words", np.uint32).astype(np.uint64) << np.uint64(32))
        keys, counts = _summed(keys, read("counts", np.uint32).astype(np.int64))
        rank = (keys >> np.uint64(32)).astype(np.int64)
        total = np.bincount(rank, counts).astype(np.int64)
        share = -np.log10((counts - DISCOUNT) / total[rank]) / STEP
        arrays = {"count": total, "share": np.minimum(np.rint(share), 65535).astype(np.uint16)}
        pointers = np.concatenate([[0], np.cumsum(np.bincount(rank))]).astype(np.uint64)
        for name, values in (("context", contexts), ("pointer", pointers), ("word", keys)):
            arrays |= {f"{name}.{part}": x for part, x in EliasFano.of(values).arrays.items()}
        path = f"{folder}/{uuid.uuid4().hex}.trie"
        write_arrays(path, arrays)
        low = pa.array(edges[[key[0].as_py()]].view(np.int64))
        return pa.table({"path": [path], "low": low, "tokens": [int(total.sum())], "types": [len(contexts)]})

    schema = "shard int, contexts binary, sizes binary, words binary, counts binary"
    parts = docs.mapInArrow(count, schema).groupBy("shard")
    return stored(parts.applyInArrow(build, "path string, low long, tokens long, types long"), "model-files")


@lru_cache(maxsize=4096)
def _trie(path: str) -> tuple[dict[str, np.ndarray], dict[str, EliasFano]]:
    arrays = map_arrays(path)
    part = lambda level: {name.partition(".")[2]: x for name, x in arrays.items() if name.startswith(f"{level}.")}
    return arrays, {level: EliasFano(part(level)) for level in ("context", "pointer", "word")}


class Model:
    """Probabilities from the files of a trained model."""

    def __init__(self, files: list[tuple[str, int, int, int]]):
        files = sorted((low % (1 << 64), path, tokens, types) for path, low, tokens, types in files)
        self.lows = np.array([low for low, *_ in files], np.uint64)
        self.paths = [path for _, path, *_ in files]
        self.tokens, self.types = sum(x[2] for x in files), sum(x[3] for x in files)

    def _by_file(self, words: np.ndarray):
        """Slices of the sorted words, each with the trie that would hold them as contexts."""
        edges = np.append(np.searchsorted(words, self.lows), len(words))
        for path, begin, end in zip(self.paths, edges[:-1], edges[1:]):
            if begin < end:
                yield *_trie(path), slice(begin, end)

    def score(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of each token of whole texts: is it known, log10 of its frequency (smoothed), log10 of its probability."""
        words, token = np.unique(np.append(tokens, END), return_inverse=True)
        context, token = _before_rank(token), token[:-1]
        count, after, rank = (np.zeros(len(words), np.int64) for _ in range(3))
        for arrays, levels, part in self._by_file(words):
            at = levels["context"].find(words[part])
            known, at = np.flatnonzero(at >= 0) + part.start, at[at >= 0]
            count[known], rank[known] = arrays["count"][at], at
            after[known] = (levels["pointer"].get(at + 1) - levels["pointer"].get(at)).astype(np.int64)

        keys, back = np.unique((context.astype(np.uint64) << np.uint64(32)) | (tokens >> np.uint64(32)), return_inverse=True)
        of = (keys >> np.uint64(32)).astype(np.int64)
        share = np.zeros(len(keys))
        for arrays, levels, part in self._by_file(words):
            begin, end = np.searchsorted(of, [part.start, part.stop])
            some = begin + np.flatnonzero(count[of[begin:end]])
            at = levels["word"].find((rank[of[some]].astype(np.uint64) << np.uint64(32)) | (keys[some] & np.uint64(2**32 - 1)))
            share[some[at >= 0]] = 10.0 ** (-STEP * arrays["share"][at[at >= 0]])

        alone = (count + 0.1) / (self.tokens + 0.1 * (self.types + 1))
        rest = np.where(count > 0, DISCOUNT * after / np.maximum(count, 1), 1.0)
        return count[token] > 0, np.log10(alone)[token], np.log10(share[back] + rest[context] * alone[token])


def _before_rank(token: np.ndarray) -> np.ndarray:
    """Ranks of the contexts, given the ranks of the tokens and, last, that of the end."""
    return np.concatenate([token[-1:], token[:-2]]) if len(token) > 1 else token[:0]


def score(docs: DataFrame, model: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, n_tokens, n_known, base_score, score) for every document under a trained `model`.

    Tokens are the words, A-Z as a-z, and one end. `score` is the log10 probability of the text: the discounted share of
    each word after the one before it, and for the rest of the mass the word's own frequency. After a context, words are told apart by half their hash. `base_score` uses the
    frequencies alone. Words the model does not know share a small frequency. Texts need no shuffle: each task maps the
    model's files and takes its searches in sorted order. A null text is empty, which has one token; each row is scored
    by itself; other columns are not read.
    """
    found = Model([tuple(row) for row in model.collect()])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text", SCORE_TOKENS * 4):
            tokens, owner = _tokens(block["text"])
            known, base, chance = found.score(tokens)
            total = lambda weights=None, n=len(block), owner=owner: np.bincount(owner, weights, n)
            counts = {"n_tokens": total(), "n_known": total(known).astype(np.int64)}
            yield pa.RecordBatch.from_pydict({"id": block["id"]} | counts | {"base_score": total(base), "score": total(chance)})

    docs = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(scored, f"id {kind}, n_tokens long, n_known long, base_score double, score double").withColumnRenamed("id", id)


def held_out(id: str | Column) -> Column:
    """A tenth of all ids, by checksum; null counts as an empty id."""
    return F.crc32(F.coalesce(F.col(id).cast("string"), F.lit("")).cast("binary")) % 10 == 0


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    """Every document's probability under a model of nine tenths of the corpus."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    model = train(docs.where(~held_out("doc_id")))
    tokens = F.lit(model.agg(F.sum("tokens")).first()[0] or 0).cast("long")
    columns = "doc_id", held_out("doc_id").alias("held_out"), "n_tokens", "n_known", tokens.alias("train_tokens"), "base_score", "score"
    return score(docs, model).select(*columns)
