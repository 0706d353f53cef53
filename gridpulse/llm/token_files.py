"""Token ids of whole corpora in bit-packed files.

A file holds the ids of consecutive documents, each in as many bits as the largest id of the vocabulary needs. 64 ids
fill a block of `bits` 64-bit words, so block k begins at byte 8 * bits * k and any id can be read without the others.
Behind the blocks follow the documents' ids, one byte each that is 0 for a null id, where each document's tokens begin
and where the last ends, and four numbers: a format mark, the bits, the tokens and the documents.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridpulse.llm.bits import BLOCK, pack, unpack
from gridpulse.llm.files import open_file
from gridpulse.llm.pieces import KnownPieces, ranges
from gridpulse.llm.storage import stored
from gridpulse.llm.words import TextBytes, blocks
from gridpulse.streaming.runner import run_dir

MARK = 0x746F6B656E62


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, path: str):
        self.file = open_file(path)
        end = self.file.size()
        mark, self.bits, self.tokens, self.documents = np.frombuffer(self.file.read_at(32, end - 32), np.int64).tolist()
        if mark != MARK:
            raise ValueError(f"{path} is no token file")
        n, at = self.documents, end - 32 - 17 * self.documents - 8
        self.ids = np.frombuffer(self.file.read_at(8 * n, at), np.int64)
        self.named = np.frombuffer(self.file.read_at(n, at + 8 * n), np.bool_)
        self.bounds = np.frombuffer(self.file.read_at(8 * n + 8, at + 9 * n), np.int64)

    def read(self, first: int, last: int) -> np.ndarray:
        """Tokens from place `first` up to `last`, unpacked from the blocks that hold them."""
        begin, size = first // BLOCK, 8 * self.bits
        data = self.file.read_at((-(-last // BLOCK) - begin) * size, begin * size)
        return unpack(np.frombuffer(data, np.uint64), self.bits)[first - begin * BLOCK : last - begin * BLOCK]

    def document(self, place: int) -> np.ndarray:
        return self.read(int(self.bounds[place]), int(self.bounds[place + 1]))


def word_vocabulary(path: str) -> str:
    """The content of a file of the tokenizers library that encodes words one by one, since white space parts tokens."""
    with open(path, encoding="utf-8") as file:
        content = file.read()
    split = (json.loads(content).get("pre_tokenizer") or {}).get("pretokenizers", [{}])[0]
    if split.get("behavior") != "Removed" or not split.get("invert"):
        raise ValueError(f"{path}: its pre-tokenizer does not drop white space")
    return content


@cache
def known_words(vocabulary: str) -> KnownPieces:
    """The ids of words that this process has met, by the content of a vocabulary file."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    encoder = Tokenizer.from_str(vocabulary)

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [x.ids for x in encoder.encode_batch_fast(words, add_special_tokens=False)]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter((i for x in ids for i in x), np.uint32, int(sizes.sum())), sizes

    return KnownPieces(encode)


def encoded(texts: pa.Array, known: KnownPieces, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts one after the other, each closed by `end`, and how many each text has."""
    whole = TextBytes(texts)
    starts, ends = whole.words()
    begin, size = known.look_up(whole, starts, ends)
    count = np.bincount(whole.owner(starts), size, len(texts)).astype(np.int64) + 1
    tokens = np.full(int(count.sum()), end, np.uint32)
    inside = np.ones(len(tokens), bool)
    inside[np.cumsum(count) - 1] = False
    tokens[inside] = known.ids[ranges(begin, size)]
    return tokens, count


def write_tokens(docs: DataFrame, vocabulary: str, folder: str, end: int, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text and write token files below `folder`; returns (path, part, tokens), one row a file.

    `vocabulary` is a file of the tokenizers library whose pre-tokenizer drops white space. Each document closes with
    the id `end`. Files follow one another in ascending order of `id`, null first, then of text; a null text is empty.
    Only listed files count: a task that runs again writes a new file and lists that one.
    """
    content = word_vocabulary(vocabulary)
    bits = max(1, (Tokenizer.from_str(content).get_vocab_size() - 1).bit_length(), end.bit_length())
    sent = docs.sparkSession.sparkContext.broadcast(content)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = known_words(sent.value)
        path = f"{folder}/{uuid.uuid4().hex}.tokens"
        rest, sizes, ids, named = np.zeros(0, np.uint32), [np.zeros(1, np.int64)], [], []
        with open_file(path, "w") as file:
            for block in blocks(batches, "text"):
                tokens, count = encoded(block["text"], known, end)
                rest = np.concatenate([rest, tokens])
                full = len(rest) // BLOCK * BLOCK
                file.write(pack(rest[:full], bits).tobytes())
                rest = rest[full:]
                sizes.append(count)
                ids.append(block["id"].fill_null(0).to_numpy())
                named.append(block["id"].is_valid().to_numpy(zero_copy_only=False))
            if not ids:
                return
            file.write(pack(rest, bits).tobytes())
            bounds = np.cumsum(np.concatenate(sizes))
            for part in (np.concatenate(ids), np.concatenate(named), bounds, np.array([MARK, bits, bounds[-1], len(bounds) - 1])):
                file.write(part.tobytes())
        row = {"path": [path], "part": pa.array([TaskContext.get().partitionId()], pa.int32()), "tokens": [int(bounds[-1])]}
        yield pa.RecordBatch.from_pydict(row)

    rows = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    rows = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    return stored(rows.mapInArrow(write, "path string, part int, tokens long"), "token-files")


def read_tokens(files: DataFrame, digest: Callable[[np.ndarray], int] = lambda ids: zlib.crc32(ids.astype("<u4").tobytes())) -> DataFrame:
    """(id, start, n_tokens, digest) for every document of the listed files, read back from them.

    `start` counts the tokens of all documents before it; `digest` is computed from its own.
    """
    listed, start = [], 0
    for path, _, tokens in sorted(files.collect(), key=lambda row: row["part"]):
        listed.append((path, start))
        start += tokens
    spark = files.sparkSession
    rows = spark.createDataFrame(listed, "path string, start long").repartition(max(1, len(listed)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                file, first = TokenFile(path), 0
                while first < file.documents:
                    last = max(first + 1, int(np.searchsorted(file.bounds, file.bounds[first] + (1 << 20), "right")) - 1)
                    bounds = file.bounds[first : last + 1]
                    tokens = file.read(int(bounds[0]), int(bounds[-1]))
                    parts = [digest(tokens[a:b]) for a, b in zip(bounds[:-1] - bounds[0], bounds[1:] - bounds[0])]
                    ids = pa.array(file.ids[first:last], mask=~file.named[first:last])
                    columns = {"id": ids, "start": start + bounds[:-1], "n_tokens": np.diff(bounds), "digest": pa.array(parts, pa.int64())}
                    yield pa.RecordBatch.from_pydict(columns)
                    first = last

    return rows.mapInArrow(read, "id long, start long, n_tokens long, digest long")


def document_tokens(spark: SparkSession, base: str, vocabulary: str | None = None) -> DataFrame:
    """Where each document's tokens lie in the corpus written as token files, their number and their checksum."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = write_tokens(spark.read.parquet(f"{base}/documents.parquet"), vocabulary, run_dir(spark, "tokens"), end=1)
    return read_tokens(files).toDF("doc_id", "start", "n_tokens", "ids_crc32")
