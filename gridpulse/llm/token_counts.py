"""Exact byte-level BPE token counts by merging whole arrays of pre-tokens at once."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.llm.pieces import KnownPieces
from gridpulse.llm.words import TextBytes, blocks

#: The split pattern of this family of vocabularies.
PRE_TOKENS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: First bytes of characters before which a space surely begins a pre-token: no white space, and not the `<` of a
#: special token.
OPENS_WORD = np.isin(np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)])
OPENS_WORD[ord("<")] = False
NEVER = np.iinfo(np.int32).max


class Merges:
    """The merge rules of a vocabulary file of the tokenizers library."""

    def __init__(self, vocabulary: bytes):
        read = json.loads(vocabulary)
        ids = read["model"]["vocab"]
        shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = [b for b in range(256) if b not in shown]
        letter = {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}
        self.of_byte = np.array([ids[letter[b]] for b in range(256)], np.int64)
        pairs = np.array([(ids[a] << 32 | ids[b], ids[a + b]) for a, b in read["model"]["merges"]], np.int64)
        self.rank = np.argsort(pairs[:, 0], kind="stable")
        self.pair, self.merged = pairs[self.rank].T
        special = [t["content"] for t in read["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None

    def pre_tokens(self, text: str) -> tuple[list[bytes], int]:
        """The pre-tokens of a text, and how many special tokens stand between them."""
        if self.special is None or not (found := self.special.findall(text)):
            return [x.encode() for x in PRE_TOKENS.findall(text)], 0
        return [x.encode() for part in self.special.split(text) for x in PRE_TOKENS.findall(part)], len(found)

    def symbols_left(self, sequences: list[bytes]) -> np.ndarray:
        """How many symbols each byte sequence keeps when no pair can be merged any more.

        In every round, each sequence merges all places of its lowest-ranked pair, from left to right. Finished
        sequences leave the arrays.
        """
        left = np.fromiter(map(len, sequences), np.int64, len(sequences))
        owner = np.repeat(np.arange(len(sequences)), left)
        symbols = self.of_byte[np.frombuffer(b"".join(sequences), np.uint8)]
        while len(symbols) > 1:
            pair = symbols[:-1] << 32 | symbols[1:]
            at = np.minimum(np.searchsorted(self.pair, pair), len(self.pair) - 1)
            rank = np.full(len(symbols), NEVER)
            fits = (self.pair[at] == pair) & (owner[1:] == owner[:-1])
            rank[:-1][fits] = self.rank[at[fits]]
            first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(symbols))))
            place = np.flatnonzero((rank == best) & (best < NEVER))
            if not len(place):
                break
            begins = np.concatenate([[True], np.diff(place) > 1])
            run = np.maximum.accumulate(np.where(begins, np.arange(len(place)), 0))
            place = place[(np.arange(len(place)) - run) % 2 == 0]
            symbols[place] = self.merged[at[place]]
            np.subtract.at(left, owner[place], 1)
            stays = best < NEVER
            stays[place + 1] = False
            symbols, owner = symbols[stays], owner[stays]
        return left

    def count(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        split = [self.pre_tokens(text) for text in texts]
        sizes = np.array([len(tokens) for tokens, _ in split], np.int64)
        left = np.concatenate([[0], np.cumsum(self.symbols_left([x for tokens, _ in split for x in tokens]))])
        ends = np.cumsum(sizes)
        return np.zeros(0, np.uint32), left[ends] - left[ends - sizes] + [special for _, special in split]


@cache
def _known(vocabulary: bytes) -> KnownPieces:
    return KnownPieces(Merges(vocabulary).count)


def token_counts(docs: DataFrame, vocabulary: str, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """`docs` with the number of tokens of each whole text in the column `into`.

    `vocabulary` is the path of a byte-level BPE file of the tokenizers library, read here and sent to the executors.
    Counts equal the library's, without added tokens; special strings inside a text count as one token each.
    A null or empty text has none. Every row is counted by itself. Other columns pass through, one named `into` is
    replaced.
    """
    with open(vocabulary, "rb") as file:
        sent = docs.sparkSession.sparkContext.broadcast(file.read())
    docs = docs.drop(into)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _known(sent.value)
        for block in blocks(batches, text):
            whole = TextBytes(block[text])
            opens = np.zeros(len(whole.data) + 1, bool)
            opens[whole.bounds] = True
            opens[:-2] |= (whole.data[:-1] == 0x20) & OPENS_WORD[whole.data[1:]]
            starts = np.flatnonzero(opens[:-1])
            _, tokens = known.look_up(whole, starts, np.append(starts[1:], len(whole.data)))
            total = np.bincount(whole.owner(starts), tokens, len(block)).astype(np.int64)
            yield pa.RecordBatch.from_pydict({c: block[c] for c in block.schema.names} | {into: pa.array(total)})

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(count, f"{fields}, `{into}` long")


def given_vocabulary() -> str:
    """The byte-level vocabulary in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_token_counts(spark: SparkSession, base: str, vocabulary: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    counted = token_counts(spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text"), vocabulary or given_vocabulary())
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))
