"""Token files and token counts against the tokenizers library itself."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from gridpulse.llm.bits import pack, unpack
from gridpulse.llm.token_counts import token_counts
from gridpulse.llm.token_files import TokenFile, read_tokens, write_tokens
from tests.llm.samples import documents, frame

ODD = ["It's  we'll\t\n x<|endoftext|>y <|endoftext|>", "tabs\t\tand  spaces   ", " no-break　space\x85", "é 힣​", "123 4567 !!?? ...", " lead", "a\r\nb\x00c"]


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def rows() -> list:
    return documents(seed=6) + [(300 + n, text) for n, text in enumerate(ODD)]


def test_counts_equal_the_library(spark):
    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    found = token_counts(frame(spark, rows()), vocabulary("byte_bpe_50k.json")).collect()
    want = {doc_id: len(library.encode(text or "", add_special_tokens=False).ids) for doc_id, text in rows()}
    assert {r.doc_id: r.n_tokens for r in found} == want
    assert {r.key for r in found} == {"kept"}


def test_files_hold_the_ids_of_the_library(spark, tmp_path):
    library = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    files = write_tokens(frame(spark, rows()), vocabulary("word_bpe_49k.json"), f"file://{tmp_path}", end=1)
    start, want = 0, []
    for doc_id, text in sorted(rows()):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, read_tokens(files).collect())) == want
    first = min(files.collect(), key=lambda row: row.part)
    file = TokenFile(first.path)
    sizes = {doc_id: size for doc_id, _, size, _ in want}
    assert all(len(file.document(n)) == sizes[doc_id] and file.document(n)[-1] == 1 for n, doc_id in enumerate(file.ids.tolist()))


def test_null_and_repeated_ids_and_empty_tables(spark, tmp_path):
    docs = frame(spark, [(None, "a"), (3, None), (3, "b c"), (3, "b c")])
    write = lambda rows, name: read_tokens(write_tokens(rows, vocabulary("word_bpe_49k.json"), f"file://{tmp_path}/{name}", end=1))
    found = sorted(write(docs, "odd").collect(), key=lambda r: r.start)
    assert [r.id for r in found] == [None, 3, 3, 3]
    assert write(docs.where("false"), "none").count() == 0
    assert token_counts(docs.where("false"), vocabulary("byte_bpe_50k.json")).count() == 0


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1000).astype(np.uint32)
    assert (unpack(pack(ids, bits), bits)[:1000] == ids).all()
