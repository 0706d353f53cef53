"""Sequences filled with whole documents: ids as the library gives them, no gaps, and few sequences."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from gridpulse.llm.sequences import document_sequences, packed_sequences, sequence_plan
from tests.llm.samples import documents, frame

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def first_fit(lengths: list, size: int) -> int:
    """Sequences that are used when each piece, longest first, goes into the first one with room."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        at = next((n for n, room in enumerate(rooms) if room >= length), len(rooms))
        rooms[at:at + 1] = [(rooms[at] if at < len(rooms) else size) - length]
    return len(rooms)


def test_every_piece_has_a_place_of_its_own(spark):
    library = Tokenizer.from_file(VOCABULARY)
    rows = documents(seed=4) + [(None, "a b"), (3, "a b"), (3, "a b")]
    found = packed_sequences(frame(spark, rows), VOCABULARY, size=128).collect()
    want = []
    for doc_id, text in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        for start in range(0, len(ids), 128):
            part = ids[start : start + 128]
            want.append((doc_id or -1, start // 128, start, len(part), zlib.crc32(part.tobytes())))
    assert sorted((r.id or -1, r.piece, r.start, r.length, r.ids_crc32) for r in found) == sorted(want)
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 128
    assert len(sequences) <= first_fit([r.length for r in found], 128) + 1


def placed(plan: list) -> dict:
    total = defaultdict(int)
    for members, times in plan:
        for length in members:
            total[length] += times
    return total


@pytest.mark.parametrize(("low", "high", "count", "most"), [(1, 2048, 30_000, 1.01), (300, 900, 20_000, 1.005), (400, 700, 300_000, 1.05)])
def test_plans_come_close_to_full_sequences(low, high, count, most):
    lengths, counts = np.unique(np.random.default_rng(5).integers(low, high + 1, count), return_counts=True)
    histogram = dict(zip(lengths.tolist(), counts.tolist()))
    plan = sequence_plan(histogram, 2048)
    assert placed(plan) == histogram
    assert all(sum(members) <= 2048 for members, _ in plan)
    assert sum(times for _, times in plan) <= most * -(-int(lengths @ counts) // 2048)


def test_the_program_finds_what_greedy_packing_misses():
    """Two of 6 and one of 8 fill a sequence of 20; the longest first would pair the 8s and waste 4."""
    plan = sequence_plan({8: 1000, 6: 2000}, 20)
    assert placed(plan) == {8: 1000, 6: 2000}
    assert sum(times for _, times in plan) <= 1001


def test_the_job_names_documents(spark, tmp_path):
    rows = [(n, "word " * n) for n in range(6)] + [(9, None)]
    frame(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    found = document_sequences(spark, str(tmp_path)).collect()
    assert {(r.doc_id, r.length) for r in found} == {(n, n + 1) for n in range(6)} | {(9, 1)}
    assert {r.sequence_id for r in found} == {0}


def test_empty_table(spark):
    assert packed_sequences(frame(spark, [(1, "a")]).where("false"), VOCABULARY).count() == 0
