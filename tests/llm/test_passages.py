"""Removal of repeated windows against plain Python."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from gridpulse.llm.passages import without_repeated_passages
from tests.llm.samples import documents, frame


def without(rows: list, width: int) -> list:
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    windows = lambda w: (tuple(w[i : i + width]) for i in range(len(w) - width + 1))
    often = Counter(window for w in words for window in windows(w))
    out = []
    for (doc_id, _), w in zip(rows, words):
        gone = {i + k for i, window in enumerate(windows(w)) if often[window] > 1 for k in range(width)}
        out.append((doc_id, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


@pytest.mark.parametrize("width", [12, 35])
def test_texts_equal_plain_python(spark, width):
    rows = documents(seed=width) + [(700, "p q r s t u v " * 90), (701, "tail " + "p q r s t u v " * 20)]
    found = without_repeated_passages(frame(spark, rows), width=width).collect()
    assert sorted(map(tuple, found)) == sorted(without(rows, width))


def test_repeated_rows_and_null_ids(spark):
    text = " ".join(f"w{n}" for n in range(40))
    rows = [(1, text), (1, text), (None, text + " end"), (None, None)]
    found = without_repeated_passages(frame(spark, rows), width=35).collect()
    assert sorted(((r.doc_id or 0), r.n_words, r.n_removed, r.kept) for r in found) == [(0, 0, 0, ""), (0, 41, 40, "end"), (1, 40, 40, ""), (1, 40, 40, "")]


def test_empty_table(spark):
    assert without_repeated_passages(frame(spark, [(1, "a")]).where("false")).count() == 0
