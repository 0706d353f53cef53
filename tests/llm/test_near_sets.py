"""Near-duplicate groups against all pairs in plain Python."""

from __future__ import annotations

import re

import pytest

from gridpulse.llm.near_sets import near_duplicates
from tests.llm.samples import documents, frame, sentence


def shingles(text: str | None, width: int) -> set:
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def groups(rows: list, width: int, percent: int) -> dict:
    sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    root = {doc_id: doc_id for doc_id in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                a_root, b_root = find(a), find(b)
                root[max(a_root, b_root)] = min(a_root, b_root)
    return {doc_id: (len(sets[doc_id]), find(doc_id)) for doc_id in sets}


def chain(seed: int, links: int) -> list:
    """A text edited a little again and again: neighbours link, the ends do not."""
    import random

    rng = random.Random(seed)
    words = sentence(rng, 200).split()
    texts = []
    for step in range(links):
        words[step * 3 % 200] = f"edit{step}"
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_groups_equal_all_pairs(spark, width, percent):
    rows = documents(seed=width)
    rows += [(1000 + n, text) for n, text in enumerate(chain(width, 40))]
    found = near_duplicates(frame(spark, rows), width=width, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == groups(rows, width, percent)
    assert len(found) == len(rows)


def test_null_and_repeated_ids(spark):
    rows = [(None, "a b c d e f"), (5, "a b c d e f"), (5, "a b c d e f"), (2, "A B C D E F"), (7, None)]
    found = near_duplicates(frame(spark, rows)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (2, 2), (5, 2), (5, 2), (7, 7)]


def test_empty_table(spark):
    assert near_duplicates(frame(spark, [(1, "a")]).where("false")).count() == 0
