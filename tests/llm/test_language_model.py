"""The n-gram model: exact counts, probabilities that sum to one, and better scores than single words on held-out texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from gridpulse.llm.bits import EliasFano
from gridpulse.llm.language_model import END, Model, held_out, score, train
from gridpulse.llm.words import TextBytes
from tests.llm.samples import documents, frame


def tokens(text: str | None) -> list[str]:
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", text), "\n"]


def test_base_scores_equal_plain_python(spark):
    rows = documents(seed=2) + [(500, "unseen words here"), (500, "unseen words here"), (None, "ka kara")]
    docs = frame(spark, rows)
    known = [row for row in rows if row[0] is None or row[0] % 7]
    model = train(docs.where("doc_id IS NULL OR doc_id % 7 != 0"))
    count = Counter(token for _, text in known for token in tokens(text))
    total, types = sum(count.values()), len(count)
    want = {}
    for doc_id, text in rows:
        each = [count[token] for token in tokens(text)]
        want[doc_id] = len(each), sum(c > 0 for c in each), sum(math.log10((c + 0.1) / (total + 0.1 * (types + 1))) for c in each)
    found = score(docs, model).collect()
    assert len(found) == len(rows)
    for row in found:
        assert (row.n_tokens, row.n_known) == want[row.doc_id][:2]
        assert row.base_score == pytest.approx(want[row.doc_id][2], rel=1e-9)
        assert row.score < 0


def test_probabilities_after_a_context_sum_to_one(spark):
    docs = spark.createDataFrame([(1, "a b a c a b d"), (2, "b a")], "doc_id long, text string")
    model = Model([tuple(row) for row in train(docs).collect()])
    words = TextBytes(pa.array(["a b c d"]))
    hashes = words.hashes(*words.words(), lower=True)
    chance = [10 ** model.score(np.array([hashes[0], token, END], np.uint64))[2][1] for token in [*hashes, END]]
    unknown = 0.1 / (model.tokens + 0.1 * (model.types + 1)) * 0.75 * 2 / 3
    assert sum(chance) + unknown == pytest.approx(1, abs=1e-3)


def test_word_order_is_learnt(spark):
    """Made-up texts in which each word nearly fixes the next one."""
    rng = random.Random(5)
    follow = {n: (rng.randrange(50), rng.randrange(50)) for n in range(50)}
    rows = []
    for doc_id in range(200):
        word, text = rng.randrange(50), []
        for _ in range(60):
            text.append(f"w{word}")
            word = rng.choice(follow[word])
        rows.append((doc_id, " ".join(text)))
    docs = frame(spark, rows)
    scored = score(docs.where(held_out("doc_id")), train(docs.where(~held_out("doc_id")))).collect()
    assert len(scored) > 5
    assert all(row.score > row.base_score / 3 for row in scored)


def test_empty_tables(spark):
    docs = frame(spark, [(1, "a")])
    assert score(docs.where("false"), train(docs)).count() == 0
    assert score(docs, train(docs.where("false"))).first().n_known == 0


def test_elias_fano_returns_what_it_holds():
    rng = np.random.default_rng(1)
    for size, top in ((0, 9), (1, 9), (500, 600), (3000, 2**63)):
        values = np.unique(rng.integers(0, top, size, np.uint64))
        held = EliasFano.of(values)
        assert (held.get(np.arange(len(values))) == values).all()
        assert (held.find(values) == np.arange(len(values))).all()
        other = np.setdiff1d(rng.integers(0, top, 200, np.uint64), values)
        assert (held.find(other) == -1).all()
