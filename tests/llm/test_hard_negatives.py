"""Hard negatives against a comparison of each anchor with all rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from gridpulse.llm import hard_negatives as H

SCHEMA = "vec_id long, label int, embedding array<float>, id string, score double"


def mined(rows: list, every: int) -> set:
    sound = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = set()
    for anchor, label, v in sound:
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), i, other) for i, other, w in sound if i != anchor)
        for p, positive, _ in [x for x in scored if x[2] == label][:5]:
            fits = [(s, i) for s, i, other in scored if other != label and -80 * p <= -100 * s <= -100 * p][:5]
            found |= {(anchor, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(fits, 1)}
    return found


def vectors(seed: int, count: int) -> list:
    """Some at random, some close to one another, some alike, some odd."""
    rng = random.Random(seed)
    centre = [rng.gauss(0, 1) for _ in range(8)]
    rows = []
    for i in range(count):
        v = [rng.gauss(0, 1) for _ in range(8)]
        if i % 3 == 0:
            v = [c + 0.05 * x for c, x in zip(centre, v)]
        if i % 7 == 0:
            v = centre
        rows.append((i, rng.choice([0, 0, 1, 2]), [float(np.float32(x)) for x in v]))
    odd = [None, [None] * 8, [math.nan] * 8, [math.inf] * 8, [0.0] * 8, [], [1.0, 2.0]]
    rows += [(10 * (count + n), 0, v) for n, v in enumerate(odd)]
    return rows + [(None, 0, centre), (10 * count + 5000, None, centre)]


@pytest.mark.parametrize("block", [512, 7])
def test_equals_a_comparison_with_all_rows(spark, monkeypatch, block):
    monkeypatch.setattr(H, "BLOCK_ROWS", block)
    rows = vectors(3, 400)
    want = mined(rows, 10)
    assert len(want) > 200
    table = spark.createDataFrame([(*row, "other", 0.5) for row in rows], SCHEMA).repartition(3)
    assert {tuple(r) for r in H.hard_negatives(table, anchor_every=10).collect()} == want


def test_bounds_hold_for_every_row():
    rng = np.random.default_rng(4)
    rows = np.floor(256 * rng.normal(size=(300, 6)) * rng.choice([0, 0.1, 1, 30], (300, 1)))
    references = H.chosen_references(rows, 5)
    anchors = {"angles": H.angles(rows, references), "length": np.sqrt((rows**2).sum(1))}
    for first in range(0, 300, 20):
        part = rows[first : first + 20]
        to, length = H.angles(part, references), np.sqrt((part**2).sum(1))
        low, high = H.score_bounds(anchors, {"near": to.min(0), "far": to.max(0), "shortest": length.min(), "longest": length.max()})
        scores = rows @ part.T
        assert (low[:, None] <= scores).all() and (scores <= high[:, None]).all()


def test_empty_table(spark):
    assert H.hard_negatives(spark.createDataFrame([], SCHEMA)).count() == 0
