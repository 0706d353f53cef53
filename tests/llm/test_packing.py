"""Length buckets with the least padding, and batches within the budget."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from itertools import combinations
from gridpulse.llm.packing import optimal_lengths, packed_batches, training_batches
from tests.llm.samples import documents, frame


def padding(histogram: dict, lengths) -> int:
    return sum(count * (min(x for x in lengths if x >= size) - size) for size, count in histogram.items())


def test_no_choice_of_lengths_pads_less():
    rng = random.Random(8)
    for _ in range(60):
        histogram = {rng.randint(1, 40) * 8: rng.choice([1, 3, 500]) for _ in range(rng.randint(1, 9))}
        for buckets in range(1, 6):
            found = optimal_lengths(histogram, buckets)
            top = max(histogram)
            choices = (c for n in range(min(buckets, len(histogram))) for c in combinations(histogram, n))
            assert len(found) <= buckets
            assert padding(histogram, found) == min(padding(histogram, [*c, top]) for c in choices)


def test_every_document_has_a_place_within_the_budget(spark):
    rows = documents(seed=9) + [(None, "a b"), (3, "a b"), (3, "a b")]
    found = packed_batches(frame(spark, rows), budget=400, buckets=4).collect()
    assert len(found) == len(rows)
    batches = defaultdict(list)
    for row in found:
        assert row.n_tokens <= row.padded
        batches[row.batch].append(row)
    for batch in batches.values():
        assert sorted(row.place for row in batch) == list(range(len(batch)))
        assert len({row.padded for row in batch}) == 1
        assert len(batch) == 1 or len(batch) * batch[0].padded <= 400


def test_empty_table(spark):
    assert packed_batches(frame(spark, [(1, "a")]).where("false")).count() == 0
