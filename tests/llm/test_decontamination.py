"""Benchmark passages in documents against plain Python."""

from __future__ import annotations

import re

from gridpulse.llm.decontamination import contamination, phrase_terms, phrases_of, positional_index, proximity_matches
from pyspark.sql import functions as F
from tests.llm.samples import documents, frame


def words(text: str | None) -> list[str]:
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def hits(rows: list, items: list, width: int) -> list:
    windows: dict[tuple, set] = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - width + 1)) if w else ():
            windows.setdefault(tuple(w[i : i + width]), set()).add(item)
    sizes = {len(window) for window in windows}
    out = []
    for doc_id, text in rows:
        w, hit, found = words(text), set(), set()
        for size in sizes:
            for i in range(len(w) - size + 1):
                if (window := tuple(w[i : i + size])) in windows:
                    hit |= set(range(i, i + size))
                    found |= windows[window]
        out.append((doc_id, len(w), len(hit), sorted(str(x) for x in found if x is not None)))
    return out


def test_hits_equal_plain_python(spark):
    rows = documents(seed=4)
    long = [text for _, text in rows if text and len(text.split()) > 60]
    cut = lambda text, a, b: ", ".join(text.split()[a:b]).upper()
    items = [(1, cut(long[0], 5, 30)), (2, cut(long[1], 0, 10)), (10, cut(long[0], 8, 20)), (3, "one TWO"), (4, ""), (5, None), (6, "same same"), (None, cut(long[2], 3, 15))]
    items += [(1, cut(long[3], 2, 14)), (7, "never seen anywhere at all in any of the texts above")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = contamination(frame(spark, rows), benchmark).collect()
    assert sorted(map(tuple, found)) == sorted(hits(rows, items, 10))
    assert contamination(frame(spark, rows), benchmark.where("false")).where("n_hit > 0").count() == 0
    assert contamination(frame(spark, rows).where("false"), benchmark).count() == 0


def test_proximity_ignores_order(spark):
    docs = spark.createDataFrame([(1, "the quick red fox jumps"), (2, "fox a b c d e f g h quick"), (3, "quick")], "row long, text string")
    phrases = phrases_of(spark.createDataFrame([(1, "fox quick")], "item long, text string"), "item", "text", 10)
    index = positional_index(docs, phrase_terms(phrases))
    assert [r.row for r in proximity_matches(index, phrases, within=3).select("row").distinct().collect()] == [1]


def test_repeated_rows_and_null_ids(spark):
    benchmark = spark.createDataFrame([(1, "alpha beta")], "item_id long, text string")
    found = contamination(frame(spark, [(1, "x alpha beta"), (1, "x alpha beta"), (None, "alpha beta"), (None, None)]), benchmark)
    assert sorted((r.doc_id or 0, r.n_words, r.n_hit) for r in found.collect()) == [(0, 0, 0), (0, 2, 2), (1, 3, 2), (1, 3, 2)]
    assert found.where(F.size("items") > 0).count() == 3
