"""Line-first quality rules against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

from gridpulse.llm.quality import clean_lines
from tests.llm.samples import documents, frame, sentence


def measured(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(3)}
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def test_measures_equal_plain_python(spark):
    rows = documents() + [(900, "a # b | c\r\na # b | c\r\n" * 20), (900, "again"), (None, "x y z " * 30)]
    found = clean_lines(frame(spark, rows)).select("doc_id", "quality.*", "key").collect()
    names = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"
    key = lambda row: (row[0] is None, row)
    assert sorted(((r.doc_id, *(r[n] for n in names)) for r in found), key=key) == sorted(
        ((doc_id, *measured(text)) for doc_id, text in rows), key=key
    )
    assert {r.key for r in found} == {"kept"}
    assert not any(r.kept and r.base_failed for r in found)


def test_bad_lines_go_and_prose_stays(spark):
    rng = random.Random(3)
    prose = "\n".join(sentence(rng, 15) for _ in range(9))
    menu = "Home | News | Sport | Weather | Contact"
    rows = [(1, prose), (2, f"{menu}\n{prose}\nRead more."), (3, "\n".join([menu] * 30 + [prose])), (4, None)]
    found = {r.doc_id: r for r in clean_lines(frame(spark, rows)).collect()}
    assert found[1].text == found[2].text == prose
    assert [found[n].quality.kept for n in (1, 2, 3, 4)] == [True, True, False, False]
    assert found[4].text is None


def test_empty_table(spark):
    assert clean_lines(frame(spark, [(1, "a")]).where("false")).count() == 0
