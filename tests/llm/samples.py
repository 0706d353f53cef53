"""Documents made up for the tests: copies, near copies, shared passages, and odd rows."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

WORDS = [a + b + c for a in ("ka", "Lo", "mi", "ñu", "te") for b in ("ra", "s", "vel", "日") for c in ("", "n", "dor", "É", "x9")]
ODD_TEXTS = [None, "", " \t\n ", "one", "One  two", "a b c d", "\n\nlone line\n\n", "x " * 5000, "🙂" * 40, "same same same same same"]


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(words)) + "."


def documents(seed: int = 1, count: int = 60) -> list[tuple[int | None, str | None]]:
    """Distinct ids; a third of the texts are copies, near copies or share a passage of 60 words."""
    rng = random.Random(seed)
    shared = sentence(rng, 60)
    texts: list[str | None] = list(ODD_TEXTS)
    for n in range(count):
        text = "\n".join(sentence(rng, rng.randint(4, 40)) for _ in range(rng.randint(1, 8)))
        texts.append(text)
        if n % 5 == 0:
            texts += [text, text.replace(" ", "  ", 3)]
        if n % 5 == 1:
            words = text.split(" ")
            words[len(words) // 2] = "changed"
            texts.append(" ".join(words))
        if n % 5 == 2:
            texts.append(f"{sentence(rng, 12)} {shared} {sentence(rng, 9)}")
    rng.shuffle(texts)
    return list(enumerate(texts))


def frame(spark: SparkSession, rows: list, parts: int = 3) -> DataFrame:
    """The rows with further columns whose names operators might use themselves."""
    extra = [(*row, 7, "kept", "other", 1.5) for row in rows]
    return spark.createDataFrame(extra, "doc_id long, text string, row long, key string, id string, count double").repartition(parts)
