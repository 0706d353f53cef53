"""Spelling variants: words one letter apart, and for each rare word the frequent word that it is a variant of.

One edit moves the vector of a word's letter counts by two at most. So words are searched for by their letter counts in
k-d trees, one for each word length, and the order of letters is compared only for what the search returns.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpulse.llm.storage import stored

#: Letters of Latin-1, as a class of a regular expression.
LETTERS = r"[A-Za-zÀ-ÿ]"
#: Words of one length that share a box of the tree, about; longer lists are split at the counts of letters.
WORDS_PER_BOX = 30_000
#: Words that the trees are fitted on, about. Every word is then put into its box.
SAMPLE_WORDS = 20_000
#: Pairs of words compared at a time.
PAIRS = 1 << 21
#: Letters whose third occurrence in a word still counts.
FREQUENT = b"aeinot"

#: Rows of a box: `own` words lie in it, others are looked up there.
BOXED = "tree int, box int, own boolean, word string, n long"


def _lower(run: Column) -> Column:
    """A-Z as a-z; accented letters stay as they are."""
    plain = F.octet_length(run) == F.length(run)
    return F.when(plain, F.lower(run)).otherwise(F.translate(run, ascii_uppercase, ascii_lowercase))


def letter_words(docs: DataFrame, min_letters: int = 7, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, word): every run of at least `min_letters` letters in the whole texts, with A-Z in lower case."""
    runs = F.regexp_extract_all(text, F.lit(f"{LETTERS}{{{min_letters},}}"), F.lit(0))
    return docs.select(F.col(id).alias("id"), F.explode(runs).alias("run")).select("id", _lower(F.col("run")).alias("word"))


def _matrix(words: list[str]) -> np.ndarray:
    """Words of one length as rows of bytes."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def letter_counts(words: np.ndarray) -> np.ndarray:
    """The letter counts of each row as 64 marks: two for each of a-z and three classes of other letters, one more for frequent ones.

    The k-th mark of a letter says that it occurs k times or more. So one replaced letter sets one mark and clears one
    at most, and one inserted letter only sets one.
    """
    marks, at = np.zeros(len(words), np.uint64), 0
    for letter in range(97, 123):
        count = (words == letter).sum(1)
        for least in range(1, 4 if letter in FREQUENT else 3):
            marks |= (count >= least).astype(np.uint64) << np.uint64(at)
            at += 1
    for kind in range(3):
        count = ((words > 122) & (words % 3 == kind)).sum(1)
        for least in (1, 2):
            marks |= (count >= least).astype(np.uint64) << np.uint64(at)
            at += 1
    return marks


def _halving_mark(marks: np.ndarray) -> np.uint64 | None:
    """The mark that parts the words most evenly; none if all are alike."""
    bits = np.unpackbits(np.ascontiguousarray(marks, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    size = bits.sum(0, dtype=np.int64)
    even = np.minimum(size, len(marks) - size)
    best = int(even.argmax())
    return np.uint64(1 << best) if even[best] else None


def _reaches(marks: np.ndarray, have: np.uint64, lack: np.uint64, shorter: bool) -> np.ndarray:
    """Whether a word one edit away can lie in the box of words that `have` some marks and `lack` others.

    A `shorter` word gains a letter on the way there and loses none.
    """
    return (np.bitwise_count(have & ~marks) <= 1) & (np.bitwise_count(lack & marks) <= (0 if shorter else 1))


def fitted_boxes(marks: np.ndarray, words: int) -> list[tuple[int, int]]:
    """Boxes (marks that all words have, marks that none has) which part `words` words like the sample evenly."""

    def split(inside: np.ndarray, have: int, lack: int) -> list[tuple[int, int]]:
        mark = _halving_mark(inside) if len(inside) > 1 and len(inside) * words > WORDS_PER_BOX * len(marks) else None
        if mark is None:
            return [(have, lack)]
        with_mark = (inside & mark) > 0
        return split(inside[with_mark], have | int(mark), lack) + split(inside[~with_mark], have, lack | int(mark))

    return split(marks, 0, 0)


def _close(points: np.ndarray, sought: np.ndarray, shorter: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places (in `sought`, in `points`) of words whose letter counts allow one edit: a range search in a k-d tree."""
    most = 0 if shorter else 1
    open_boxes = [(np.arange(len(points)), np.arange(len(sought)), np.uint64(0), np.uint64(0))]
    while open_boxes:
        inside, near, have, lack = open_boxes.pop()
        near = near[_reaches(sought[near], have, lack, shorter)]
        if not len(near):
            continue
        mark = _halving_mark(points[inside]) if len(inside) > 64 else None
        if mark is not None:
            with_mark = (points[inside] & mark) > 0
            open_boxes += [(inside[with_mark], near, have | mark, lack), (inside[~with_mark], near, have, lack | mark)]
            continue
        step = max(1, PAIRS // len(inside))
        for first in range(0, len(near), step):
            part = near[first : first + step]
            one, two = sought[part][:, None], points[inside][None, :]
            a, b = np.nonzero((np.bitwise_count(two & ~one) <= 1) & (np.bitwise_count(one & ~two) <= most))
            yield part[a], inside[b]


def _one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of `a` become those of `b` by replacing one letter or, where `b` has one more, by inserting one."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(1) == 1
    begin = np.logical_and.accumulate(a == b[:, :-1], 1).sum(1)
    end = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], 1).sum(1)
    return begin + end >= a.shape[1]


def _near_in_box(rows: pa.Table) -> pa.Table:
    """(word, near, near_n) for the words of a box and those looked up there; pairs of different length both ways."""
    words, n, own = np.array(rows["word"].to_pylist(), object), rows["n"].to_numpy(), rows["own"].to_numpy()
    size, found = rows["tree"][0].as_py(), []
    length = np.fromiter(map(len, words), np.int64, len(words))
    points = np.flatnonzero(own)
    if len(points):
        letters = _matrix(words[points].tolist())
        marks = letter_counts(letters)
        for shorter in (False, True):
            sought = np.flatnonzero(length == size - shorter)
            if not len(sought):
                continue
            other = _matrix(words[sought].tolist())
            step = max(1, 32 * PAIRS // size)
            for a, b in _close(marks, letter_counts(other), shorter):
                for first in range(0, len(a), step):
                    i, j = a[first : first + step], b[first : first + step]
                    same = _one_edit(other[i], letters[j])
                    i, j = sought[i[same]], points[j[same]]
                    found += [(i, j), (j, i)] if shorter else [(i, j)]
    one, two = (np.concatenate([pair[k] for pair in found] or [np.zeros(0, np.int64)]) for k in (0, 1))
    return pa.table({"word": pa.array(words[one], pa.string()), "near": pa.array(words[two], pa.string()), "near_n": n[two]})


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): all pairs of the different words (word, n) that are one edit apart, both ways.

    Words are of Latin-1 letters, without A-Z. A word is looked up among the words of its own length and among those
    with one letter more, in the boxes that one edit can reach.
    """
    sizes = dict(words.groupBy(F.length("word")).count().where(f"count > {WORDS_PER_BOX}").collect())
    trees: dict[int, list[tuple[int, int]]] = {}
    if sizes:
        every = max(1, sum(sizes.values()) // SAMPLE_WORDS)
        sample = words.where(F.length("word").isin(list(sizes)) & (F.pmod(F.xxhash64("word"), F.lit(every)) == 0))
        drawn: dict[int, list[str]] = {}
        for (word,) in sample.select("word").collect():
            drawn.setdefault(len(word), []).append(word)
        trees = {size: fitted_boxes(letter_counts(_matrix(sorted(some))), sizes[size]) for size, some in drawn.items()}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch["word"].to_pylist()
            length = np.fromiter(map(len, text), np.int64, len(text))
            for size in np.unique(length).tolist():
                rows = np.flatnonzero(length == size)
                marks = letter_counts(_matrix([text[row] for row in rows]))
                for tree in (size, size + 1):
                    for box, (have, lack) in enumerate(trees.get(tree, [(0, 0)])):
                        have, lack = np.uint64(have), np.uint64(lack)
                        reached = np.flatnonzero(_reaches(marks, have, lack, tree > size))
                        own = ((marks[reached] & have) == have) & ((marks[reached] & lack) == 0) & (tree == size)
                        part = batch.take(pa.array(rows[reached]))
                        place = {"tree": np.full(len(part), tree, np.int32), "box": np.full(len(part), box, np.int32)}
                        yield pa.RecordBatch.from_pydict(place | {"own": own, "word": part["word"], "n": part["n"]})

    boxed = words.select("word", "n").mapInArrow(deal, BOXED)
    return boxed.groupBy("tree", "box").applyInArrow(_near_in_box, "word string, near string, near_n long")


def spelling_variants(words: DataFrame, word: str = "word", min_letters: int = 7, min_count: int = 2, times: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of at least `min_letters` letters that occurs `min_count` times.

    `words` has a row for each occurrence; words consist of Latin-1 letters without A-Z, as `letter_words` gives them.
    Two words are near if one inserted, deleted or replaced letter parts them; `n_near` counts the near words. The most
    frequent one, of equals the first in code-point order, is the word's `form` if it occurs at least `times` as often,
    and `form_n` its count; else both are null. `root` follows the forms to the last.

    Null words are ignored. An empty table gives an empty result. Other columns are not read.
    """
    counted = words.groupBy(F.col(word).alias("word")).agg(F.count("*").alias("n"))
    counted = stored(counted.where((F.length("word") >= min_letters) & (F.col("n") >= min_count)), "words")
    best = near_words(counted).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    chosen = -F.col("best.less") >= times * F.col("n")
    joined = counted.join(best, "word", "left").select(
        "word",
        F.when(chosen, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(chosen, -F.col("best.less")).alias("form_n"),
    )
    joined = stored(joined, "forms")
    # Counts grow along a chain of forms. Each round doubles the steps that are taken, so a few reach the end.
    steps = joined.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        onward = steps.toDF("root", "next")
        steps = stored(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        moved = steps.where("moved").limit(1).count()
        steps = steps.select("word", "root")
        if not moved:
            break
    return joined.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
