"""Near-duplicate documents by exact Jaccard similarity of their word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.llm.groups import components, shared_keys, similar_links
from gridpulse.llm.rarity import rare_first, sequence_counts
from gridpulse.llm.storage import small_side, stored
from gridpulse.llm.words import TextBytes, blocks, mixed, sequences


def _shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text and the text's index, in the order of the texts.

    A text of fewer than `width` words has one shingle, all its words; one without words has none.
    """
    whole = TextBytes(texts)
    starts, ends = whole.words()
    hashes, owner = whole.hashes(starts, ends, lower=True), whole.owner(starts)
    values, first = sequences(hashes, owner, width)
    values, owner, spare = [values], [owner[first]], owner
    count = np.bincount(spare, minlength=len(texts))
    for n in range(1, width):
        short, first = sequences(hashes, spare, n)
        alone = count[spare[first]] == n
        values.append(short[alone] + np.uint64(n))
        owner.append(spare[first][alone])
    values, owner = np.concatenate(values), np.concatenate(owner)
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[new], owner[new]


def _lists(values: np.ndarray, owner: np.ndarray, count: int) -> pa.ListArray:
    ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=count))]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(values.view(np.int64)))


def _sketches(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """(id, n, s1, s2, prefix): size and signature of each document's shingle set, and the keys it is indexed by.

    The keys are the rarest shingles, so many that two sets with the wanted similarity share one at least.
    """
    counts = docs.sparkSession.sparkContext.broadcast(sequence_counts(docs, width))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            rows = len(block)
            values, owner = _shingles(block["text"], width)
            keys = rare_first(values, counts.value)
            n = np.bincount(owner, minlength=rows)
            ends = np.cumsum(n)
            signs = []
            for salt in (1, 2):
                total = np.concatenate([[0], np.cumsum(mixed(values + np.uint64(salt)))]).astype(np.uint64)
                signs.append((total[ends] - total[ends - n]).view(np.int64))
            order = np.lexsort((keys, owner))
            place = np.arange(len(keys)) - (ends - n)[owner]
            prefix = place < (n - -(-percent * n // 100) + 1)[owner]
            yield pa.RecordBatch.from_pydict(
                {"id": block["id"], "n": n, "s1": signs[0], "s2": signs[1], "prefix": _lists(keys[order][prefix], owner[prefix], rows)}
            )

    return docs.mapInArrow(sketch, "id long, n long, s1 long, s2 long, prefix array<long>")


def near_duplicates(
    docs: DataFrame, id: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """(id, n_shingles, component_id): the group of near-duplicates of every row of `docs`.

    Two documents link if `percent` per cent of their shingles, distinct sequences of `width` words with A-Z as a-z,
    are common to both. `component_id` is the smallest id that links lead to. The join is exact: no link between
    different texts is lost, and no group, shingle or document is capped. Documents with equal sets are compared once.

    Rows with a null or empty text have no shingles and no links; rows with a null id have a null component. Rows that
    share an id count as one document with several texts. Other columns are not read.
    """
    docs = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    sets = stored(_sketches(docs, width, percent), "shingle-sets")
    filled = sets.where("n > 0 AND id IS NOT NULL")
    classes = filled.groupBy("s1", "s2", "n").agg(F.min("id").alias("node"), F.first("prefix").alias("prefix"))
    classes = stored(classes, "shingle-classes")
    copies = filled.join(classes.select("s1", "s2", "n", "node"), ["s1", "s2", "n"]).select(F.col("id").alias("a"), F.col("node").alias("b"))

    def distance(pairs: DataFrame) -> DataFrame:
        """Shingles in one set only."""
        ids = pairs.select("a").union(pairs.select("b")).distinct().toDF("id")
        some = docs.join(small_side(ids), "id", "left_semi")
        expand = lambda batches: (
            pa.RecordBatch.from_pydict({"id": x["id"], "items": _lists(*_shingles(x["text"], width), len(x))})
            for x in blocks(batches, "text")
        )
        items = stored(some.mapInArrow(expand, "id long, items array<long>"), "shingles")
        left, right = items.toDF("a", "items_a"), items.toDF("b", "items_b")
        common = F.size(F.array_intersect("items_a", "items_b"))
        apart = (F.size("items_a") + F.size("items_b") - 2 * common).cast("long")
        return pairs.join(left, "a").join(right, "b").withColumn("distance", apart).drop("items_a", "items_b")

    def reach(n: Column, m: Column) -> Column:
        return F.floor((100 - percent) * (n + m) / (100 + percent))

    def plausible(shared: Column, left: Column, low_a: Column, high_a: Column, low_b: Column, high_b: Column) -> Column:
        """Whether enough shingles can be common.

        Besides the shared keys, these are at most all those behind the keys of the set whose keys end first; and none
        comes before the first shared key.
        """
        most = shared + F.ceil(percent * F.greatest(high_a, high_b) / 100) - 1
        return (100 + percent) * F.least(most, left) >= percent * (low_a + low_b)

    lists = classes.select("node", F.col("n").alias("size"), F.posexplode("prefix").alias("pos", "key"))
    lists = lists.select("key", "node", "size", (F.col("size") - F.col("pos")).alias("left"))
    band = lambda size: F.floor(F.log(size) / F.log(F.lit(100 / percent)))
    links = similar_links(shared_keys(lists), distance, reach, band, plausible)
    groups = components(copies.union(links))
    found = sets.select("id", "n").join(groups.toDF("id", "component_id"), "id", "left")
    return found.select(F.col("id").alias(id), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate group of every document, at 90 per cent of common three-word shingles."""
    return near_duplicates(spark.read.parquet(f"{base}/documents.parquet"), width=3, percent=90)
