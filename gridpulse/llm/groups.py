"""Groups of similar items: an exact metric join that never lists all pairs of a large group, and connected components.

Both are DataFrame operations only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpulse.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); a component is named by its smallest node.

    Alternates two steps until nothing changes: each node hands its larger neighbours, then its smaller ones, to the
    smallest node it knows. Rounds grow with the logarithm of the longest chain. Links with a null end are ignored.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    links = stored(links.distinct(), "links")
    state = lambda rows: rows.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
    before = state(links)
    while before[0]:
        both = links.union(links.select("root", "node")).toDF("node", "other")
        low = both.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))
        large = both.join(low, "node").where("other > node").select(F.col("other").alias("node"), "low")
        least = large.groupBy("node").agg(F.min("low").alias("root"))
        small = large.join(least, "node").where("low != root").select(F.col("low").alias("node"), "root")
        links = stored(least.union(small).distinct(), "links")
        after = state(links)
        if after == before:
            break
        before = after
    return links.union(links.select("root", "root").distinct()).toDF("node", "component")


def shared_keys(lists: DataFrame) -> DataFrame:
    """The rows of an index whose `key` stands in several rows, stored."""
    several = lists.groupBy("key").count().where("count > 1").select("key")
    return stored(lists.join(several, "key", "left_semi"), "lists")


def similar_links(
    lists: DataFrame,
    distance: Callable[[DataFrame], DataFrame],
    reach: Callable[[Column, Column], Column],
    band: Callable[[Column], Column],
    plausible: Callable[..., Column] = lambda *bounds: F.lit(True),
) -> DataFrame:
    """Links (a, b) that connect the same items as all pairs within reach of each other would.

    `lists` (key, node, size, left) is a stored index: items within reach share a key at least. `distance` adds a column of
    that name to pairs (a, b) and must be a metric. `reach(size, size)` is the largest distance at which two items link;
    it grows with both sizes. `plausible(shared, left, low_a, high_a, low_b, high_b)` may rule pairs out by the number
    of keys they share and the most that is `left` to both at a shared key, given bounds of their sizes. `band` cuts an
    index list into blocks of similar size.

    Answers of similar items are derived from one another. Each item first joins the leader, the smallest item of a
    block, with which it shares most keys, if that is within reach. Then only leaders of lists are compared. By the
    triangle inequality, the distance of two leaders rules out all pairs of their followers, unless it is just beyond
    reach; only such followers are compared one by one. A group of n copies so costs n comparisons.
    """
    blocks = lists.withColumn("band", band(F.col("size")))
    lead = blocks.groupBy("key", "band").agg(F.min(F.struct("node", "size", "left")).alias("lead"))
    lead = lead.select("key", "band", *[F.col(f"lead.{x}").alias(y) for x, y in (("node", "leader"), ("size", "n"), ("left", "rest"))])
    tries = blocks.join(lead, ["key", "band"]).where("node != leader").groupBy("node", "leader")
    tries = tries.agg(
        F.count("*").alias("shared"), F.max(F.least("left", "rest")).alias("left"), F.first("size").alias("size"), F.first("n").alias("n")
    )
    tries = tries.where(plausible(*[F.col(c) for c in ("shared", "left", "size", "size", "n", "n")]))
    order = F.struct("shared", F.bitwise_not("leader").alias("first"), "size", "n")
    best = tries.groupBy("node").agg(F.max(order).alias("best"))
    best = best.select(F.col("node").alias("a"), F.bitwise_not("best.first").alias("b"), "best.size", "best.n")
    near = distance(stored(best, "tries")).where(F.col("distance") <= reach(F.col("size"), F.col("n")))
    follows = stored(near.select(F.col("a").alias("node"), F.col("b").alias("leader"), "distance"), "follows")

    placed = lists.join(follows, "node", "left").select(
        "key", "node", "size", "left", F.coalesce("leader", "node").alias("leader"), F.coalesce("distance", F.lit(0)).alias("off")
    )
    entries = placed.groupBy("key", "leader").agg(
        F.min("size").alias("low"), F.max("size").alias("high"), F.max("left").alias("left"), F.max("off").alias("off")
    )
    entries = stored(entries, "entries")
    l, r = entries.alias("l"), entries.alias("r")
    # Where sizes alone rule a pair out at a key, no two of its followers are alike there, and the key does not count.
    sizes_fit = plausible(*[F.lit(1 << 30).cast("long")] * 2, *[F.col(c) for c in ("l.low", "l.high", "r.low", "r.high")])
    pairs = l.join(r, (F.col("l.key") == F.col("r.key")) & (F.col("l.leader") < F.col("r.leader")) & sizes_fit)
    pairs = pairs.groupBy(F.col("l.leader").alias("a"), F.col("r.leader").alias("b")).agg(
        F.count("*").alias("shared"),
        F.max(F.least("l.left", "r.left")).alias("left"),
        *[f(f"{side}.{name}").alias(f"{name}_{side}") for side in "lr" for f, name in ((F.min, "low"), (F.max, "high"))],
        (F.max("l.off") + F.max("r.off")).alias("slack"),
    )
    pairs = pairs.where(plausible(*[F.col(c) for c in ("shared", "left", "low_l", "high_l", "low_r", "high_r")]))
    pairs = stored(distance(stored(pairs, "pairs")), "distances")
    sizes = lists.groupBy("node").agg(F.first("size").alias("size"))
    size_of = lambda end: sizes.select(F.col("node").alias(end), F.col("size").alias(f"size_{end}"))
    pairs = pairs.join(size_of("a"), "a").join(size_of("b"), "b")
    linked = F.col("distance") <= reach(F.col("size_a"), F.col("size_b"))

    open_pairs = pairs.where(
        ~linked & (F.col("slack") > 0) & (F.col("distance") - F.col("slack") <= reach(F.col("high_l"), F.col("high_r")))
    )
    members = placed.select("node", "leader", "size", "off").distinct()
    x, y = (members.toDF(f"node_{end}", end, f"size_{end}", f"off_{end}") for end in "ab")
    within = F.col("distance") - F.col("off_a") - F.col("off_b") <= reach(F.col("size_a"), F.col("size_b"))
    rest = open_pairs.select("a", "b", "distance").join(x, "a").join(y, "b").where(within & (F.col("off_a") + F.col("off_b") > 0))
    rest = rest.select(F.col("node_a").alias("a"), F.col("node_b").alias("b"), "size_a", "size_b")
    rest = distance(stored(rest, "followers")).where(linked)
    return follows.select("node", "leader").toDF("a", "b").union(pairs.where(linked).select("a", "b")).union(rest.select("a", "b"))
