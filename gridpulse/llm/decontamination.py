"""Benchmark passages in training documents, found with a positional inverted index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpulse.llm.storage import small_side, stored

#: All ASCII characters but letters and digits part words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: str | Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS), "")


def _term(word: Column) -> Column:
    """Words that differ in letter case share a term; an exact comparison follows."""
    return F.xxhash64(F.lower(word))


def phrases_of(items: DataFrame, id: str, text: str, width: int) -> DataFrame:
    """(item, phrase, words): every `width` consecutive words of an item; a shorter item is one phrase, an empty one none."""
    words = items.select(F.col(id).alias("item"), _words(F.translate(text, UPPER, LOWER)).alias("all")).where("size(all) > 0")
    at = F.explode(F.sequence(F.lit(1), F.greatest(F.size("all") - width + 1, F.lit(1))))
    cut = words.select("item", "all", at.alias("at")).select("item", F.slice("all", F.col("at"), width).alias("words"))
    return cut.select("item", F.xxhash64("words").alias("phrase"), "words").distinct()


def phrase_terms(phrases: DataFrame) -> DataFrame:
    """(phrase, offset, term) for every word of the distinct phrases."""
    each = phrases.select("phrase", "words").distinct().select("phrase", F.posexplode("words").alias("offset", "word"))
    return each.select("phrase", "offset", _term(F.col("word")).alias("term"))


def positional_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings (term, row, pos) of the wanted `terms` in the documents (row, text), kept as a table.

    The empty word ends every document, so its posting holds the number of words. Words that no test uses cannot take
    part in a match and are not stored.
    """
    end = terms.sparkSession.range(1).select(_term(F.lit("")).alias("term"))
    wanted = small_side(terms.select("term").union(end).distinct())
    words = docs.select("row", F.posexplode(F.array_append(_words("text"), "")).alias("pos", "word"))
    return stored(words.select(_term(F.col("word")).alias("term"), "row", "pos").join(wanted, "term", "left_semi"), "postings")


def _rarest(index: DataFrame, terms: DataFrame, lists: int) -> DataFrame:
    """The `lists` rarest terms of each phrase whose terms all occur, with the phrase's number of terms."""
    often = index.groupBy("term").count()
    phrase = Window.partitionBy("phrase")
    ranked = terms.join(often, "term", "left").withColumns(
        {
            "all": F.count("*").over(phrase),
            "found": F.count("count").over(phrase),
            "rank": F.row_number().over(phrase.orderBy("count", "offset")),
        }
    )
    return ranked.where((F.col("found") == F.col("all")) & (F.col("rank") <= lists))


def phrase_matches(index: DataFrame, docs: DataFrame, phrases: DataFrame, lists: int = 3) -> DataFrame:
    """(row, phrase, start, size): every place where a phrase stands word for word, A-Z taken as a-z.

    The posting lists of a phrase's rarest terms, each shifted by the term's offset, are intersected; places in all of
    them are then compared with the text.
    """
    rarest = _rarest(index, phrase_terms(phrases), lists)
    rarest = rarest.select("phrase", "term", "offset", F.expr("shiftleft(1, rank - 1)").alias("list"), F.expr(f"shiftleft(1, least(all, {lists})) - 1").alias("every"))
    places = index.join(small_side(rarest), "term").withColumn("start", F.col("pos") - F.col("offset"))
    places = places.groupBy("row", "phrase", "start", "every").agg(F.bit_or("list").alias("lists")).where("lists = every AND start >= 0")
    texts = phrases.groupBy("phrase").agg(F.first("words").alias("words"))
    places = places.join(texts, "phrase").groupBy("row")
    places = stored(places.agg(F.collect_list(F.struct("phrase", "start", "words")).alias("places")), "places")
    some = docs.join(small_side(places.select("row")), "row", "left_semi").dropDuplicates(["row"])
    some = some.select("row", _words("text").alias("text")).join(places, "row")

    def stands(place: Column) -> Column:
        there = F.array_join(F.slice("text", place["start"] + 1, F.size(place["words"])), " ")
        return F.translate(there, UPPER, LOWER) == F.array_join(place["words"], " ")

    found = some.select("row", F.explode(F.filter("places", stands)).alias("place"))
    return found.select("row", "place.phrase", "place.start", F.size("place.words").alias("size"))


def proximity_matches(index: DataFrame, phrases: DataFrame, within: int) -> DataFrame:
    """(row, phrase, pos): places of a phrase's rarest word with all its other words at most `within` words away.

    Order and letter case do not count.
    """
    terms = phrase_terms(phrases)
    block = F.floor(F.col("pos") / within)
    rarest = index.join(_rarest(index, terms, 1).select("phrase", "term", "all"), "term").select("row", "phrase", "pos")
    rarest = rarest.withColumn("block", F.explode(F.array(block - 1, block, block + 1)))
    wanted = terms.select("phrase", "term").distinct()
    others = index.join(wanted, "term").select("row", "phrase", "term", F.col("pos").alias("at"), block.alias("block"))
    near = rarest.join(others, ["row", "phrase", "block"]).where(F.abs(F.col("at") - F.col("pos")) <= within)
    near = near.groupBy("row", "phrase", "pos").agg(F.count_distinct("term").alias("terms"))
    return near.join(wanted.groupBy("phrase").agg(F.count("*").alias("terms")), ["phrase", "terms"]).select("row", "phrase", "pos")


def contamination(
    docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text", width: int = 10
) -> DataFrame:
    """(id, n_words, n_hit, items): for every document its words, those in benchmark passages, and the items they are from.

    A passage is `width` consecutive words of an item, or all words of a shorter one. `items` holds the ids as sorted
    strings. A null text has no words; an item without words matches nothing; a null item id is not listed, though its
    passages are hit. Rows with null or repeated ids are judged by their own text. Other columns are not read.
    """
    docs = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).withColumn("row", F.xxhash64("id", "text"))
    phrases = stored(phrases_of(benchmark, item, item_text, width), "phrases")
    index = positional_index(docs, phrase_terms(phrases))
    found = stored(phrase_matches(index, docs, phrases), "matches")
    place = F.explode(F.sequence(F.col("start"), F.col("start") + F.col("size") - 1))
    hit = found.select("row", place.alias("pos")).distinct().groupBy("row").agg(F.count("*").alias("n_hit"))
    items = found.select("row", "phrase").distinct().join(phrases.select("phrase", F.col("item").cast("string").alias("item")), "phrase")
    items = items.groupBy("row").agg(F.array_sort(F.collect_set("item")).alias("items"))
    sizes = index.where(F.col("term") == _term(F.lit(""))).select("row", F.col("pos").cast("long").alias("n_words")).distinct()
    result = docs.select("id", "row").join(sizes, "row").join(hit.join(items, "row"), "row", "left")
    none = F.array().cast("array<string>")
    return result.select(F.col("id").alias(id), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", none).alias("items"))


def benchmark_contamination(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document stand in ten-word passages of benchmark items, and a digest of these items."""
    docs, benchmark = (spark.read.parquet(f"{base}/{name}.parquet") for name in ("documents", "benchmark"))
    found = contamination(docs, benchmark)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
