"""Training batches of documents of similar length, with as little padding as possible."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpulse.llm.storage import stored
from gridpulse.llm.token_counts import given_vocabulary, token_counts

#: Documents that one task numbers at a time.
CHUNK_ROWS = 100_000


def optimal_lengths(histogram: dict[int, int], buckets: int) -> list[int]:
    """At most `buckets` lengths to pad documents to, so that all padding together is least.

    Dynamic programming over the sorted lengths: the best split of the first j lengths into k buckets extends a best
    split into k - 1. For a given j the candidates are lines over the length, so their lower envelope gives the minimum
    in constant time on average.
    """
    lengths = sorted(histogram)
    rows, total = [0], [0]
    for length in lengths:
        rows.append(rows[-1] + histogram[length])
        total.append(total[-1] + length * histogram[length])
    best = [0.0] + [float("inf")] * len(lengths)
    cuts = []
    for _ in range(min(buckets, len(lengths))):
        lines: list[tuple[int, float, int]] = []
        at, now, cut = 0, [float("inf")] * len(best), [0] * len(best)
        for j, length in enumerate(lengths, 1):
            if best[j - 1] < float("inf"):
                m, b = -rows[j - 1], best[j - 1] + total[j - 1]
                while len(lines) > at + 1 and (b - lines[-2][1]) * (lines[-2][0] - lines[-1][0]) <= (lines[-1][1] - lines[-2][1]) * (lines[-2][0] - m):
                    lines.pop()
                lines.append((m, b, j - 1))
            while at + 1 < len(lines) and lines[at + 1][0] * length + lines[at + 1][1] <= lines[at][0] * length + lines[at][1]:
                at += 1
            if lines:
                now[j] = lines[at][0] * length + lines[at][1] + length * rows[j] - total[j]
                cut[j] = lines[at][2]
        best = now
        cuts.append(cut)
    ends, j = [], len(lengths)
    for cut in reversed(cuts):
        ends.append(lengths[j - 1])
        j = cut[j]
    return ends[::-1]


def word_count(text: str) -> Column:
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[ \t-\r]+"), ""))


def packed_batches(
    docs: DataFrame, id: str = "doc_id", length: Column | None = None, buckets: int = 16, budget: int = 65_536, step: int = 8
) -> DataFrame:
    """(id, n_tokens, padded, batch, place): the batch of every document, its place there and the length it is padded to.

    `length` gives a document's tokens, by default the words of `text`. Lengths are rounded up to multiples of `step`;
    `buckets` padded lengths are chosen from the histogram of all documents. A batch holds documents of one bucket, as
    many as fit `budget` tokens with their padding, or a single longer one. Each bucket is numbered in chunks of
    documents, so a bucket with most rows is spread over many tasks; a chunk's last batch may be part full.

    A null length counts as 0 and is padded to `step`. Ids may be null or repeated; every row gets a place of its own.
    Other columns are not read.
    """
    tokens = F.coalesce(word_count("text") if length is None else length, F.lit(0)).cast("long")
    sizes = docs.select(F.col(id).alias("id"), tokens.alias("n_tokens"))
    rounded = F.greatest(F.ceil(F.col("n_tokens") / step) * step, F.lit(step))
    sizes = stored(sizes.withColumn("rounded", rounded), "lengths")
    histogram = dict(sizes.groupBy("rounded").count().collect())
    lengths = optimal_lengths(histogram, buckets)
    bucket, low = F.lit(None).cast("struct<padded: bigint, rows: bigint, chunks: bigint>"), 0
    plan = []
    for high in lengths:
        rows = sum(count for size, count in histogram.items() if low < size <= high)
        plan.append((high, max(1, budget // high), 1 + rows // CHUNK_ROWS))
        low = high
    for high, rows, chunks in reversed(plan):
        one = F.struct(*[F.lit(x).cast("long").alias(n) for x, n in ((high, "padded"), (rows, "rows"), (chunks, "chunks"))])
        bucket = F.when(F.col("rounded") <= high, one).otherwise(bucket)
    placed = sizes.withColumn("bucket", bucket).select("id", "n_tokens", "bucket.*")
    placed = placed.withColumn("chunk", F.pmod(F.xxhash64("id", "n_tokens"), "chunks"))
    number = F.row_number().over(Window.partitionBy("padded", "chunk").orderBy("id", "n_tokens")) - 1
    placed = placed.withColumn("number", number)
    batch = F.concat_ws("-", "padded", "chunk", F.floor(F.col("number") / F.col("rows")))
    return placed.select(F.col("id").alias(id), "n_tokens", "padded", batch.alias("batch"), (F.col("number") % F.col("rows")).alias("place"))


def token_batches(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """`packed_batches` of documents (doc_id, text) by the exact number of tokens in each text."""
    counted = token_counts(docs.select("doc_id", "text"), vocabulary or given_vocabulary())
    return packed_batches(counted, length=F.col("n_tokens"))


def training_batches(spark: SparkSession, base: str) -> DataFrame:
    """The batch, place and padded length of every document."""
    return token_batches(spark.read.parquet(f"{base}/documents.parquet"))
