"""Pack documents into training batches by length, with the least padding.

Texts are cut into sequences of at most ``max_tokens`` tokens. Every sequence is
padded to the boundary of its length bucket, and dynamic programming over the
histogram of all lengths finds the boundaries that need the least padding in
total. Inside a bucket, sequences fill batches of a fixed token budget.

The histogram has at most ``max_tokens`` rows whatever the input, and only that
reaches Spark's driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.common import WORD, shuffle_width, text_of, word_count
from fleetlake.session import checkpointed


def bucket_bounds(counts: np.ndarray, buckets: int) -> list[int]:
    """At most ``buckets`` lengths, rising, to which padding the given lengths costs least.

    ``counts[n]`` is the number of sequences of n tokens. best[j] is the least
    padded total of lengths up to j in the buckets so far.
    """
    lengths = np.flatnonzero(counts)
    if not len(lengths):
        return []
    below = np.concatenate(([0], np.cumsum(counts[lengths]))).astype(float)
    size = len(lengths)
    best = np.full(size + 1, np.inf)
    best[0] = 0
    cuts = []
    for _ in range(min(buckets, size)):
        now, cut = best.copy(), np.full(size + 1, -1)
        for j in range(1, size + 1):
            costs = best[:j] + (below[j] - below[:j]) * lengths[j - 1]
            i = int(np.argmin(costs))
            if costs[i] < now[j]:
                now[j], cut[j] = costs[i], i
        cuts.append(cut)
        best = now
    bounds, j = [], size
    for cut in reversed(cuts):
        if j and cut[j] >= 0:
            bounds.append(int(lengths[j - 1]))
            j = cut[j]
    return bounds[::-1]


def pack_documents(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    max_tokens: int = 2048,
    buckets: int = 16,
    batch_tokens: int = 65536,
) -> DataFrame:
    """One row per sequence: its text, length, bucket, batch and row in the batch.

    Tokens are words, each with the white space before it (the last of a text
    also with what follows it), so a text is its sequences joined in order. Texts
    without a word (null and empty ones too) give no sequence. Every batch of a
    bucket is full but the last; a batch never holds more than ``batch_tokens``
    padded tokens. Columns: ``key``, sequence, text, n_tokens, bucket_tokens,
    batch_id, batch_row.
    """
    if batch_tokens < max_tokens:
        raise ValueError("a batch must hold the longest sequence")
    cells = shuffle_width(docs)
    cell = F.pmod(F.xxhash64("id", "sequence"), F.lit(cells)).alias("cell")
    words = checkpointed(docs.select(F.col(key).alias("id"), word_count(text).alias("words"))).where("words > 0")
    last = (F.ceil(F.col("words") / max_tokens) - 1).cast("int")
    sizes = words.select("id", "words", F.explode(F.sequence(F.lit(0), last)).alias("sequence"))
    length = F.least(F.lit(max_tokens), F.col("words") - F.col("sequence") * max_tokens).cast("int")
    lengths = checkpointed(sizes.groupBy(length.alias("n_tokens"), cell).agg(F.count(F.lit(1)).alias("n")))

    counts = np.zeros(max_tokens + 1, np.int64)
    for row in lengths.groupBy("n_tokens").agg(F.sum("n").alias("n")).collect():
        counts[row.n_tokens] = row.n
    bounds = F.array(*map(F.lit, bucket_bounds(counts, buckets) or [max_tokens]))
    bucket = F.array_min(F.filter(bounds, lambda b: b >= F.col("n_tokens"))).alias("bucket_tokens")

    earlier = Window.partitionBy("bucket_tokens").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        lengths.select(bucket, "cell", "n")
        .groupBy("bucket_tokens", "cell")
        .agg(F.sum("n").alias("n"))
        .select("bucket_tokens", "cell", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    )
    tokens = F.regexp_extract_all(text_of(text), F.lit(rf"[\x20\x09-\x0D]*{WORD}(?:[\x20\x09-\x0D]+\z)?"), F.lit(0))
    # The outer form keeps Spark from testing for emptiness first, which would split every text twice.
    sequences = (
        docs.where(text_of(text).rlike(WORD))
        .select(F.col(key).alias("id"), tokens.alias("tokens"))
        .select(
            "id",
            F.posexplode_outer(
                F.transform(
                    F.sequence(F.lit(0), F.floor((F.size("tokens") - 1) / max_tokens).cast("int")),
                    lambda i: F.slice("tokens", i * max_tokens + 1, max_tokens),
                )
            ).alias("sequence", "tokens"),
        )
        .select("id", "sequence", F.size("tokens").alias("n_tokens"), F.array_join("tokens", "").alias("text"))
        .select("*", bucket, cell)
    )
    within = F.row_number().over(Window.partitionBy("bucket_tokens", "cell").orderBy("id", "sequence")) - 1
    place = F.col("start") + F.col("within")
    rows = F.floor(F.lit(batch_tokens) / F.col("bucket_tokens"))
    return (
        sequences.withColumn("within", within)
        .join(starts, ["bucket_tokens", "cell"])
        .select(
            F.col("id").alias(key),
            "sequence",
            "text",
            "n_tokens",
            "bucket_tokens",
            F.format_string("%05d-%09d", "bucket_tokens", F.floor(place / rows)).alias("batch_id"),
            (place % rows).cast("int").alias("batch_row"),
        )
    )
