"""Shards of near-equal size by best-fit-decreasing packing of indivisible groups.

Groups (documents of equal text) enter shards in order of falling size, each
into the shard with the least free space that still holds it. Groups of one
size are interchangeable, so the packing works on a histogram: sizes are
rounded to nine significant bits, which leaves at most 256 classes per power of
two, and a whole class is placed at once. Only that histogram reaches Spark's
driver; groups then take the places of their class by number.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.common import numbered, text_of
from fleetlake.session import checkpointed


def shard_documents(
    docs: DataFrame, shards: int | None = None, capacity: int | None = None, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: its size, shard and gapless slot in the shard.

    Give ``capacity`` (bytes) for as few shards as best fit needs, or ``shards``
    for the least capacity at which that many suffice. A group above the
    capacity gets a shard of its own. A row's size is its text's UTF-8 length
    plus 8 for its key; null and empty texts are equal, and rows that repeat a
    key are rows of their own. Columns: ``key``, size, text_crc32, shard, slot.
    """
    if (shards is None) == (capacity is None):
        raise ValueError("give either the number of shards or their capacity")
    rows = checkpointed(
        docs.select(
            F.col(key),
            (F.octet_length(text_of(text)) + 8).cast("bigint").alias("size"),
            F.crc32(F.encode(text_of(text), "UTF-8")).alias("text_crc32"),
            F.xxhash64(text_of(text)).alias("group"),
        )
    )
    step = F.expr("shiftleft(1L, greatest(length(bin(bytes)) - 9, 0))")
    groups = (
        rows.groupBy("group")
        .agg(F.sum("size").alias("bytes"))
        .withColumn("size_class", F.ceil(F.col("bytes") / step) * step)
    )
    groups = checkpointed(groups)
    classes = groups.groupBy("size_class").agg(F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("bytes"))
    # By its largest size a class never overfills a shard; by its mean size shards come out equal.
    sizes = ((r.size_class, r.n, r.size_class if capacity else r.bytes / r.n) for r in classes.collect())
    histogram = sorted(sizes, reverse=True)
    if not histogram:
        return rows.select(key, "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("bigint").alias("slot"))
    places = best_fit(histogram, capacity) if capacity else equal_shards(histogram, shards)
    plan = rows.sparkSession.createDataFrame(
        [(c, [p[0] for p in ps], [p[1] for p in ps]) for c, ps in places.items()],
        "size_class bigint, starts array<bigint>, shards array<int>",
    )
    place = F.size(F.filter("starts", lambda start: start <= F.col("number")))
    placed = (
        numbered(groups, "size_class", "group", "number")
        .join(F.broadcast(plan), "size_class")
        .select("group", F.element_at("shards", place).alias("shard"))
    )
    return numbered(rows.join(placed, "group"), "shard", key, "slot").select(key, "size", "text_crc32", "shard", "slot")


def best_fit(histogram: list[tuple[int, int, float]], capacity: float) -> dict[int, list[tuple[int, int]]]:
    """Per size class, the (first group number, shard) of each stretch of its groups.

    Free spaces stay in order, so the tightest fit is found by bisection.
    """
    free: list[tuple[float, int]] = []
    opened, places = 0, {}
    for size_class, n, size in histogram:
        placed, stretches = 0, []
        while placed < n:
            at = bisect_left(free, (size, -1))
            if at < len(free):
                room, shard = free.pop(at)
            else:
                room, shard, opened = max(capacity, size), opened, opened + 1
            fit = min(n - placed, max(1, int(room // size)))
            stretches.append((placed, shard))
            placed += fit
            insort(free, (room - fit * size, shard))
        places[size_class] = stretches
    return places


def equal_shards(histogram: list[tuple[int, int, float]], shards: int) -> dict[int, list[tuple[int, int]]]:
    """The packing at the least capacity that needs no more than ``shards``."""
    used = lambda places: 1 + max(shard for stretches in places.values() for _, shard in stretches)
    total = sum(n * size for _, n, size in histogram)
    low, high = 0.0, total
    best = best_fit(histogram, high)
    while high - low > max(1.0, total / shards * 1e-4):
        middle = (low + high) / 2
        places = best_fit(histogram, middle)
        if used(places) <= shards:
            high, best = middle, places
        else:
            low = middle
    return best
