"""Near-duplicate texts by SimHash, with links found by meeting in the middle.

Two fingerprints that differ in at most 2r bits have a value between them that
is within r bits of both. So every distinct fingerprint emits all values in its
ball of radius r, and fingerprints that meet at a value are linked. For r = 1 a
value is reached from at most 65 fingerprints, one per flipped bit and itself:
a 64-bit mask and a flag record all of them, whatever the number of documents,
and the shuffle combines them like any sum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.common import shuffle_width, without
from fleetlake.operators.components import connected_components
from fleetlake.session import checkpointed

MAX_BITS = 2
_BLOCK = 1 << 15


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash over the text's word shingles: a bit is set if more than half of their hashes set it.

    ASCII letters count as lower case. A text of fewer words is one shingle;
    one without words, or null, has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    reach = min(shingle, len(words)) - 1
    spans = list(zip(starts[: len(words) - reach].tolist(), ends[reach:].tolist(), strict=True))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(spans), _BLOCK):
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], 42) for a, b in spans[at : at + _BLOCK]], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(spans)).tobytes(), "big")


def _fingerprints(shingle: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            prints = np.array([fingerprint(t, shingle) for t in rows["text"]], np.uint64).view(np.int64)
            yield pd.DataFrame({"id": rows["id"], "print": prints})

    return run


def simhash_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """One row per row of ``docs``: its fingerprint and the smallest ``key`` it reaches by links.

    Fingerprints are linked when they differ in at most two bits; equal ones
    always are, those of empty texts included. Columns: ``key``, fingerprint
    (16 hex digits), component_id.
    """
    id_type = docs.schema[key].dataType.simpleString()
    rows = checkpointed(
        docs.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInPandas(
            _fingerprints(shingle), f"id {id_type}, print bigint"
        )
    )
    prints = rows.groupBy("print").agg(F.min("id").alias("first_id"))
    groups = connected_components(near_prints(prints)).withColumnRenamed("node", "print")
    groups = prints.join(groups, "print", "left").withColumn("component", F.coalesce("component", "print"))
    firsts = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    reached = groups.join(firsts, "component").select("print", "component_id")
    return rows.join(reached, "print").select(
        F.col("id").alias(key), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_prints(prints: DataFrame) -> DataFrame:
    """Links (src, dst) that join all distinct ``print`` values at most two bits apart.

    All values that meet are within two bits of each other, so linking each to
    the least of them loses no connection.
    """
    bit = lambda i: F.expr(f"shiftleft(1L, {i})")
    flips = F.array(F.lit(0).cast("bigint"), *[bit(i) for i in range(64)])
    met = (
        # By a hash of its own: Spark drops a second shuffle on the same column and joins small partitions.
        prints.repartition(shuffle_width(prints), F.xxhash64("print"))
        .select("print", F.explode(flips).alias("flip"))
        .groupBy(F.col("print").bitwiseXOR(F.col("flip")).alias("value"))
        .agg(F.bit_or("flip").alias("flips"), F.max(F.col("flip") == 0).alias("itself"))
        .where((F.bit_count("flips") + F.col("itself").cast("int")) > 1)
    )
    flipped = F.filter(flips, lambda f: ((f != 0) & (F.col("flips").bitwiseAND(f) != 0)) | ((f == 0) & F.col("itself")))
    members = F.transform(flipped, lambda f: F.col("value").bitwiseXOR(f))
    return (
        met.select(members.alias("members"))
        .select(F.explode("members").alias("src"), F.array_min("members").alias("dst"))
        .where((F.col("src") != F.col("dst")) & (F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= MAX_BITS))
        .distinct()
    )


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates, that of the smallest ``key``."""
    found = simhash_duplicates(docs, key, text)
    return without(docs, found.where(F.col(key) != F.col("component_id")), key)
