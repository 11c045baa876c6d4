"""Repeated passages by a sparse suffix array.

Only suffixes at places that the words themselves select are kept: the place of the
lowest key among ``min_words`` words, where a key hashes ``KEY`` words. Equal windows
of ``min_words`` words have the same lowest key, and neighbouring windows mostly share
one, so each kept suffix stands for a stretch of windows around its place.

The suffixes are sorted by key and stretch, and each is compared with its neighbours.
One whose whole stretch equals the one before is a repeat as it stands. Where only the
keys agree, the match is extended to the left and right: each window of the two
stretches is compared by its own digest. A match counts only towards an earlier place,
so no text loses its last copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.session import checkpointed

KEY = 12
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_FEW = 64


def word_hashes(text: str) -> np.ndarray:
    words = text.encode("utf-8", "surrogatepass").split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _combined(hashes: np.ndarray, offsets: list[int]) -> np.ndarray:
    """For each place one hash of those at ``offsets`` from it, the last of which is the largest."""
    size = max(0, len(hashes) - offsets[-1])
    out = np.zeros(size, np.uint64)
    for offset in offsets:
        out = out * _FACTOR + hashes[offset : offset + size]
    return out ^ (out >> np.uint64(32))


def text_windows(text: str | None, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """For the window from each place on, the lowest key in it and a digest of its words."""
    keys, span = _combined(word_hashes(text or ""), list(range(KEY))), min_words - KEY + 1
    if len(keys) < span:
        return keys[:0], keys[:0]
    low, covered = keys, 1
    while covered < span:  # double the part of each window that is covered
        step = min(covered, span - covered)
        low = np.minimum(low[step:], low[:-step])
        covered += step
    return low, _combined(keys, [*range(0, min_words - KEY, KEY), min_words - KEY])


def _slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), _FEW):
            yield batch.iloc[at : at + _FEW]


def _periodic(windows: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """For the stretch from each edge on, whether a window in it occurred before in the text."""
    order = np.argsort(windows, kind="stable")
    again = np.zeros(len(windows), bool)
    again[order[1:]] = windows[order[1:]] == windows[order[:-1]]
    return np.logical_or.reduceat(again, edges)


def _suffixes(min_words: int):
    """One row per kept suffix: its key, a digest of its stretch, the stretch's first window and number of windows.

    ``periodic`` tells that a window may repeat within the stretch.
    """

    def suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _slices(batches):
            sizes, found = [], []
            for text in rows["text"]:
                low, windows = text_windows(text, min_words)
                edges = np.flatnonzero(np.diff(low, prepend=~low[:1]))
                sizes.append(len(edges))
                if len(edges):
                    counts = np.diff(edges, append=len(low))
                    weights = 2 * (np.arange(len(low)) - edges.repeat(counts)) + 1
                    stretches = np.add.reduceat(windows * weights.astype(np.uint64), edges).view(np.int64)
                    found.append((low[edges].view(np.int64), stretches, edges, counts, _periodic(windows, edges)))
            if found:
                columns = dict(zip(("key", "stretch", "start", "windows", "periodic"), map(np.concatenate, zip(*found)), strict=True))
                yield pd.DataFrame({"id": rows["id"].repeat(sizes).to_numpy(), **columns})

    return suffixes


def _compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sorted suffixes compared with their neighbours.

    A suffix whose stretch equals the one before gets the document where that
    stretch came first. The first suffix of a stretch is returned without one if
    it needs extending: a neighbour has its key, it may repeat itself, or its
    neighbour lies in another partition.
    """
    last, given = None, False
    for rows in batches:
        at_edge = last is None
        rows = rows if at_edge else pd.concat([last, rows], ignore_index=True)
        key, stretch = rows["key"].to_numpy(), rows["stretch"].to_numpy()
        new = np.ones(len(rows), bool)
        new[1:] = (key[1:] != key[:-1]) | (stretch[1:] != stretch[:-1])
        firsts = np.flatnonzero(new)
        first = firsts[np.cumsum(new) - 1]
        same = key[firsts][1:] == key[firsts][:-1]
        extend = rows["periodic"].to_numpy()[firsts]
        extend[1:] |= same
        extend[:-1] |= same
        extend[0] = at_edge or (extend[0] and not given)
        given = bool(extend[-1]) or (len(firsts) == 1 and given)
        last = rows.iloc[firsts[-1:]]
        ids, starts = rows["id"].to_numpy(), rows["start"].to_numpy()
        repeats = ~new & ((ids != ids[first]) | (starts != starts[first]))
        result = rows[["id", "start", "windows"]].assign(first_id=rows["id"].iloc[first].where(repeats, None).to_numpy())
        repeats[firsts[extend]] = True
        yield result[repeats]
    if last is not None and not given:
        yield last[["id", "start", "windows"]].assign(first_id=None)


def _extended(min_words: int):
    """The windows of the stretches named for each text."""

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _slices(batches):
            sizes, starts, digests = [], [], []
            for text, stretches in zip(rows["text"], rows["stretches"], strict=True):
                found = text_windows(text, min_words)[1]
                at = np.concatenate([np.arange(s["start"], s["start"] + s["windows"]) for s in stretches])
                at = at[at < len(found)]  # a key that repeats may name stretches of another text
                sizes.append(len(at))
                starts.append(at)
                digests.append(found[at].view(np.int64))
            ids = rows["id"].repeat(sizes).to_numpy()
            yield pd.DataFrame({"id": ids, "start": np.concatenate(starts), "digest": np.concatenate(digests)})

    return windows


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 50) -> DataFrame:
    """One row per passage of ``docs`` whose windows of ``min_words`` words all appear earlier.

    Earlier means in a document of smaller ``key``, or before in the same one.
    Null, empty and shorter texts have none, nor do rows with a null ``key``;
    rows that repeat a key and text count once. Columns: ``key``, start_word,
    end_word (numbered from 0, end exclusive), n_words, first_id (the smallest
    document that part of it was matched with).
    """
    kind = docs.schema[key].dataType.simpleString()
    plain = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("id"), F.col(text).alias("text"))
    schema = f"id {kind}, key bigint, stretch bigint, start int, windows int, periodic boolean"
    order = ["key", "stretch", "id", "start"]
    # Ranges over all four columns also cut a stretch that many documents have.
    suffixes = plain.mapInPandas(_suffixes(min_words), schema).repartitionByRange(*order).sortWithinPartitions(*order)
    compared = checkpointed(suffixes.mapInPandas(_compared, f"id {kind}, start int, windows int, first_id {kind}"))
    whole = compared.where("first_id is not null")
    whole = whole.select("id", "start", (F.col("start") + F.col("windows") + min_words - 1).alias("end"), "first_id")
    named = compared.where("first_id is null").groupBy("id").agg(F.collect_list(F.struct("start", "windows")).alias("stretches"))
    windows = plain.join(named, "id").mapInPandas(_extended(min_words), f"id {kind}, start int, digest bigint")
    return _united(whole.unionByName(_later(checkpointed(windows), min_words))).withColumnRenamed("id", key)


def _later(windows: DataFrame, min_words: int) -> DataFrame:
    """The windows that have an earlier place, with the document of the first one."""
    place = F.struct("id", "start")
    firsts = windows.groupBy("digest").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    # Stored apart from the join, so that adaptive execution can split a window that many documents have.
    firsts = checkpointed(firsts.select("digest", F.col("first.id").alias("first_id"), F.col("first.start").alias("first_start")))
    repeats = windows.join(firsts, "digest").where(place != F.struct("first_id", "first_start"))
    return repeats.select("id", "start", (F.col("start") + min_words).alias("end"), "first_id")


def _united(spans: DataFrame) -> DataFrame:
    """Overlapping stretches of a document as one passage."""
    earlier = Window.partitionBy("id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, 0)
    return (
        spans.distinct()
        .withColumn("new", F.coalesce(F.col("start") > F.max("end").over(earlier), F.lit(True)).cast("int"))
        .withColumn("passage", F.sum("new").over(so_far))
        .groupBy("id", "passage")
        .agg(F.min("start").alias("start_word"), F.max("end").alias("end_word"), F.min("first_id").alias("first_id"))
        .select("id", "start_word", "end_word", (F.col("end_word") - F.col("start_word")).alias("n_words"), "first_id")
    )
