"""A count-min sketch that tells which values occur only once."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame

_BLOCK = 1 << 16
_FACTORS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


class Sketch(NamedTuple):
    """Two lines of cells that count up to two."""

    lines: Broadcast

    def once(self, digests: np.ndarray) -> np.ndarray:
        """Where a digest certainly occurred once. Estimates are never too low, so only repeats can be claimed wrongly."""
        first, second = self.lines.value
        width = len(first)
        return np.minimum(first[cells(digests, 0, width)], second[cells(digests, 1, width)]) == 1


def cells(digests: np.ndarray, line: int, width: int) -> np.ndarray:
    """The cell of each 64-bit digest in one line; ``width`` is a power of two."""
    mixed = digests.astype(np.int64).view(np.uint64) * _FACTORS[line]
    return (mixed >> np.uint64(65 - width.bit_length())).astype(np.int64)


def count_min(values: DataFrame, expected: int, most_cells: int = 1 << 24) -> Sketch:
    """Sketch of ``values`` (digest bigint, uses int), broadcast to all tasks.

    A line has about eight cells for each expected value, at most ``most_cells``
    bytes; with more values than that, fewer are known to occur once.
    """
    width = _BLOCK
    while width < min(most_cells, 8 * expected):
        width *= 2

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(2 * width, np.uint8)
        for batch in batches:
            for line in 0, 1:
                at = cells(batch["digest"].to_numpy(), line, width) + line * width
                at, group = np.unique(at, return_inverse=True)
                counts[at] = np.minimum(counts[at] + np.bincount(group, batch["uses"], len(at)), 2)
        blocks = counts.reshape(-1, _BLOCK)
        used = np.flatnonzero(blocks.any(axis=1))
        yield pd.DataFrame({"block": used, "cells": [blocks[n].tobytes() for n in used]})

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        merged: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch["block"], batch["cells"], strict=True):
                merged[block] = np.minimum(merged.get(block, 0) + np.frombuffer(counts, np.uint8), 2)
        yield pd.DataFrame({"block": list(merged), "cells": [counts.tobytes() for counts in merged.values()]})

    schema = "block bigint, cells binary"
    blocks = values.select("digest", "uses").mapInPandas(count, schema).repartition("block").mapInPandas(merge, schema)
    lines = np.zeros((2 * width // _BLOCK, _BLOCK), np.uint8)
    for block, counts in blocks.toLocalIterator():
        lines[block] = np.frombuffer(counts, np.uint8)
    return Sketch(values.sparkSession.sparkContext.broadcast(lines.reshape(2, width)))
