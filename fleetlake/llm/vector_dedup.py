"""Near-duplicate vectors by an index of nearest pivots.

A vector is described by the set of its nearest reference points (pivots).
Similar vectors are near to much the same ones, so an inverted list for every pair of
pivots holds the vectors that have both among their nearest ones. Two vectors
that share at least two pivots meet in a list, where their cosine is verified.

A list of any length is cut into blocks, and each task compares two blocks of a
list by one matrix product. It returns counts and a few links instead of pairs,
so a large group of near copies costs arithmetic, not rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.components import connected_components
from fleetlake.session import checkpointed

BLOCK = 512


def choose_pivots(vectors: DataFrame, pivots: int, apart: float = 0.6) -> np.ndarray:
    """Up to ``pivots`` unit vectors from a sample of four times as many, none closer than ``apart`` to another.

    A cluster would otherwise bring several pivots, whose order among its
    members is chance. Vectors that all point much the same way have none that
    far apart: the first two are taken, which every vector is near to, so that
    all pairs are compared.
    """
    sample = vectors.orderBy(F.xxhash64("id"), "id").select("vector").limit(4 * pivots).collect()
    width = max((len(r.vector) for r in sample), default=1)
    units = np.zeros((len(sample), width))
    for unit, row in zip(units, sample, strict=True):
        unit[: len(row.vector)] = row.vector
        unit /= np.linalg.norm(unit)
    chosen: list[np.ndarray] = []
    for unit in units:
        if len(chosen) < pivots and (not chosen or np.max(np.array(chosen) @ unit) < apart):
            chosen.append(unit)
    if len(chosen) < 2:
        chosen = list(units[:2])
    return np.array(chosen).reshape(-1, width)


def _nearest(pivots: np.ndarray, prefix: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            near = []
            for vector in rows["vector"]:
                size = min(len(vector), pivots.shape[1])
                near.append(np.sort(np.argsort(-(pivots[:, :size] @ np.asarray(vector[:size], float)), kind="stable")[:prefix]))
            yield rows.assign(near=near)

    return run


def complete_groups(batches: Iterator[pd.DataFrame], by: list[str]) -> Iterator[pd.DataFrame]:
    """The groups of rows that agree in ``by``, from batches sorted by it."""
    held: list[pd.DataFrame] = []
    for rows in batches:
        if rows.empty:
            continue
        edges = np.flatnonzero((rows[by] != rows[by].shift()).any(axis=1).to_numpy())
        if held and (rows[by].iloc[0] == held[0][by].iloc[0]).all():
            edges = edges[1:]
        parts = np.split(np.arange(len(rows)), edges)
        if len(parts[0]):
            held.append(rows.iloc[parts[0]])
        for part in parts[1:]:
            if held:
                yield pd.concat(held)
            held = [rows.iloc[part]]
    if held:
        yield pd.concat(held)


def _compare(min_cosine: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in complete_groups(batches, ["list", "low", "high"]):
            rows = rows.sort_values("id")
            units = np.array(rows["vector"].to_list(), float)
            units /= np.linalg.norm(units, axis=1, keepdims=True)
            linked = units @ units.T >= min_cosine
            np.fill_diagonal(linked, False)
            if rows["low"].iloc[0] != rows["high"].iloc[0]:
                block = rows["block"].to_numpy()
                linked &= block[:, None] != block[None, :]
            if linked.any():
                linked &= _meet_here_first(rows)
                yield _summary(rows["id"].to_numpy(), linked)

    return run


def _meet_here_first(rows: pd.DataFrame) -> np.ndarray:
    """Whether this list's pivots are the two smallest that both vectors have, so each pair counts in one list."""
    first, second = rows["first"].iloc[0], rows["second"].iloc[0]
    near = np.array(rows["near"].to_list())
    earlier = np.where((near < second) & (near != first), near, -1)
    known = np.unique(earlier[earlier >= 0])
    has = (earlier[:, :, None] == known).any(axis=1).astype(np.float32)
    return has @ has.T == 0


def _summary(ids: np.ndarray, linked: np.ndarray) -> pd.DataFrame:
    """Per vector its number of links, and the smallest vector that they reach inside this comparison."""
    label = np.arange(len(ids))
    while True:
        least = np.minimum(label, np.where(linked, label[None, :], len(ids)).min(axis=1))
        if (least == label).all():
            break
        label = least
    some = linked.any(axis=1)
    return pd.DataFrame({"id": ids[some], "links": linked.sum(axis=1)[some], "hub": ids[label[some]]})


def vector_duplicates(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    min_cosine: float = 0.93,
    pivots: int = 1024,
    prefix: int = 6,
) -> DataFrame:
    """One row per row of ``vectors``: its links and the group they form.

    Two vectors of equal, non-null ``label`` and equal length are linked if they
    share two of their ``prefix`` nearest pivots and their cosine, in double
    precision, is at least ``min_cosine``. Vectors that are null, empty, zero or
    hold null or non-finite values, and those with a null ``key``, have no
    links. Columns: ``key``, n_links, component_id (the smallest key reached),
    kept (it is the vector's own).
    """
    value = F.col("vector")
    fine = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (
        vectors.select(F.col(key).alias("id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector"))
        .where(F.col("id").isNotNull() & F.col("label").isNotNull() & fine & F.exists(value, lambda x: x != 0))
    )
    kind = usable.schema["id"].dataType.simpleString()
    points = choose_pivots(usable, pivots)
    group = F.xxhash64("label", F.size("vector")).alias("group")
    described = checkpointed(
        usable.select("id", group, "vector").mapInPandas(
            _nearest(points, prefix), f"id {kind}, group bigint, vector array<double>, near array<int>"
        )
    )
    pairs = [F.struct(F.col("near")[a].alias("first"), F.col("near")[b].alias("second")) for a, b in combinations(range(min(prefix, len(points))), 2)]
    none = F.expr("array()").cast("array<struct<first:int,second:int>>")
    entries = described.select("id", "group", F.explode(F.array(*pairs) if pairs else none).alias("pivots"))
    entries = entries.select("id", "pivots.*", F.xxhash64("group", "pivots").alias("list"))
    counts = entries.groupBy("list").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK)
    placed = (
        entries.join(counts, "list")
        .withColumn("block", F.pmod(F.xxhash64("id"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)))
        .select("id", "list", "first", "second", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    found = checkpointed(
        placed.join(described.select("id", "vector", "near"), "id")
        .repartition("list", "low", "high")
        .sortWithinPartitions("list", "low", "high")
        .mapInPandas(_compare(min_cosine), f"id {kind}, links bigint, hub {kind}")
    )
    links = found.groupBy("id").agg(F.sum("links").alias("n_links"))
    groups = connected_components(found.select(F.col("id").alias("src"), F.col("hub").alias("dst")))
    component = F.coalesce("component", "id")
    return (
        vectors.select(F.col(key).alias("id"))
        .join(links, "id", "left")
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select(
            F.col("id").alias(key),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component.alias("component_id"),
            F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
        )
    )
