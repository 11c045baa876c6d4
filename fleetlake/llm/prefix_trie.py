"""Prefix trie of conversations: which openings do conversations share, and what would sharing them save?

Most prefixes belong to one conversation. A count-min sketch of all prefix digests
finds them first: its estimates are never too low, so an estimate of one proves
that a prefix, and with it the rest of its conversation, occurs once. Those tails
are nodes of their own and stay where they are. Only the other prefixes are
shuffled and grouped exactly. The sketch has a fixed largest size; beyond it more
prefixes are grouped, and the result is the same.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.sketch import Sketch, count_min
from fleetlake.session import checkpointed

_PIECE = 10_000


def prefix_trie(
    turns: DataFrame, ids: DataFrame, key: str = "conv_id", most_cells: int = 1 << 24
) -> tuple[DataFrame, DataFrame]:
    """The trie's nodes, and which conversation ends at which shared node.

    ``turns`` has ``key``, turn, role and text; ``ids`` names all conversations,
    those without turns too. Turns are ordered by number, null first, and equal
    numbers by content; null roles and texts count as empty; rows with a null
    ``key`` are left out. A node stands for a sequence of turns that some
    conversation starts with, the empty one included. It is known by its depth and
    the smallest conversation that starts so.

    Nodes: conv_id, depth, parent_conv_id, n_convs, n_ends (conversations that end
    here), n_children, n_leaves, saved_tokens (characters that repeat in its
    subtree). Ends: conv_id and depth of the node, member.
    """
    rows = _prefixes(turns, ids, key)
    sketch = count_min(rows.select(F.col("a").alias("digest"), F.lit(1).alias("uses")), rows.count(), most_cells)
    screened = rows.mapInPandas(_tails(sketch), rows.schema.simpleString()[7:-1] + ", tail boolean, head boolean")
    shared = screened.where(~F.col("tail"))
    goes_on = F.col("last") > F.col("depth")
    groups = shared.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("node"), F.max(goes_on).alias("inner"))
    # Stored apart from its grouping, so that adaptive execution can split an opening that many conversations have.
    groups = checkpointed(groups.where("n > 1"))
    members = shared.join(groups, ["a", "b"], "left").select(
        "a", "b", "id", "depth", "last", "size", F.coalesce("n", F.lit(1)).alias("n"),
        F.coalesce("node", "id").alias("node"), F.coalesce("inner", goes_on).alias("inner"),
    )
    members = checkpointed(_own_parts(members))
    nodes = members.groupBy("a", "b").agg(
        F.min("node").alias("conv_id"),
        F.min("depth").alias("depth"),
        F.min("parent").alias("parent_conv_id"),
        F.count(F.lit(1)).alias("n_convs"),
        F.count_if(~goes_on).alias("n_ends"),
        *(F.sum(name).cast("bigint").alias(name) for name in ("n_children", "n_leaves", "saved_tokens")),
    )
    tails = screened.where(F.col("tail") & (~F.col("head") | (F.col("depth") == 0)))
    tails = tails.select("id", "depth", F.when(F.col("depth") > 0, F.col("id")).alias("parent"), "last")
    heads = members.where(F.col("leaves_shared") & goes_on).select("id", F.col("depth") + 1, F.col("node"), "last")
    single = tails.union(heads).select(
        F.col("id").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), F.lit(1).alias("n_convs"),
        (~goes_on).cast("int").alias("n_ends"), goes_on.cast("int").alias("n_children"), F.lit(1).alias("n_leaves"),
        F.lit(0).alias("saved_tokens"),
    )
    ends = members.where(~goes_on).select(F.col("node").alias("conv_id"), "depth", F.col("id").alias("member"))
    return nodes.drop("a", "b").unionByName(single), ends


def _prefixes(turns: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """One row per conversation and depth: two digests of the turns so far, and the length of the last text."""
    content = [F.coalesce(name, F.lit("")) for name in ("role", "text")]
    rows = turns.select(
        F.col(key).alias("id"), F.lit(1).alias("is_turn"), "turn", F.char_length(content[1]).alias("size"),
        F.xxhash64(F.lit(1), *content).alias("x"), F.xxhash64(F.lit(2), *content).alias("y"),
    )
    starts = ids.select(F.col(key).alias("id")).distinct().select("id", *(F.lit(0).alias(c) for c in rows.columns[1:]))
    ordered = Window.partitionBy("id").orderBy("is_turn", F.col("turn").asc_nulls_first(), "x", "y")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, 0)
    digest = lambda seed: F.bit_xor(F.when(F.col("is_turn") == 1, F.xxhash64(F.lit(seed), "depth", "x", "y")).otherwise(0)).over(so_far)
    rows = rows.union(starts).where("id is not null").withColumn("depth", F.row_number().over(ordered) - 1)
    last = F.count(F.lit(1)).over(Window.partitionBy("id")) - 1
    return checkpointed(rows.select("id", "depth", last.alias("last"), digest(3).alias("a"), digest(4).alias("b"), "size"))


def _own_parts(members: DataFrame) -> DataFrame:
    """What each conversation adds to the nodes it passes, so that a node's totals are plain sums.

    A node's children, leaves and repeated characters each belong to one
    conversation, the smallest that has them.
    """
    whole = Window.partitionBy("id")
    path = whole.orderBy("depth")
    is_first, goes_on = F.col("node") == F.col("id"), F.col("last") > F.col("depth")
    saved = F.when(is_first, (F.col("n") - 1) * F.col("size")).otherwise(0)
    above = F.coalesce(F.sum("own_saved").over(path.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    leaf = F.when(F.col("leaves_shared"), goes_on | (is_first & ~F.col("inner")))
    return (
        members.withColumn("own_saved", saved)
        .withColumn("parent", F.lag("node").over(path))
        .withColumn("leaves_shared", F.lead("id").over(path).isNull())
        .withColumn("n_children", F.coalesce(F.lead(is_first).over(path), goes_on).cast("int"))
        .withColumn("n_leaves", F.max(leaf).over(whole).cast("int"))
        .withColumn("saved_tokens", F.sum("own_saved").over(whole) - above)
        .select("a", "b", "id", "depth", "last", "node", "parent", "leaves_shared", "n_children", "n_leaves", "saved_tokens")
    )


def _tails(sketch: Sketch):
    """Mark each conversation's rows from the first prefix that occurs once; that one is the tail's head.

    Rows come as they were stored: conversation by conversation, from the root down.
    """

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before, in_tail = None, False
        for batch in batches:
            if not len(batch):
                continue
            once = sketch.once(batch["a"].to_numpy())
            ids = batch["id"].to_numpy()
            new = np.append(ids[0] != before, ids[1:] != ids[:-1])
            goes_on = in_tail and not new[0]
            once[0] |= goes_on
            place = np.arange(len(batch))
            start = np.maximum.accumulate(np.where(new, place, 0))
            tail = np.maximum.accumulate(np.where(once, place, -1)) >= start
            head = tail & (new | ~np.append(goes_on, tail[:-1]))
            before, in_tail = ids[-1], tail[-1]
            yield batch.assign(tail=tail, head=head)

    return mark


def member_digests(ends: DataFrame) -> DataFrame:
    """(conv_id, depth, ends_sha256): SHA-256 of each node's ending members, ascending and joined by commas.

    Members are joined piece by piece in sorted order, so that one node's list can
    lie in many tasks; only the pieces of a node come together, as a stream.
    """
    node = ["conv_id", "depth"]

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.assign(piece=np.arange(len(batch)) // _PIECE)
            found = batch.groupby([*node, "piece"], sort=False)["member"]
            yield found.agg(first="min", members=lambda ids: ",".join(map(str, ids))).reset_index()[[*node, "first", "members"]]

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = (row for batch in batches for row in batch.itertuples(index=False))
        for (conv_id, depth), parts in groupby(pieces, lambda row: (row.conv_id, row.depth)):
            state = hashlib.sha256()
            for n, part in enumerate(parts):
                state.update(("," * (n > 0) + part.members).encode())
            yield pd.DataFrame({"conv_id": [conv_id], "depth": [depth], "ends_sha256": [state.hexdigest()]})

    pieces = ends.orderBy(*node, "member").mapInPandas(join, "conv_id bigint, depth int, first bigint, members string")
    pieces = pieces.repartition(*node).sortWithinPartitions(*node, "first")
    return pieces.mapInPandas(digest, "conv_id bigint, depth int, ends_sha256 string")


def trie_report(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """The nodes of ``prefix_trie`` with a digest of the conversations that end at each."""
    nodes, ends = prefix_trie(turns, ids)
    own = F.when(F.col("n_ends") == 0, F.lit("")).when(F.col("n_convs") == 1, F.col("conv_id").cast("string"))
    several = nodes.where("n_ends > 0 and n_convs > 1").join(member_digests(ends), ["conv_id", "depth"])
    few = nodes.where("n_ends = 0 or n_convs = 1").withColumn("ends_sha256", F.sha2(own.cast("binary"), 256))
    return few.unionByName(several).select(
        *(F.col(c).cast("bigint").alias(c) for c in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")),
        "ends_sha256",
    )
