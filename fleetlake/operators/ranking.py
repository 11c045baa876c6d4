"""Exact top-k per group without sorting a whole group in one task.

Rows are first ranked inside (group, salt) sub-groups, where the salt is a
hash of the columns that identify a row within its group, and only each
sub-group's best ``k`` survive. The final ranking then sees at most
``spread * k`` candidates per group. Because every global top-k row is also
in the top k of its own sub-group, the result equals a direct ranking,
provided the ordering is total (it ends with the row's identifying columns).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SPREAD = 32


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    identity_cols: list[str],
    k: int,
    rank_col: str = "rank",
    spread: int = DEFAULT_SPREAD,
) -> DataFrame:
    """Rows ranked 1..k (no gaps, no shared ranks) within each group by ``order``."""
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in identity_cols]), F.lit(spread))
    local = Window.partitionBy(*[F.col(c) for c in group_cols], F.col("_salt")).orderBy(*order)
    candidates = (
        df.withColumn("_salt", salt)
        .withColumn("_local_rank", F.row_number().over(local))
        .where(F.col("_local_rank") <= k)
        .drop("_salt", "_local_rank")
    )
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return candidates.withColumn(rank_col, F.row_number().over(final).cast("int")).where(F.col(rank_col) <= k)
