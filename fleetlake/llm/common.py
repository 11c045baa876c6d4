"""Column expressions and small steps that several text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Words are runs of anything but ASCII white space.
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def text_of(column: str = "text") -> Column:
    """The text, where null counts as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def word_count(column: str = "text") -> Column:
    return F.regexp_count(text_of(column), F.lit(WORD)).cast("bigint")


def shuffle_width(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def numbered(rows: DataFrame, key: str, order: str, name: str) -> DataFrame:
    """Add ``name``: a gapless number from 0 within each ``key``, however many rows a key has.

    A key's rows are dealt by hash over cells that are numbered separately;
    each cell then starts where the one before it ends.
    """
    rows = rows.withColumn("_cell", F.pmod(F.xxhash64(order), F.lit(4 * shuffle_width(rows))))
    counts = rows.groupBy(key, "_cell").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(key).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(key, "_cell", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy(key, "_cell").orderBy(order)) - 1
    return (
        rows.withColumn("_within", within)
        .join(starts, [key, "_cell"])
        .withColumn(name, F.col("_start") + F.col("_within"))
        .drop("_cell", "_start", "_within")
    )


def without(docs: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The documents whose ``key`` is not among ``ids``, with the columns of ``docs``.

    A ``key`` that is null or repeats can't tell rows apart: number them first.
    """
    return docs.join(ids.select(F.col(key)), key, "left_anti").select(*docs.columns)
