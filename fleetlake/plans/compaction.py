"""Fewer, larger files for tables that grow by many small appends."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.plans.catalog import location_of, partition_clause, show_partition
from fleetlake.session import checkpointed

TARGET_BYTES = 512 << 20


def partition_files(spark: SparkSession, table: str, keys: tuple[str, ...]) -> DataFrame:
    """Rows, data files and bytes of each partition that readers of ``table`` see.

    Reads no column of the table, only what its files say about themselves.
    """
    spark.catalog.refreshTable(table)
    files = spark.table(table).select(*keys, "_metadata.file_path", "_metadata.file_size")
    files = files.groupBy(*keys, "file_path", "file_size").agg(F.count(F.lit(1)).alias("rows"))
    return files.groupBy(*keys).agg(
        F.sum("rows").alias("row_count"), F.count(F.lit(1)).alias("files"), F.sum("file_size").alias("bytes")
    )


def _same_partition(a: DataFrame, b: DataFrame, keys: tuple[str, ...]) -> Column:
    return reduce(Column.__and__, [a[k].eqNullSafe(b[k]) for k in keys])


def compact_partitions(
    spark: SparkSession, table: str, keys: tuple[str, ...], target_bytes: int = TARGET_BYTES
) -> DataFrame:
    """Merge the small files of a partitioned Parquet table; one row per partition with its files before and after.

    A partition of up to ``target_bytes`` gets one file, a larger one files of
    about that size; partitions that have them already stay as they are. The
    merged files go to a new folder, to which each partition then switches in one
    step: readers see every row once throughout, and a run that stops midway
    leaves each partition with its old files or its new ones. Old files stay for
    readers that started earlier, until storage expires them. Nothing else may
    write to the table during the run.
    """
    before = checkpointed(partition_files(spark, table, keys))
    full = F.col("bytes") / F.lit(target_bytes)
    many = F.when(full <= 1, F.col("files") > 1).otherwise(F.col("files") > 2 * full)
    # Rounded, so that merged files that come out somewhat smaller are not merged again.
    merged = before.where(many).select(*keys, F.greatest(F.lit(1), F.round(full)).cast("int").alias("parts")).collect()
    if merged:
        folder = f"{location_of(spark, table)}/_merged/{uuid.uuid4().hex}"
        _write_merged(spark, table, keys, merged, folder)
        for number, row in enumerate(merged):
            show_partition(spark, table, partition_clause({k: row[k] for k in keys}), f"{folder}/_number={number}")
    after = partition_files(spark, table, keys)
    return before.join(after, _same_partition(before, after, keys)).select(
        *[before[k] for k in keys], before.row_count, before.files.alias("files_before"), after.files.alias("files_after")
    )


def _write_merged(spark: SparkSession, table: str, keys: tuple[str, ...], merged: list, folder: str) -> None:
    """Write the partitions in ``merged`` to one folder each, numbered in their order; one task writes one file."""
    first_task, plan = 0, []
    for number, row in enumerate(merged):
        plan.append((*[row[k] for k in keys], number, row.parts, first_task))
        first_task += row.parts
    types = dict(spark.table(table).dtypes)
    schema = ", ".join(f"`{k}` {types[k]}" for k in keys) + ", _number int, _parts int, _first int"
    # One row per partition, as the catalog itself holds.
    tasks = F.broadcast(spark.createDataFrame(plan, schema))
    values = {row[keys[0]] for row in merged}
    chosen = F.col(keys[0]).isin([v for v in values if v is not None])
    if None in values:
        chosen = F.coalesce(chosen, F.lit(True))
    rows = spark.table(table).where(chosen).select("*", F.col("_metadata.row_index").alias("_row"))
    columns = [rows[c] for c in rows.columns if c not in (*keys, "_row")]
    task = (tasks["_first"] + F.pmod(rows["_row"], tasks["_parts"])).cast("int")
    placed = rows.join(tasks, _same_partition(rows, tasks, keys)).select(*columns, "_number", task.alias("_task"))
    placed.repartitionById(first_task, "_task").drop("_task").write.partitionBy("_number").parquet(folder)
