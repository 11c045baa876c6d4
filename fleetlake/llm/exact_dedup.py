"""Exact duplicate removal by merging sorted runs of text digests in a tree.

Every partition sorts its digests into a run that names each digest once, with
its smallest document. Runs then merge in rounds. In round k, ``fan_in``
partitions that differ in the k-th digit of their number exchange runs: each
receives the digests whose own k-th digit is its own. After the last round a
partition holds every digest of its range, merged from all partitions. As each
run holds a digest once, a partition receives at most ``fan_in`` entries of a
digest a round (in the first, one from each run it reads), however many copies
a text has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.common import SPACE, shuffle_width, text_of, without
from fleetlake.session import checkpointed


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", fan_in: int = 16) -> DataFrame:
    """One row per row of ``docs``: its text's digest, group size and the document that stays.

    Texts are equal when they are identical after each run of white space
    becomes one space; that is verified by SHA-256 of the whole text together
    with its length. Null and empty texts are equal. The smallest ``key`` stays
    (null only if no other has the text); of rows that repeat a key and text,
    one is kept. Columns: ``key``, keep_id, group_size, kept, text_sha256.
    """
    plain = F.regexp_replace(text_of(text), SPACE, " ")
    rows = checkpointed(
        docs.select(
            F.col(key).alias("id"),
            F.monotonically_increasing_id().alias("row"),
            F.unhex(F.sha2(plain, 256)).alias("digest"),
            F.octet_length(plain).cast("bigint").alias("bytes"),
        )
    )
    groups = _merge_tree(rows, fan_in).where("copies > 1")
    groups = groups.select("digest", "bytes", F.col("id").alias("first_id"), F.col("row").alias("first_row"), "copies")
    copied = F.col("copies").isNotNull()
    return rows.join(groups, ["digest", "bytes"], "left").select(
        F.col("id").alias(key),
        F.when(copied, F.col("first_id")).otherwise(F.col("id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("bigint").alias("group_size"),
        F.coalesce(F.col("row") == F.col("first_row"), F.lit(True)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the documents whose text a document with a smaller ``key`` has."""
    found = exact_duplicates(docs, key, text)
    return without(docs, found.where(~F.col("kept") & (F.col(key) != F.col("keep_id"))), key)


def _merge_tree(rows: DataFrame, fan_in: int) -> DataFrame:
    rounds, width = 1, shuffle_width(rows)
    while fan_in**rounds < width:
        rounds += 1
    radix = max(2, int(np.ceil(width ** (1 / rounds))))
    nodes = radix**rounds
    home = F.pmod(F.xxhash64("digest"), F.lit(nodes))
    runs = rows.select("digest", "bytes", "id", "row", F.lit(1).cast("bigint").alias("copies"))
    schema = runs.schema
    runs = _merged(runs, schema)
    for k in range(rounds):
        at, digit = F.pmod(F.spark_partition_id(), F.lit(nodes)), radix**k
        of = lambda number: F.floor(number / digit) % radix
        runs = _merged(runs.repartitionById(nodes, (at + (of(home) - of(at)) * digit).cast("int")), schema)
    return runs


def _merged(runs: DataFrame, schema) -> DataFrame:
    order = [F.col("digest"), F.col("bytes"), F.col("id").asc_nulls_last(), F.col("row")]
    return runs.sortWithinPartitions(*order).mapInArrow(_merge_equal, schema)


def _merge_equal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace neighbours of equal digest and length by the first, with all their copies."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
        if not len(table):
            continue
        new = np.ones(len(table), bool)
        new[1:] = False
        for name in ("digest", "bytes"):
            values = table[name].combine_chunks()
            new[1:] |= pc.not_equal(values[1:], values[:-1]).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(new)
        copies = pa.array(np.add.reduceat(table["copies"].to_numpy(), starts))
        merged = table.take(starts).set_column(4, table.schema.field("copies"), copies).combine_chunks().to_batches()[0]
        yield merged[:-1]
        held = merged[-1:]
    if held is not None:
        yield held
