"""Records of large CSV files whose quoted values hold line breaks, read by many tasks.

A line break ends a record only outside quotes, that is after an even number of
quote marks from the file's start. Every byte range counts its own marks, and sums
over the ranges before it tell whether it starts inside a quoted value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.session import checkpointed


class UnclosedQuote(ValueError):
    """A file's last quoted value has no end, so its records can't be told apart."""


def csv_records(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """(file, number, record): the records of each file, numbered from 1, as text.

    Files are UTF-8 with quotes doubled inside quoted values and none in plain
    ones. CRLF may end a record; blank records are left out but counted.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("range"),
        F.monotonically_increasing_id().alias("line"), F.col("value").alias("text"), F.regexp_count("value", F.lit('"')).alias("marks"),
    )
    # Stored once: byte ranges may be cut elsewhere when the file is read again.
    lines = checkpointed(lines)
    in_file, in_range = Window.partitionBy("file").orderBy("range"), Window.partitionBy("file", "range").orderBy("line")
    earlier = (Window.unboundedPreceding, -1)

    ranges = lines.groupBy("file", "range").agg(F.sum("marks").alias("marks"))
    torn = ranges.groupBy("file").agg(F.sum("marks").alias("marks")).where("marks % 2 = 1").first()
    if torn:
        raise UnclosedQuote(torn.file)
    opened = F.coalesce(F.sum("marks").over(in_file.rowsBetween(*earlier)), F.lit(0))
    lines = lines.join(ranges.select("file", "range", opened.alias("opened")), ["file", "range"])
    marks_before = F.col("opened") + F.coalesce(F.sum("marks").over(in_range.rowsBetween(*earlier)), F.lit(0))
    lines = lines.withColumn("starts", (marks_before % 2 == 0).cast("int"))
    lines = lines.withColumn("number", F.sum("starts").over(in_range.rowsBetween(Window.unboundedPreceding, 0)))

    starts = lines.groupBy("file", "range").agg(F.sum("starts").alias("starts"))
    records_before = F.coalesce(F.sum("starts").over(in_file.rowsBetween(*earlier)), F.lit(0))
    numbered = lines.join(starts.select("file", "range", records_before.alias("records_before")), ["file", "range"])
    parts = F.sort_array(F.collect_list(F.struct("range", "line", "text")))
    record = F.array_join(F.transform(parts, lambda part: part["text"]), "\n")
    return (
        numbered.groupBy("file", (F.col("records_before") + F.col("number")).alias("number"))
        .agg(F.regexp_replace(record, r"\r\z", "").alias("record"))
        .where("record != ''")
    )
