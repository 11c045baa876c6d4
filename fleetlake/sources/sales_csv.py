"""Raw sales order lines exported as headered CSV files."""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fleetlake.schemas import RAW_SALES_COLUMNS
from fleetlake.sources.split_csv import csv_records

CORRUPT_COLUMN = "corrupt_record"
_SCHEMA = StructType([StructField(c, StringType()) for c in [*RAW_SALES_COLUMNS, CORRUPT_COLUMN]])
#: RFC 4180 quoting: a quote inside a quoted value is doubled.
_FORMAT = {
    "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN, "quote": '"', "escape": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def below(path: Column, root: str) -> Column:
    """A file's path below the folder ``root``."""
    return F.split_part(path, F.lit(urlparse(root).path.rstrip("/") + "/"), F.lit(-1))


def sales_records(lines: DataFrame) -> DataFrame:
    """Lines of ``read_sales_csv`` for cleaning, where a line that does not fit the header is a reject."""
    return lines.withColumnRenamed(CORRUPT_COLUMN, "record_text")


def read_sales_csv(
    spark: SparkSession, path: str | list[str], line_breaks: bool = True, root: str | None = None
) -> DataFrame:
    """Read a folder of sales CSV files under a declared all-text schema.

    Quoted values may hold line breaks, so each file is read by one task; where
    no value does, ``line_breaks=False`` lets Spark split large files, and
    ``read_large_sales_csv`` splits files of either kind.
    Values are not trimmed; empty values read as NULL. A line whose field count
    does not fit the header is kept, with its raw text in ``corrupt_record``.
    ``source_file`` is the file's base name, or with ``root`` its path below that folder.
    """
    source = F.col("_metadata.file_name")
    if root is not None:
        source = below(F.col("_metadata.file_path"), root)
    df = (
        spark.read.schema(_SCHEMA)
        .option("header", True)
        .option("multiLine", line_breaks)
        .option("columnPruning", False)  # a record's fields are counted whichever columns are read
        .option("encoding", "UTF-8")
        .options(**_FORMAT)
        .csv(path)
    )
    return _lines(df, source)


def read_large_sales_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The rows of ``read_sales_csv``, where many tasks share each file, line breaks in values or not."""
    records = csv_records(spark, path).where("number > 1")  # the first is the header
    fields = F.from_csv("record", F.lit(_SCHEMA.simpleString()[7:-1].replace(":", " ")), _FORMAT)
    return _lines(records.select("file", fields.alias("fields")).select("file", "fields.*"), F.element_at(F.split("file", "/"), -1))


def _lines(df: DataFrame, source: Column) -> DataFrame:
    fields = [F.when(F.col(c) != "", F.col(c)).alias(c) for c in RAW_SALES_COLUMNS]
    return df.select(source.alias("source_file"), *fields, F.col(CORRUPT_COLUMN))
