"""From raw documents to training batches, one stage after another.

Each stage takes (spark, docs, folder), works on all that the stage before it
kept, and returns a DataFrame. ``run`` stores every stage's result as Parquet in
the shared folder, so a lost executor repeats one stage's tasks at most.

The first stage numbers the rows and stores them before anything uses the numbers,
as another reading may number them differently. Later stages name a row by its
number, as document ids may be missing or repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.exact_dedup import drop_exact_duplicates
from fleetlake.llm.mixing import mixed_documents
from fleetlake.llm.packing import pack_documents
from fleetlake.llm.quality import keep_good
from fleetlake.llm.simhash import drop_near_duplicates
from fleetlake.session import new_work_dir

ROW = "_row"


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts, with their row numbers."""
    numbered = f"{new_work_dir(spark, 'numbered')}/rows"
    docs.withColumn(ROW, F.monotonically_increasing_id()).write.parquet(numbered)
    rows = spark.read.parquet(numbered)
    labels = spark.read.parquet(f"{folder}/labels.parquet").join(rows.select("doc_id", ROW), "doc_id")
    return keep_good(rows, labels, ROW)


def exact_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_duplicates(docs, ROW)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs, ROW)


def mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(docs, ROW)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences in length-bucketed batches."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", quality),
    ("exact dedup", exact_dedup),
    ("SimHash near-dedup", near_dedup),
    ("mixing sources", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs, work = spark.read.parquet(f"{folder}/documents.parquet"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
