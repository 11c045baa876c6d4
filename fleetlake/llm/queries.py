"""Each operator applied to the whole of its table in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.exact_dedup import exact_duplicates
from fleetlake.llm.language_model import text_scores
from fleetlake.llm.mixing import mix_sources
from fleetlake.llm.packing import pack_documents
from fleetlake.llm.private_data import private_data
from fleetlake.llm.quality import quality_scores
from fleetlake.llm.sharding import shard_documents
from fleetlake.llm.simhash import simhash_duplicates
from fleetlake.llm.suffix_dedup import repeated_passages
from fleetlake.llm.unit_dedup import repeated_units
from fleetlake.llm.vector_dedup import vector_duplicates


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as length-bucketed training batches."""
    return pack_documents(_table(spark, folder, "documents"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one with the same text that stays."""
    return exact_duplicates(_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes, equal texts together."""
    rows = shard_documents(_table(spark, folder, "documents"), shards=24)
    return rows.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its fingerprint and group of near duplicates."""
    return simhash_duplicates(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    return mix_sources(_table(spark, folder, "documents"))


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from the labels table."""
    return quality_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of near-duplicate vectors of equal label."""
    return vector_duplicates(_table(spark, folder, "embeddings"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data and credentials in every document."""
    return private_data(_table(spark, folder, "documents"))


def repeated_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of every document whose lines and sentences appear earlier."""
    return repeated_units(_table(spark, folder, "documents"))


def repeated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words and more that repeat an earlier one, in every document."""
    return repeated_passages(_table(spark, folder, "documents"))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document's text is; a tenth of the documents is held out from learning."""
    learn = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 != 0
    return text_scores(_table(spark, folder, "documents"), learn)
