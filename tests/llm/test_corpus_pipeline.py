"""Stages of the corpus pipeline on rows whose ids repeat or are missing. All texts are made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline


def prose(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(60))


def test_rows_count_not_ids(spark, tmp_path):
    rows = [(1, 1), (1, 1), (2, 1), (2, 2), (None, 3), (None, 4), (None, 1), (None, 4), (5, 5)]
    docs = spark.createDataFrame([(i, prose(t), "web") for i, t in rows], "doc_id bigint, text string, source string")
    spark.createDataFrame([], "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    for n, (_, stage) in enumerate(corpus_pipeline.STAGES[:4]):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{n}")
        docs = spark.read.parquet(f"{tmp_path}/{n}")
        texts = sorted(r.text for r in docs.collect())
        assert texts == sorted(prose(t) for t in ([t for _, t in rows] if n == 0 else range(1, 6)))


def test_numbers_hold_when_files_are_split_anew(spark, tmp_path):
    good = [(i, prose(i), "web") for i in range(300)]
    junk = [(1000 + i, f"buy now {i} " * 40, "web") for i in range(300)]  # made-up spam
    docs = spark.createDataFrame([row for pair in zip(good, junk) for row in pair], "doc_id bigint, text string, source string")
    docs.coalesce(1).write.option("parquet.block.size", 4096).parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(i, int(i < 1000)) for i, _, _ in good + junk], "doc_id bigint, quality int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        kept = corpus_pipeline.quality(spark, spark.read.parquet(f"{tmp_path}/documents.parquet"), str(tmp_path))
        spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
        assert {r.doc_id for r in kept.collect()} == set(range(300))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_all_stages_end_in_batches(spark, tmp_path):
    rows = [(i, prose(i % 50), "web" if i % 3 else "books") for i in range(60)] + [(None, None, None), (61, "", "web")]
    spark.createDataFrame(rows, "doc_id bigint, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    batches = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.text for r in batches} <= {prose(i) for i in range(50)} and len({r.text for r in batches}) > 30
    assert all(r.n_tokens <= r.bucket_tokens for r in batches)
