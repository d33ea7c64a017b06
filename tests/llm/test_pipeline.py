"""The corpus pipeline from end to end: on the odd copy of the tables, and on rows made up for the test."""

import random

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_pass_documents_on(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    result = corpus_pipeline.run(spark, odd)
    assert 0.5 * docs.count() < result.count() < docs.count()
    assert result.join(docs, "doc_id", "left_anti").count() == 0
    assert result.filter("rate < 0 OR copies < 0").count() == 0
    assert result.columns[: len(docs.columns)] == docs.columns
    assert result.filter("copies > 0 AND length(text) > 0").count() > 0


def prose(seed: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices("aeioustnrlm", k=r.randint(2, 9))) for _ in range(60))


def tables(spark, folder, odd, docs):
    docs.write.parquet(f"{folder}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.createDataFrame([], spark.read.parquet(f"{odd}/{name}.parquet").schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_empty_tables(spark, odd, scratch):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    result = corpus_pipeline.run(spark, tables(spark, scratch, odd, spark.createDataFrame([], docs.schema)))
    assert result.count() == 0 and result.columns[: len(docs.columns)] == docs.columns


def test_odd_rows(spark, odd, scratch):
    texts = [prose(1), prose(1), prose(2), None, "", None]
    rows = [(i, t, None, None, None, 7, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[2]], "doc_id long, text string, lang string, source string, n_chars int, cut int, fingerprint string")
    result = corpus_pipeline.run(spark, tables(spark, scratch, odd, docs))
    # Without labels nothing is rejected; one of each group of near copies stays, and texts without words are one group.
    kept = [r["text"] or "" for r in result.collect()]
    assert sorted(kept) == sorted(["", prose(1), prose(2)])
    assert result.filter((F.col("cut") == 7) & (F.col("fingerprint") == "x")).count() == 3
