"""Prepares a text corpus for training: each stage works on what the one before it kept.

Run it with ``run(spark, tables_dir)``, or call the stages one by one; each takes
(spark, docs, tables_dir) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.llm import decontamination, line_dedup, mixing, quality, simhash
from tollgate.llm.common import table
from tollgate.llm.queries import LANGUAGE_MIX
from tollgate.workspace import run_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier, learnt from ``labels``, doesn't reject.

    All stay if ``labels`` doesn't mark both good and bad ones. Null texts are judged as empty."""
    return quality.drop_low_quality(docs, table(spark, tables_dir, "labels"))


def cut_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without lines that many sources share; ``n_chars`` follows the text.

    Null texts stay null; a document may end up empty."""
    cut = line_dedup.drop_shared_lines(docs)
    length = F.when(F.col("n_lines_cut") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group; null texts and those without words are one group."""
    return simhash.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that share no ten words in a row with a benchmark item; all, if there are no items."""
    return decontamination.drop_contaminated(docs, table(spark, tables_dir, "benchmark"))


def set_mixing_rates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The remaining documents with how often to use each (``copies``, 0 for not at all),
    so that languages get their target weights."""
    return mixing.with_mixing_rates(docs, mixing.fit_domains(docs, "lang"), LANGUAGE_MIX)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", cut_boilerplate),
    ("simhash near-dedup", keep_one_near_duplicate),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing to target weights", set_mixing_rates),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each one's result is written and read again.

    Empty tables give an empty result with all columns. Other columns of ``documents`` are kept,
    but for those that the last stage sets itself."""
    folder = run_folder(spark, "corpus_pipeline")
    docs = table(spark, tables_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
