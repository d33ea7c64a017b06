"""The corpus operators with production settings, over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.llm import (
    alignment,
    decontamination,
    embedding_dedup,
    fingerprints,
    html_text,
    line_dedup,
    mixing,
    quality,
    simhash,
    spelling,
    token_counts,
    toxicity,
    url_filter,
)
from tollgate.llm.common import KEY, table

URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

#: Weights of the languages in the training mix.
LANGUAGE_MIX = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}


#: In one of so many (document, word) pairs a letter is left out, to see whether its word is found again.
MISSPELT = 31


def tokenizer(file: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which crawled pages may enter the corpus, by host and path rules."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(table(spark, tables_dir, "pages"), rules)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents under the 50k byte-level BPE vocabulary in TOKENIZER_DIR."""
    return token_counts.count_tokens(table(spark, tables_dir, "documents"), tokenizer("byte_bpe_50k.json"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-MinHash fingerprints of all documents and of their half-replaced versions."""
    return fingerprints.fingerprint_with_edits(table(spark, tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprints of all documents and the near-duplicate group of each."""
    groups = simhash.near_duplicates(table(spark, tables_dir, "documents"))
    return groups.select("doc_id", simhash.fingerprint_text().alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document occurs in the benchmark items, and in how many."""
    found = decontamination.contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.drop(*KEY)


def lines_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that five or more sources share."""
    return line_dedup.drop_shared_lines(table(spark, tables_dir, "documents"))


def language_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to use each document so that languages get their target weights, in tokens of the vocabulary."""
    docs = table(spark, tables_dir, "documents")
    counting = token_counts.token_counting(spark, tokenizer("byte_bpe_50k.json"))
    return mixing.mix_to_targets(docs, mixing.fit_domains(docs, "lang"), LANGUAGE_MIX, counting)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents, learnt from the labelled ones that are not held out."""
    return quality.quality_scores(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity scores of all documents, learnt from the labelled ones that are not held out."""
    return toxicity.toxicity_scores(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every crawled page."""
    return html_text.extract_text(table(spark, tables_dir, "pages"))


def duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many near copies each embedding has, and which one of each group stays."""
    return embedding_dedup.near_duplicate_vectors(table(spark, tables_dir, "embeddings"))


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of the 50k byte-level and the 32k piece vocabulary line up in each document."""
    docs = table(spark, tables_dir, "documents")
    return alignment.align_tokenizers(docs, tokenizer("byte_bpe_50k.tiktoken"), tokenizer("piece_bpe_32k.model"))


def spelling_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus's longer words, some misspelt on purpose, each with the usual spelling it is a variant of."""
    return spelling.spelling_variants(table(spark, tables_dir, "documents"), MISSPELT)
