"""From raw documents to packed training sequences, in stages that each read what the one before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontamination, language_id, minhash_dedup, packing, secret_scan
from tidemark.llm.queries import tokenizer_file
from tidemark.llm.shared import new_table_path, unused


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leaves out documents without a letter, and those of no clear language."""
    into = unused(docs, "language")
    found = language_id.identify(docs, F.col("text"), F.col("lang"), F.col("source"), into=into)
    return found.where(f"{into}.accepted").select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return minhash_dedup.without_near_duplicates(docs)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leaves out documents that hold a passage of a benchmark item."""
    return decontamination.without_benchmark_passages(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def secrets_masked(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Puts a mark in the place of every secret, and corrects n_chars."""
    return secret_scan.without_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Packs the documents into sequences of 1024 tokens: a row for each piece, without the text."""
    return packing.pack(packing.pieces(docs, tokenizer_file("byte_bpe_50k.json"), end_id=2))


STAGES = [
    ("language ID", known_language),
    ("MinHash near-dedup", one_of_each),
    ("benchmark decontamination", free_of_benchmarks),
    ("secret scans", secrets_masked),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Applies all stages to the documents table in the folder `tables`; each result is written and read again."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in STAGES:
        path = new_table_path(spark, "stage")
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
