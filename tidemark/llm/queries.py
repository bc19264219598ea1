"""The corpus jobs over a folder of tables: documents, embeddings, pages, benchmark and labels."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontamination, embedding_dedup, filter_audit, language_id, license_scan, minhash_dedup, packing, repeated_text, secret_scan, token_counts, token_files, web_archives
from tidemark.llm.shared import new_table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence of every web page: stated on it, or inherited from a page above it whose title is a notice."""
    pages = _table(spark, folder, "pages")
    path = F.regexp_replace(F.regexp_replace("url", r"^[A-Za-z][A-Za-z0-9+.-]*://|[?#].*$", ""), r"/+$", "")
    title = F.regexp_extract("html", r"(?is)<title[^>]*>([^<]*)", 1)
    found = license_scan.file_licenses(pages, license_scan.templates(spark), path, F.col("html"), title.rlike(license_scan.HINT))
    return found.select("page_id", "url", F.col("license.id").alias("license"), F.col("license.score").alias("score"), F.col("license.source").alias("source"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence that every document states; documents have no path to inherit one by."""
    found = license_scan.file_licenses(_table(spark, folder, "documents"), license_scan.templates(spark), F.lit(None).cast("string"), F.col("text"))
    return found.select("doc_id", F.col("license.id").alias("license"), F.col("license.score").alias("score"))


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's links to others of its label at a cosine of 0.93 or more, and its component."""
    return embedding_dedup.linked_vectors(_table(spark, folder, "embeddings"), "vec_id", "embedding", "label")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near-duplicates, and whether it is the one to keep."""
    found = minhash_dedup.near_duplicates(_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "component_id", "kept")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many of every document's words lie in passages of benchmark items, and of how many items."""
    found = decontamination.benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    spans = F.col("passages.spans")
    hit = F.aggregate(F.transform(spans, lambda x, i: F.when(i % 2 == 0, -x).otherwise(x)), F.lit(0).cast("long"), lambda a, x: a + x)
    return found.select("doc_id", "passages.n_words", hit.alias("n_hit"), F.size("passages.items").cast("long").alias("n_items"), F.sha2(F.array_join("passages.items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document, counted by kind and listed by place."""
    found = secret_scan.secrets(_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    kinds = ("assign", "access", "hex")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda x: x["kind"].isin(*kinds))
    return found.select("doc_id", *map(count, kinds), F.sha2(secret_scan.span_text(base), 256).alias("base_sha256"), secret_scan.span_text(F.col("secrets")).alias("spans"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's bytes and tokens, and whether it is longer than 2048 tokens."""
    text = F.col("text")
    counted = _table(spark, folder, "documents").select(
        "doc_id", F.octet_length(F.coalesce(text, F.lit(""))).cast("long").alias("n_bytes"), token_counts.token_count(text, tokenizer_file("word_bpe_49k.json")).alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > 2048)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language by its text, its declared language and its source."""
    found = language_id.identify(_table(spark, folder, "documents"), F.col("text"), F.col("lang"), F.col("source"))
    return found.select("doc_id", "lang", F.col("language.code").alias("language"), F.col("language.chance").alias("chance"), F.col("language.accepted").alias("kept"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page's language by its text, its markup, its address and its host."""
    pages = _table(spark, folder, "pages")
    text = F.regexp_replace(F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>", " "), "<[^>]*>", " ")
    declared = F.regexp_extract("html", r"(?i)<html[^>]*\slang=[\"']?([A-Za-z-]+)", 1)
    host = F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]+)", 1)
    found = language_id.identify(pages, text, declared, host, F.col("url"))
    return found.select("page_id", "url", F.col("language.code").alias("language"), F.col("language.chance").alias("chance"), F.col("language.accepted").alias("kept"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens, a row for each piece."""
    rows = _table(spark, folder, "documents").select("doc_id", "text")
    return packing.pack(packing.pieces(rows, tokenizer_file("byte_bpe_50k.json"), end_id=2))


def repeated_text_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in an earlier one too, and a digest of what remains."""
    found = repeated_text.without_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "unrepeated.n_bytes", "unrepeated.n_removed", "unrepeated.n_spans", F.sha2("unrepeated.kept", 256).alias("kept_sha256"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the token ids of all documents to files, and returns what those files hold for each document."""
    path = new_table_path(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", token_files.ids_crc32("codes").alias("ids_crc32"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all web pages to WARC archives, each payload once, and returns what those archives hold for each page."""
    path = new_table_path(spark, "archives")
    web_archives.write_archives(_table(spark, folder, "pages"), path, F.col("page_id"), F.col("url"), F.col("html"))
    found = web_archives.read_archives(spark, path, payloads=False)

    def page(name: str) -> Column:
        return F.regexp_extract(name, r"^<urn:x-page:(-?\d+)>$", 1).try_cast("long")

    return found.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"), "problem")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five usual text filters remove from the documents of each language, for every order of the filters."""
    counts = filter_audit.failure_counts(_table(spark, folder, "documents"), _table(spark, folder, "labels"), F.col("lang"))
    return filter_audit.removals(counts)
