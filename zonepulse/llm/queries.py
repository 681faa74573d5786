"""The corpus jobs over landed tables, each ``(spark, base_dir) -> DataFrame``.

Every job applies one operator to a whole table with the settings used in
production and returns a row per document.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse.llm import (
    class_lm,
    decontamination,
    license_scan,
    line_quality,
    personal_data,
    secret_scan,
    shingle_join,
    simhash,
    source_mix,
    token_counts,
)
from zonepulse.llm.tables import documents
from zonepulse.sources.tables import read_table

#: Weights of the sources in the mix, by the order of their names and repeating.
MIX_WEIGHTS = (3, 1, 2)
#: Words in the mix per word of the documents, and passes over one source at most.
MIX_SHARE = 1.5
MIX_PASSES = 2
#: Texts with more tokens than this do not fit a model's context.
CONTEXT_TOKENS = 2048
#: One text in so many is held out from language models.
HELD_OUT = 7


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality counts of every document and whether it is kept."""
    return line_quality.judge(documents(spark, base_dir)).select(
        F.col("doc").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "words_lost",
    )


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and all spans."""
    return personal_data.find(documents(spark, base_dir)).select(
        F.col("doc").alias("doc_id"), "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"
    )


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind and all spans."""
    docs = documents(spark, base_dir).select("doc_id", "text")
    return secret_scan.scan(docs, vocabulary("byte_bpe_50k.tiktoken")).select("doc_id", "secrets.*")


def document_benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every document that benchmark items contain, and the items."""
    found = decontamination.find(documents(spark, base_dir), read_table(spark, base_dir, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, hit: n + hit["after"] - hit["first"])
    return found.select(
        F.col("doc").alias("doc_id"), "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest document among its near duplicates."""
    return simhash.group(documents(spark, base_dir)).select(
        F.col("doc").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document a weighted mix of all sources takes."""
    taken = source_mix.taken(documents(spark, base_dir), MIX_WEIGHTS, MIX_SHARE, MIX_PASSES)
    return taken.select(F.col("doc").alias("doc_id"), "size", "source_size", "target", "taken", "source")


def document_perplexity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability of every document under a class-based model of the documents not held out."""
    train = F.crc32(F.col("doc_id").cast("string")) % HELD_OUT != 2
    return class_lm.perplexity(documents(spark, base_dir), train).withColumnRenamed("doc", "doc_id")


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences that every document names or quotes."""
    docs = documents(spark, base_dir).select("doc_id", "text")
    return license_scan.scan(docs).select("doc_id", "license_scan.*")


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of tokens of every document and whether it exceeds a model's context."""
    docs = documents(spark, base_dir).select("doc_id", "text")
    counted = token_counts.count_tokens(docs, vocabulary("word_bpe_49k.json"))
    return counted.select(
        "doc_id", token_counts.utf8_bytes(F.col("text")).alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def document_overlaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shingles of every document and the smallest document among those that share most of them."""
    return shingle_join.group(documents(spark, base_dir)).select(
        F.col("doc").alias("doc_id"), "n_shingles", F.col("component").alias("component_id")
    )
