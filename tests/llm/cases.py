"""Small documents with odd rows, made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string, size string, row string"


def documents(spark: SparkSession, texts: list[str | None], sources: list[str | None] | None = None) -> DataFrame:
    """Documents numbered from 0, with extra columns named like the operators' own."""
    sources = sources or ["web"] * len(texts)
    rows = [(i, t, "en", s, len(t or ""), "mine", "own", "too") for i, (t, s) in enumerate(zip(texts, sources))]
    return spark.createDataFrame(rows, COLUMNS)


def odd(spark: SparkSession) -> DataFrame:
    """Nulls in every column, empty and very long texts, ties and repeated rows."""
    long = " ".join(f"word{i % 997}" for i in range(60_000))
    docs = documents(spark, [None, "", " \n\t", long, "one", "one", "x" * 150_000, "é ü ñ", "a b c d e f g h i j k l"])
    nothing = spark.createDataFrame([(None,) * 8] * 2, COLUMNS)
    return docs.unionByName(docs.limit(6)).unionByName(nothing)
