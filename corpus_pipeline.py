"""Documents to training shards: five stages, each on what the one before kept.

Documents of poor quality go, one document of each group of near duplicates
stays, benchmark passages are cut, personal data are masked, and the rest is
mixed into shards by source weights.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse.llm import decontamination, line_quality, personal_data, simhash, source_mix
from zonepulse.llm.queries import MIX_PASSES, MIX_SHARE, MIX_WEIGHTS
from zonepulse.llm.tables import documents, saved
from zonepulse.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` as it is after its text changed."""
    return docs.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def drop_poor(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return measured(line_quality.clean(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return simhash.keep_first(docs)


def cut_benchmarks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return measured(decontamination.remove(docs, read_table(spark, base_dir, "benchmark")))


def mask_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return measured(personal_data.mask(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return source_mix.mix(docs, MIX_WEIGHTS, MIX_SHARE, MIX_PASSES)


STAGES: list[tuple[str, Stage]] = [
    ("quality rules", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", cut_benchmarks),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents under ``base_dir`` after all stages; each stage's result is stored before the next."""
    docs = documents(spark, base_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
