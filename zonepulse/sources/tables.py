"""Landed tables of the marketplace, one Parquet dataset each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonepulse.session import use_utc


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read landed table ``name`` (``<base_dir>/<name>.parquet``)."""
    use_utc(spark)
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def ride_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw records of the ride event topic."""
    return read_table(spark, base_dir, "ride_messages")


def surge_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The update log written by earlier runs of the surge job."""
    return read_table(spark, base_dir, "surge_log")


def restart_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The update log of a job whose restarts count anew from a few windows back."""
    return read_table(spark, base_dir, "restart_log")


def ride_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events of the weeks before the topic's oldest record."""
    return read_table(spark, base_dir, "ride_archive")


def legacy_log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of old newline-delimited log objects."""
    return read_table(spark, base_dir, "legacy_log_lines")
