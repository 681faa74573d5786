"""The surge results table, partitioned by UTC day of window start."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse.functions.timeutil import utc_day
from zonepulse.schemas import RESULT_COLUMNS, RESULT_SCHEMA
from pyspark.sql import types as T

TABLE_SCHEMA = T.StructType(list(RESULT_SCHEMA.fields) + [T.StructField("day", T.DateType(), True)])


def write_results_by_day(rows: DataFrame, path: str) -> None:
    """Store result rows by day; a rerun replaces exactly the days it covers.

    Dynamic partition overwrite deletes and rewrites only the day directories
    present in ``rows``; other days are left alone, so a backfill of any
    range can be rerun without duplicating rows.  Rows are gathered by day first,
    so a day has a few files of even size and not one from each task.
    """
    (
        rows.select(*RESULT_COLUMNS, utc_day(F.col("window_start")).alias("day"))
        .hint("rebalance", "day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(path)
    )


def read_results(spark: SparkSession, path: str) -> DataFrame:
    """The stored results with the fixed schema."""
    return spark.read.schema(TABLE_SCHEMA).parquet(path).select(*RESULT_COLUMNS)
