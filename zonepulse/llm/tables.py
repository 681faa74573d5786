"""Tables the text jobs share: landed documents and intermediate results."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from zonepulse.session import job_dir
from zonepulse.sources.tables import read_table

#: ASCII white space; every other character belongs to a word.
BLANKS = "\\x20\\x09-\\x0D"


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed documents: doc_id, text, lang, source, n_chars."""
    return read_table(spark, base_dir, "documents")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    What follows then neither repeats the work nor loses it with an executor,
    and row numbers drawn before the write stay as they are.
    """
    path = f"{job_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession, name: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function like ``saved`` for tables needed only within the block; they are removed at its end."""
    folder = job_dir(spark, name)
    number = count()

    def keep(df: DataFrame) -> DataFrame:
        path = f"{folder}/rows-{next(number)}"
        df.write.parquet(path, compression="zstd")
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield keep
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def joined(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """``left`` joined with ``right`` on ``keys``, in which nulls equal one another."""
    other = {key: f"{key}_of_right" for key in keys}
    condition = F.lit(True)
    for key, name in other.items():
        condition = condition & F.col(key).eqNullSafe(F.col(name))
    return left.join(right.withColumnsRenamed(other), condition, how).drop(*other.values())


def words_in(text: Column) -> Column:
    """Number of words in ``text``; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{BLANKS}]++")), F.lit(0)).cast("long")


def arrow_function(result: pa.DataType):
    """Decorator: a function of Arrow arrays to an array of type ``result``, for use on columns."""
    return F.arrow_udf(returnType=from_arrow_type(result))
