"""Consecutive row numbers in a total order, computed in parallel.

A ``row_number()`` over an unpartitioned window moves every row into one
task.  Here the rows are range-partitioned and sorted by Spark, each row
gets its (partition, index) from ``monotonically_increasing_id`` (partition
id in the upper 31 bits, index in the lower 33), the sorted rows are
checkpointed to the shared checkpoint folder so that counting and numbering
see the same partitions, and a per-partition offset table (one row per
partition, so its size is bounded by the partition count) is broadcast back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonepulse.session import shared_root

_LOW_BITS = (1 << 33) - 1


def with_position(
    df: DataFrame, order: list[Column], name: str = "position", start: int = 1
) -> DataFrame:
    """Add ``name`` numbering the rows ``start, start+1, ...`` in ``order``.

    ``order`` must be a total order up to exact repeats; repeats get distinct,
    consecutive numbers in an arbitrary order among themselves.
    """
    shared_root(df.sparkSession)
    ordered = (
        df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_mid"), 33)
    counts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")
    )
    numbered = ordered.join(F.broadcast(offsets), part == F.col("_part"))
    pos = F.col("_offset") + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)) + F.lit(start)
    return numbered.withColumn(name, pos).drop("_mid", "_part", "_offset")
