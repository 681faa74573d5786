"""Log order: the one total order of update-log rows all views agree on.

Rows rank by run_id, batch_id, window_start, zone_id (the null zone last),
then demand_count and supply_count, ascending.  Rows tied on all of these are
exact repeats, so picking any of them gives the same values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def log_order(zone: bool = True) -> list[Column]:
    """Ascending sort keys of log order (``zone=False`` drops the zone key)."""
    keys = [F.col("run_id").asc(), F.col("batch_id").asc(), F.col("window_start").asc()]
    if zone:
        keys.append(F.col("zone_id").asc_nulls_last())
    keys += [F.col("demand_count").asc(), F.col("supply_count").asc()]
    return keys


def log_order_key(*lead: Column) -> Column:
    """A struct that compares in log order, for ``max_by`` / ``min_by``.

    Structs compare field by field with nulls first, so the zone enters as
    (zone is null, zone) to put the null zone last.  ``lead`` columns, if any,
    compare before the log keys.
    """
    return F.struct(
        *lead,
        F.col("run_id"),
        F.col("batch_id"),
        F.col("window_start"),
        F.col("zone_id").isNull(),
        F.col("zone_id"),
        F.col("demand_count"),
        F.col("supply_count"),
    )
