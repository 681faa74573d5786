"""Views of the update log: compaction, boards, history and checks.

The log holds every emitted revision of every (window, zone) key.  All views
pick rows by *log order* (see :mod:`zonepulse.functions.ordering`).  Picking
"the last row per key" is a ``max_by`` aggregate keyed by the view's grouping:
a hash aggregate with a map-side partial step, so a zone holding a third of
the log still ships one partial row per task, and nothing is sorted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonepulse.config import DEFAULT_PRICING, PricingConfig
from zonepulse.functions.codec import result_struct
from zonepulse.functions.ordering import log_order, log_order_key
from zonepulse.functions.pricing import (
    hotspot_label,
    is_hotspot,
    multiplier_label,
    surge_multiplier,
    surge_tier,
)
from zonepulse.functions.timeutil import hour_start, utc_day
from zonepulse.operators.positions import with_position
from zonepulse.schemas import LOG_COLUMNS


def _row() -> Column:
    return F.struct(*[F.col(c) for c in LOG_COLUMNS])


def _last_per(log: DataFrame, keys: list[str], *lead: Column) -> DataFrame:
    """Per ``keys``, the row that is greatest by (``lead``, log order)."""
    picked = log.groupBy(*keys).agg(F.max_by(_row(), log_order_key(*lead)).alias("_r"))
    return picked.select("_r.*")


def compact_log(log: DataFrame) -> DataFrame:
    """One row per (window_start, zone_id): the revision last in log order.

    Only this form may be summed; a later run's revision replaces an
    earlier run's.
    """
    return _last_per(log, ["window_start", "zone_id"])


def stitch_runs(log: DataFrame) -> DataFrame:
    """One history from runs that overlap: per (window_start, zone_id) the result of the run that counted most.

    Runs that share a window counted the same traffic, and each can have missed part
    of it, so their counts are never added up.  Equal sums go to the later run.
    ``runs`` is how many runs logged the window.
    """
    final = _last_per(log, ["run_id", "window_start", "zone_id"])
    fullest = F.max_by(_row(), F.struct(F.col("demand_count") + F.col("supply_count"), F.col("run_id")))
    best = final.groupBy("window_start", "zone_id").agg(fullest.alias("_r"), F.count(F.lit(1)).alias("runs"))
    return best.select("_r.*", "runs").drop("batch_id")


def board_last(log: DataFrame) -> DataFrame:
    """Per zone, the row appended last (possibly a late revision of an old window)."""
    return _last_per(log, ["zone_id"])


def board_lowest(log: DataFrame) -> DataFrame:
    """Per zone, the row with the lowest multiplier; ties go to the row last in log order."""
    return _last_per(log, ["zone_id"], -F.col("surge_multiplier"))


def board_peak(log: DataFrame) -> DataFrame:
    """Per zone, the row with the highest multiplier; ties go to the row last in log order."""
    return _last_per(log, ["zone_id"], F.col("surge_multiplier"))


def board_current(log: DataFrame) -> DataFrame:
    """Per zone, the final revision of its newest window: the zone's live state."""
    compacted = compact_log(log)
    picked = compacted.groupBy("zone_id").agg(
        F.max_by(_row(), F.col("window_start")).alias("_r")
    )
    return picked.select("_r.*")


def rank_board(board: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number the rows of a board (one row per zone) in ``order``.

    A board holds one row per zone, so ordering it in one task is bounded by
    the number of zones, not by the log.
    """
    return board.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def board_positions(log: DataFrame) -> DataFrame:
    """Card positions of the lowest-multiplier board: multiplier descending, then log order."""
    board = board_lowest(log)
    return rank_board(board, [F.col("surge_multiplier").desc(), *log_order()])


def board_top_k(log: DataFrame, k: int = 5) -> DataFrame:
    """The k zones with the highest current multiplier, ranked 1..k."""
    board = board_current(log)
    ranked = rank_board(
        board, [F.col("surge_multiplier").desc(), F.col("zone_id").asc_nulls_last()], "rank"
    )
    return ranked.where(F.col("rank") <= k)


def labelled(df: DataFrame, cfg: PricingConfig = DEFAULT_PRICING) -> DataFrame:
    """Add the dashboard's multiplier label, tier and hotspot label."""
    m = F.col("surge_multiplier")
    return (
        df.withColumn("multiplier_label", multiplier_label(m))
        .withColumn("tier", surge_tier(m, cfg))
        .withColumn("hotspot_label", hotspot_label(F.col("is_hotspot")))
    )


def history_by_zone(log: DataFrame) -> DataFrame:
    """Every log row, labelled, numbered by zone code (null last) then log order."""
    order = [F.col("zone_id").asc_nulls_last(), *log_order(zone=False)]
    return with_position(labelled(log), order)


def history_by_surge(log: DataFrame) -> DataFrame:
    """Every log row, labelled, numbered by multiplier descending then log order."""
    order = [F.col("surge_multiplier").desc(), *log_order()]
    return with_position(labelled(log), order)


def zones_present(log: DataFrame) -> DataFrame:
    """Each distinct zone text in the log (null zone included) and its row count."""
    return log.groupBy("zone_id").agg(F.count(F.lit(1)).alias("rows"))


def board_changes(log: DataFrame, cut: dt.datetime) -> DataFrame:
    """Zones inserted, updated or retired between the boards before and after ``cut``.

    The old board is built from rows with window_start before the cut, the new
    one from the rest; the null zone is matched to itself.
    """
    before = F.col("window_start") < F.lit(cut)
    old = board_last(log.where(before)).select(
        F.col("zone_id").alias("o_zone"),
        F.col("surge_multiplier").alias("old_multiplier"),
        F.lit(True).alias("_on_old"),
    )
    new = board_last(log.where(~before)).select(
        F.col("zone_id").alias("n_zone"),
        F.col("window_start").alias("new_window_start"),
        F.col("surge_multiplier").alias("new_multiplier"),
        F.lit(True).alias("_on_new"),
    )
    # Both boards hold one row per zone, so this join is bounded by the zone count.
    joined = old.join(new, old["o_zone"].eqNullSafe(new["n_zone"]), "full_outer")
    on_old = F.coalesce(F.col("_on_old"), F.lit(False))
    on_new = F.coalesce(F.col("_on_new"), F.lit(False))
    action = (
        F.when(on_old & on_new, F.lit("update"))
        .when(on_new, F.lit("insert"))
        .otherwise(F.lit("retire"))
    )
    return joined.select(
        F.when(on_new, F.col("n_zone")).otherwise(F.col("o_zone")).alias("zone_id"),
        action.alias("action"),
        "old_multiplier",
        "new_window_start",
        "new_multiplier",
    )


def hotspot_transitions(log: DataFrame) -> DataFrame:
    """Final rows where a zone becomes a hotspot after a non-hotspot row or no row.

    Windows missing from the log do not count as non-hotspots.  The window
    runs per zone over its compacted rows, one per window of its history.
    """
    compacted = compact_log(log)
    w = Window.partitionBy("zone_id").orderBy("window_start")
    prev = compacted.select(
        "zone_id",
        "window_start",
        "surge_multiplier",
        "is_hotspot",
        F.lag("window_start").over(w).alias("prev_window_start"),
        F.lag("is_hotspot").over(w).alias("prev_hotspot"),
    )
    turned = F.col("is_hotspot") & (
        F.col("prev_window_start").isNull() | ~F.col("prev_hotspot")
    )
    return prev.where(turned).select(
        "zone_id", "window_start", "surge_multiplier", "prev_window_start"
    )


def hourly_rollup(log: DataFrame, cfg: PricingConfig = DEFAULT_PRICING) -> DataFrame:
    """Hourly demand and supply per zone from final revisions, repriced from the sums."""
    compacted = compact_log(log)
    hourly = compacted.groupBy(hour_start(F.col("window_start")).alias("hour_start"), "zone_id").agg(
        F.count(F.lit(1)).alias("windows"),
        F.sum("demand_count").alias("demand_count"),
        F.sum("supply_count").alias("supply_count"),
    )
    m = surge_multiplier(F.col("demand_count"), F.col("supply_count"), cfg)
    return hourly.withColumn("surge_multiplier", m).withColumn(
        "is_hotspot", is_hotspot(F.col("surge_multiplier"), cfg)
    )


def daily_summary(log: DataFrame) -> DataFrame:
    """Per (UTC day of window start, zone) from final revisions: windows, totals, hotspots, peak."""
    compacted = compact_log(log)
    return compacted.groupBy(utc_day(F.col("window_start")).alias("day"), "zone_id").agg(
        F.count(F.lit(1)).alias("windows"),
        F.sum("demand_count").alias("demand_count"),
        F.sum("supply_count").alias("supply_count"),
        F.count_if("is_hotspot").alias("hotspot_windows"),
        F.max("surge_multiplier").alias("max_multiplier"),
        F.max("window_start").alias("last_window"),
    )


def run_overlap(log: DataFrame) -> DataFrame:
    """Windows logged by more than one run, with the first and last run's final counts.

    Runs overlap by a few windows at their edges; where they do, a restart
    that lost or doubled nothing should end with the same counts in both.
    """
    per_run = log.groupBy("window_start", "zone_id", "run_id").agg(
        F.max_by(
            F.struct(F.col("demand_count").alias("d"), F.col("supply_count").alias("s")),
            F.struct("batch_id", "demand_count", "supply_count"),
        ).alias("_f")
    )
    keyed = F.struct("run_id", F.col("_f.d").alias("d"), F.col("_f.s").alias("s"))
    out = per_run.groupBy("window_start", "zone_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.min_by(keyed, F.col("run_id")).alias("_first"),
        F.max_by(keyed, F.col("run_id")).alias("_last"),
    )
    return out.where(F.col("runs") > 1).select(
        "window_start",
        "zone_id",
        "runs",
        F.col("_first.run_id").alias("first_run"),
        F.col("_first.d").alias("first_demand"),
        F.col("_first.s").alias("first_supply"),
        F.col("_last.run_id").alias("last_run"),
        F.col("_last.d").alias("last_demand"),
        F.col("_last.s").alias("last_supply"),
        ((F.col("_first.d") == F.col("_last.d")) & (F.col("_first.s") == F.col("_last.s"))).alias("agree"),
    )


def revision_counts(log: DataFrame) -> DataFrame:
    """Per (run, window, zone): revisions, batch range, final counts and whether counts went down.

    First one row per batch of a key (its lowest and highest counts), then a
    window over the key's batches compares each batch with the highest counts
    of the earlier ones.  A key is revised in a handful of batches, so the
    window's partitions stay small.
    """
    key = ["run_id", "window_start", "zone_id"]
    per_batch = log.groupBy(*key, "batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("demand_count").alias("min_d"),
        F.max("demand_count").alias("max_d"),
        F.min("supply_count").alias("min_s"),
        F.max("supply_count").alias("max_s"),
    )
    earlier = Window.partitionBy(*key).orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    flagged = per_batch.withColumn(
        "went_down",
        F.coalesce(
            (F.col("min_d") < F.max("max_d").over(earlier))
            | (F.col("min_s") < F.max("max_s").over(earlier)),
            F.lit(False),
        ),
    )
    final = F.max_by(
        F.struct(F.col("max_d").alias("d"), F.col("max_s").alias("s")),
        F.struct("batch_id", "max_d", "max_s"),
    )
    out = flagged.groupBy(*key).agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("revisions"),
        F.min("batch_id").alias("first_batch"),
        F.max("batch_id").alias("last_batch"),
        final.alias("_f"),
        F.bool_or("went_down").alias("decreased"),
    )
    return out.select(
        *key,
        "rows",
        "revisions",
        "first_batch",
        "last_batch",
        F.col("_f.d").alias("final_demand"),
        F.col("_f.s").alias("final_supply"),
        "decreased",
    )


def replayed_batches(log: DataFrame) -> DataFrame:
    """Micro-batches holding rows that equal another row in all nine columns."""
    copies = log.groupBy(*LOG_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_batch = copies.groupBy("run_id", "batch_id").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_batch.withColumn("extra_rows", F.col("rows") - F.col("distinct_rows")).where(
        F.col("extra_rows") > 0
    )


def result_lines(log: DataFrame) -> DataFrame:
    """Each log row as one JSON line of the wire format, with its run and batch."""
    return log.select("run_id", "batch_id", F.to_json(result_struct()).alias("line"))


def export_documents(log: DataFrame) -> DataFrame:
    """One JSON array document per (zone, UTC day of window_start), rows in log order.

    Each group's rows are gathered into one document, which is what the old
    array format requires; a zone-day holds at most the revisions of one
    day's windows of one zone.
    """
    item = F.struct(
        F.col("run_id").alias("k1"),
        F.col("batch_id").alias("k2"),
        F.col("window_start").alias("k3"),
        F.col("demand_count").alias("k4"),
        F.col("supply_count").alias("k5"),
        result_struct().alias("obj"),
    )
    grouped = log.groupBy("zone_id", utc_day(F.col("window_start")).alias("day")).agg(
        F.array_sort(F.collect_list(item)).alias("_items")
    )
    return grouped.select(
        "zone_id",
        "day",
        F.size("_items").cast("long").alias("rows"),
        F.to_json(F.transform("_items", lambda x: x["obj"])).alias("document"),
    )
