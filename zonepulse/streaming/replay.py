"""Replay of the surge stream's micro-batch rule over a landed table, in one batch job.

Given a plan that cuts the landed records into micro-batches (here: the UTC
hours of broker time that hold records, numbered 0, 1, ...), this computes
exactly what the streaming job emits under Structured Streaming's watermark
rule, without running the batches one after another:

* M(k) is the largest event time in batches 0..k (dropped events included);
* batch n drops an event when its window ends at or before M(n-2) minus the
  delay (the late filter uses the watermark of the previous batch, which was
  computed from the batches before that), so batches 0 and 1 drop nothing;
* each batch emits the running totals of the (window, zone) keys its kept
  events touched.

The per-batch table has one row per hour of the stream, so it is small; the
running totals are a window over each key's batches, which is a handful of
rows per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonepulse.config import DEFAULT_PRICING, PricingConfig
from zonepulse.functions.codec import decode_events
from zonepulse.functions.pricing import is_hotspot, surge_multiplier
from zonepulse.functions.timeutil import hour_start
from zonepulse.operators.counting import PRICING_FIELDS, duration_micros, price, window_start_micros
from zonepulse.schemas import RECORD_KEY
from zonepulse.session import shared_root


def hour_groups(raw: DataFrame, cfg: PricingConfig = DEFAULT_PRICING) -> DataFrame:
    """Records aggregated per (broker hour, window, zone): one decode pass, combined map-side.

    ``records`` counts every record, ``timed`` those with an event time (the
    others fall in a null-window group), ``d`` and ``s`` the demand and supply
    events and ``max_ts`` the latest event time.  Every later step of the
    replay works on these groups, whose number is bounded by hours x windows x
    zones, not by the number of events.
    """
    events = decode_events(raw, fields=PRICING_FIELDS, keep=("broker_time",))
    start = window_start_micros(F.col("event_ts"), cfg.window)
    return events.groupBy(
        hour_start(F.col("broker_time")).alias("batch_hour"), start.alias("_start"), "zone_id"
    ).agg(
        F.count(F.lit(1)).alias("records"),
        F.count("event_ts").alias("timed"),
        F.count_if(F.col("event_type") == F.lit(cfg.demand_type)).alias("d"),
        F.count_if(F.col("event_type") == F.lit(cfg.supply_type)).alias("s"),
        F.max("event_ts").alias("max_ts"),
    )


def stored_hour_groups(raw: DataFrame, cfg: PricingConfig = DEFAULT_PRICING) -> DataFrame:
    """:func:`hour_groups` checkpointed to the shared checkpoint folder.

    The replay reads the groups several times (the batch table and
    the per-key work); checkpointing the small aggregate once keeps
    the raw records to a single scan and decode.
    """
    shared_root(raw.sparkSession)
    return hour_groups(raw, cfg).checkpoint(eager=True)


def hourly_batches(groups: DataFrame, cfg: PricingConfig = DEFAULT_PRICING) -> DataFrame:
    """One row per micro-batch: id, hour, input and reject counts, M(n) and the late watermark."""
    per_hour = groups.groupBy("batch_hour").agg(
        F.sum("records").alias("input_rows"),
        F.sum(F.col("records") - F.col("timed")).alias("rejected_rows"),
        F.max("max_ts").alias("_hour_max"),
    )
    # One row per hour of the stream: ordering it in one task is bounded by the time span.
    order = Window.orderBy("batch_hour")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = per_hour.select(
        (F.row_number().over(order) - 1).cast("long").alias("batch_id"),
        "batch_hour",
        "input_rows",
        "rejected_rows",
        F.max("_hour_max").over(upto).alias("max_event_time"),
    )
    late = F.lag("max_event_time", 2).over(Window.orderBy("batch_id"))
    return numbered.withColumn(
        "late_watermark", late - F.expr(f"INTERVAL {cfg.watermark_delay}")
    )


def _attach(df: DataFrame, batches: DataFrame, hour: Column) -> DataFrame:
    """Join each row to its micro-batch; Spark picks the join by the tables' sizes."""
    small = batches.select(F.col("batch_hour").alias("_bh"), "batch_id", "late_watermark")
    return df.join(small, hour == F.col("_bh")).drop("_bh")


def _late(window_end: Column) -> Column:
    return F.coalesce(
        F.col("late_watermark").isNotNull() & (window_end <= F.col("late_watermark")), F.lit(False)
    )


def replay_groups(raw: DataFrame, cfg: PricingConfig = DEFAULT_PRICING) -> tuple[DataFrame, DataFrame]:
    """(timed hour groups tagged with batch_id, window bounds and ``dropped``; per-batch table)."""
    groups = stored_hour_groups(raw, cfg)
    batches = hourly_batches(groups, cfg)
    size = duration_micros(cfg.window)
    timed = groups.where(F.col("timed") > 0)
    tagged = _attach(timed, batches, F.col("batch_hour")).select(
        "batch_id",
        F.timestamp_micros("_start").alias("window_start"),
        F.timestamp_micros(F.col("_start") + F.lit(size)).alias("window_end"),
        "zone_id",
        "timed",
        "d",
        "s",
        "late_watermark",
    )
    return tagged.withColumn("dropped", _late(F.col("window_end"))), batches


def stream_updates(raw: DataFrame, cfg: PricingConfig = DEFAULT_PRICING) -> DataFrame:
    """The update rows each micro-batch emits: running totals of the keys it touched."""
    tagged, _ = replay_groups(raw, cfg)
    kept = tagged.where(~F.col("dropped"))
    running = Window.partitionBy("window_start", "zone_id").orderBy("batch_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = kept.select(
        "batch_id",
        "window_start",
        "window_end",
        "zone_id",
        F.sum("d").over(running).alias("demand_count"),
        F.sum("s").over(running).alias("supply_count"),
    )
    return price(totals, cfg)


def surge_audit(raw: DataFrame, cfg: PricingConfig = DEFAULT_PRICING) -> DataFrame:
    """Results that the stream left wrong because it dropped late events.

    A window's last streamed row holds the total of all events that were kept, so one
    aggregate over the hour groups gives both the streamed and the full result.
    """
    tagged, _ = replay_groups(raw, cfg)
    kept = ~F.col("dropped")
    both = tagged.groupBy("window_start", "zone_id").agg(
        F.sum("d").alias("full_demand"),
        F.sum("s").alias("full_supply"),
        F.sum(F.when(kept, F.col("d")).otherwise(0)).alias("demand"),
        F.sum(F.when(kept, F.col("s")).otherwise(0)).alias("supply"),
        F.bool_or(kept).alias("streamed"),
    )
    full = surge_multiplier(F.col("full_demand"), F.col("full_supply"), cfg)
    streamed = F.when(F.col("streamed"), surge_multiplier(F.col("demand"), F.col("supply"), cfg))
    audited = both.select(
        "window_start",
        "zone_id",
        (F.col("full_demand") - F.col("demand")).alias("lost_demand"),
        (F.col("full_supply") - F.col("supply")).alias("lost_supply"),
        streamed.alias("streamed_multiplier"),
        full.alias("full_multiplier"),
    )
    was_hot = F.coalesce(is_hotspot(F.col("streamed_multiplier"), cfg), F.lit(False))
    wrong = F.col("streamed_multiplier").isNull() | (F.col("lost_demand") > 0) | (F.col("lost_supply") > 0)
    return audited.where(wrong).withColumn("hotspot_changed", was_hot != is_hotspot(F.col("full_multiplier"), cfg))


def late_drops(raw: DataFrame, cfg: PricingConfig = DEFAULT_PRICING) -> DataFrame:
    """Every event dropped as too late, with the watermark that dropped it."""
    batches = hourly_batches(stored_hour_groups(raw, cfg), cfg)
    events = decode_events(raw, fields=PRICING_FIELDS, keep=RECORD_KEY + ("broker_time",))
    size = duration_micros(cfg.window)
    start = window_start_micros(F.col("event_ts"), cfg.window)
    timed = events.where(F.col("event_ts").isNotNull()).withColumn(
        "window_end", F.timestamp_micros(start + F.lit(size))
    )
    tagged = _attach(timed, batches, hour_start(F.col("broker_time")))
    return tagged.where(_late(F.col("window_end"))).select(
        *RECORD_KEY, "batch_id", "zone_id", "event_type", "event_ts", "window_end", "late_watermark"
    )


def batch_progress(raw: DataFrame, cfg: PricingConfig = DEFAULT_PRICING) -> DataFrame:
    """Per micro-batch: input, rejected and dropped rows, updated keys and watermarks."""
    tagged, batches = replay_groups(raw, cfg)
    per_batch = tagged.groupBy("batch_id").agg(
        F.sum(F.when(F.col("dropped"), F.col("timed")).otherwise(0)).alias("dropped_rows"),
        F.count_if(~F.col("dropped")).alias("updated_keys"),
    )
    out = batches.join(per_batch, "batch_id", "left")
    return out.select(
        "batch_id",
        "batch_hour",
        "input_rows",
        "rejected_rows",
        F.coalesce("dropped_rows", F.lit(0)).cast("long").alias("dropped_rows"),
        F.coalesce("updated_keys", F.lit(0)).cast("long").alias("updated_keys"),
        "max_event_time",
        "late_watermark",
    )


def hotspot_alerts(updates: DataFrame) -> DataFrame:
    """Per (window, zone), the first update at which it is a hotspot."""
    hot = updates.where(F.col("is_hotspot"))
    first = F.min_by(F.struct("batch_id", "demand_count", "supply_count", "surge_multiplier"), F.col("batch_id"))
    return hot.groupBy("window_start", "zone_id").agg(first.alias("_a")).select(
        "window_start", "zone_id", "_a.batch_id", "_a.demand_count", "_a.supply_count", "_a.surge_multiplier"
    )
