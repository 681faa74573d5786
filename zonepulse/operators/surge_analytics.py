"""Reports built on the surge result rows: summaries, profiles, episodes, clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonepulse.config import DEFAULT_GRID, DEFAULT_PRICING, GridConfig, PricingConfig
from zonepulse.functions.codec import decode_events
from zonepulse.functions.pricing import demand_ratio, surge_tier
from zonepulse.functions.timeutil import utc_day
from zonepulse.functions.zones import grid_col, grid_row, zone_code
from zonepulse.operators.counting import (
    counted_events,
    duration_micros,
    price,
    window_counts,
    window_start_micros,
)


def zone_summary(raw: DataFrame, cfg: PricingConfig = DEFAULT_PRICING) -> DataFrame:
    """One line per zone: traffic, demand, supply, hotspot and capped windows, peak surge.

    The per-window aggregate also counts every timed event, so one scan of
    the stream feeds both the event totals and the window statistics.
    """
    rows = price(
        window_counts(counted_events(raw), cfg, {"events": F.count("event_ts")}), cfg
    )
    ratio = demand_ratio(F.col("demand_count"), F.col("supply_count"))
    return rows.groupBy("zone_id").agg(
        F.sum("events").alias("events"),
        F.sum("demand_count").alias("demand_count"),
        F.sum("supply_count").alias("supply_count"),
        F.count(F.lit(1)).alias("windows"),
        F.count_if("is_hotspot").alias("hotspot_windows"),
        F.count_if(ratio > F.lit(cfg.cap)).alias("capped_windows"),
        F.max("surge_multiplier").alias("max_multiplier"),
        F.min("window_start").alias("first_window"),
        F.max("window_start").alias("last_window"),
    )


def zone_hour_profile(rows: DataFrame) -> DataFrame:
    """Mean multiplier and hotspot share per (zone, UTC hour of day) over windows with traffic."""
    return rows.groupBy("zone_id", F.hour("window_start").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("windows"),
        F.avg("surge_multiplier").alias("mean_multiplier"),
        F.avg(F.col("is_hotspot").cast("double")).alias("hotspot_share"),
        F.sum("demand_count").alias("demand_count"),
        F.sum("supply_count").alias("supply_count"),
    )


def zone_hour_of_week_profile(rows: DataFrame) -> DataFrame:
    """Mean multiplier and hotspot share per (zone, UTC hour of the week, from Monday 0:00) over windows with traffic."""
    hour = F.weekday("window_start") * 24 + F.hour("window_start")
    return rows.groupBy("zone_id", hour.alias("hour_of_week")).agg(
        F.count(F.lit(1)).alias("windows"),
        F.avg("surge_multiplier").alias("mean_multiplier"),
        F.avg(F.col("is_hotspot").cast("double")).alias("hotspot_share"),
    )


def tier_minutes(rows: DataFrame, cfg: PricingConfig = DEFAULT_PRICING) -> DataFrame:
    """Minutes per (zone, UTC day) in each surge tier, and hotspot minutes."""
    minutes = duration_micros(cfg.window) // 60_000_000
    tier = surge_tier(F.col("surge_multiplier"), cfg)

    def mins(cond):
        return (F.count_if(cond) * F.lit(minutes)).cast("long")

    return rows.groupBy("zone_id", utc_day(F.col("window_start")).alias("day")).agg(
        mins(tier == "normal").alias("normal_minutes"),
        mins(tier == "elevated").alias("elevated_minutes"),
        mins(tier == "active").alias("active_minutes"),
        mins(F.col("is_hotspot")).alias("hotspot_minutes"),
    )


def multiplier_quantiles(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of the multiplier per zone."""
    agg = rows.groupBy("zone_id").agg(
        F.count(F.lit(1)).alias("windows"),
        F.percentile_approx("surge_multiplier", [0.5, 0.95], accuracy).alias("_q"),
    )
    return agg.select("zone_id", "windows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def hotspot_episodes(rows: DataFrame, cfg: PricingConfig = DEFAULT_PRICING) -> DataFrame:
    """Maximal runs of back-to-back hotspot windows per zone.

    Gaps and islands: among a zone's hotspot rows in time order, window index
    minus row number is constant exactly along a run of adjacent windows.  A
    zone's partition holds at most one row per window of the time span.
    """
    size = duration_micros(cfg.window)
    hot = rows.where(F.col("is_hotspot"))
    idx = F.floor(F.unix_micros(F.col("window_start")) / F.lit(size))
    rn = F.row_number().over(Window.partitionBy("zone_id").orderBy("window_start"))
    runs = hot.withColumn("_run", idx - rn)
    return runs.groupBy("zone_id", "_run").agg(
        F.min("window_start").alias("episode_start"),
        F.max("window_end").alias("episode_end"),
        F.count(F.lit(1)).alias("windows"),
        F.max("surge_multiplier").alias("peak_multiplier"),
        F.sum("demand_count").alias("demand_count"),
    ).drop("_run")


def hotspot_clusters(rows: DataFrame, grid: GridConfig = DEFAULT_GRID) -> DataFrame:
    """Hotspot zones of each window grouped into clusters of edge-adjacent grid cells.

    Each window's hotspot cells form one bit mask per grid row, built by
    ``bit_or`` over the window's rows; a window holds at most one row per cell,
    so that partition is bounded by the grid size.  Each row then floods its own
    bit through the masks (left, right, and from the grid rows above and below)
    inside a higher-order ``aggregate``: after as many steps as there are cells
    the bits reached are its cluster.  The cluster id is the zone of the first
    bit, which is the smallest code in binary order.  Everything stays in the JVM.
    """
    z = F.col("zone_id")
    on = rows.where(
        F.col("is_hotspot") & (grid_row(z) < grid.rows) & (grid_col(z) < grid.cols)
    ).select("window_start", "zone_id", grid_row(z).alias("row"), grid_col(z).alias("col"))
    on = on.withColumn("bit", F.expr("shiftleft(1, col)"))
    window = Window.partitionBy("window_start")
    masks = [F.bit_or(F.when(F.col("row") == i, F.col("bit")).otherwise(0)).over(window) for i in range(grid.rows)]
    masked = on.withColumn("masks", F.array(*masks))

    def grow(reached, _):
        def in_row(bits, i):
            above, below = (F.coalesce(F.get(reached, i + step), F.lit(0)) for step in (-1, 1))
            near = bits.bitwiseOR(F.shiftleft(bits, 1)).bitwiseOR(F.shiftright(bits, 1))
            return near.bitwiseOR(above).bitwiseOR(below).bitwiseAND(F.get("masks", i))

        return F.transform(reached, in_row)

    own = F.transform("masks", lambda _, i: F.when(i == F.col("row"), F.col("bit")).otherwise(0))
    flooded = masked.withColumn("cluster", F.aggregate(F.sequence(F.lit(1), F.lit(grid.rows * grid.cols)), own, grow))
    first_row = F.array_position(F.transform("cluster", lambda bits: bits > 0), True).cast("int") - 1
    first_bits = F.get("cluster", first_row)
    first_col = F.bit_count(first_bits.bitwiseAND(-first_bits) - 1).cast("int")
    return flooded.select(
        "window_start",
        "zone_id",
        zone_code(first_row, first_col).alias("cluster_id"),
        F.aggregate("cluster", F.lit(0), lambda n, bits: n + F.bit_count(bits).cast("int")).alias("cluster_size"),
    )


def dedup_surge(raw: DataFrame, cfg: PricingConfig = DEFAULT_PRICING) -> DataFrame:
    """Surge rows counting each request id once: its earliest delivery decides.

    Deliveries sharing a non-null request id are reduced to the earliest by
    (broker_time, partition, offset) with ``min_by``.  If that earliest copy has
    no readable time, the request is not counted.  Events without a request id
    all count; the same aggregate counts them by window, zone and type, so one
    pass serves both and nearby repeats combine before the shuffle.
    """
    ev = decode_events(
        raw,
        fields=("request_id", "event_type", "zone_id"),
        keep=("broker_time", "kafka_partition", "kafka_offset"),
    )
    start = F.timestamp_micros(window_start_micros(F.col("event_ts"), cfg.window))
    event = F.struct(start.alias("event_ts"), "event_type", "zone_id")
    deliveries = (
        ev.select(
            "request_id",
            F.when(F.col("request_id").isNull(), event).alias("anonymous"),
            event.alias("event"),
            F.struct("broker_time", "kafka_partition", "kafka_offset").alias("delivery"),
        )
        .groupBy("request_id", "anonymous")
        .agg(F.min_by("event", "delivery").alias("first"), F.count("*").alias("deliveries"))
    )
    counted = deliveries.select(
        "first.*", F.when(F.col("request_id").isNull(), F.col("deliveries")).otherwise(1).alias("events")
    )
    return price(window_counts(counted, cfg, weight="events"), cfg)
