"""Who is at work: drivers' shifts, and people active over any period from stored hourly sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonepulse.config import DEFAULT_PRICING, PricingConfig
from zonepulse.functions.codec import decode_events
from zonepulse.functions.timeutil import hour_start, utc_day
from zonepulse.operators.counting import duration_micros, window_start_micros

RIDE_COMPLETED = "ride_completed"

#: log2 of a sketch's registers: 16,384 give a standard error below 1%.
SKETCH_SIZE = 14


def driver_shifts(raw: DataFrame, pause: str = "2 hours") -> DataFrame:
    """Each driver's events grouped into shifts, which longer pauses than ``pause`` divide.

    Events within one stretch of the clock as long as the pause always belong
    together, so they are combined before the shuffle.  What is left, a few rows
    per driver and ride, is then merged in order of time.  Columns: driver_id,
    shift_start, shift_end, zones (sorted), rides (distinct completed requests).
    """
    events = decode_events(raw, fields=("driver_id", "request_id", "event_type", "zone_id"), keep=())
    ride = F.when(F.col("event_type") == RIDE_COMPLETED, F.col("request_id"))
    stretches = (
        events.where(F.col("driver_id").isNotNull() & F.col("event_ts").isNotNull())
        .groupBy("driver_id", window_start_micros(F.col("event_ts"), pause).alias("stretch"), ride.alias("ride"))
        .agg(F.min("event_ts").alias("first"), F.max("event_ts").alias("last"), F.collect_set("zone_id").alias("zones"))
    )
    in_order = Window.partitionBy("driver_id").orderBy("first", "last", "ride")
    latest_before = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    idle = F.unix_micros("first") - F.unix_micros(latest_before)
    begins = F.when(idle > duration_micros(pause), 1).otherwise(0)
    shift = F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        stretches.withColumn("begins", begins)
        .withColumn("shift", shift)
        # a ride's events may lie in several stretches of one shift
        .groupBy("driver_id", "shift", "ride")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.flatten(F.collect_set("zones")).alias("zones"))
        .groupBy("driver_id", "shift")
        .agg(
            F.min("first").alias("shift_start"),
            F.max("last").alias("shift_end"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.array_distinct("zones"))))).alias("zones"),
            F.count("ride").alias("rides"),
        )
        .drop("shift")
    )


def hourly_activity(raw: DataFrame, cfg: PricingConfig = DEFAULT_PRICING) -> DataFrame:
    """Sketches of the riders requesting and drivers available, per zone, hour and day of arrival.

    A sketch takes no notice of repeats and can be merged with others, so any longer
    period is answered from a few of them without reading events again.
    """
    events = decode_events(raw, fields=("rider_id", "driver_id", "event_type", "zone_id"), keep=("broker_time",))

    def sketch(person: str, event_type: str) -> Column:
        return F.hll_sketch_agg(F.when(F.col("event_type") == event_type, F.col(person)), SKETCH_SIZE)

    return (
        events.where(F.col("event_ts").isNotNull())
        .groupBy(utc_day(F.col("broker_time")).alias("arrival_day"), hour_start(F.col("event_ts")).alias("hour"), "zone_id")
        .agg(sketch("rider_id", cfg.demand_type).alias("riders"), sketch("driver_id", cfg.supply_type).alias("drivers"))
    )


def store_activity(raw: DataFrame, path: str) -> None:
    """Add the activity in ``raw``, which holds whole days of arrivals, to the sketches stored at ``path``.

    A day's arrivals replace what was stored for that day before, so days can be
    delivered one by one and again.
    """
    hourly_activity(raw).repartition("arrival_day").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("arrival_day").parquet(path)


def active_people(spark: SparkSession, path: str, hours: int = 24) -> DataFrame:
    """Approximate distinct riders and drivers per zone in the ``hours`` before each full hour.

    Every stored hour is handed to the full hours that look back on it.
    """
    later = F.explode(F.sequence(F.lit(1), F.lit(hours)))
    stored = spark.read.parquet(path).groupBy("hour", "zone_id").agg(
        F.hll_union_agg("riders").alias("riders"), F.hll_union_agg("drivers").alias("drivers")
    )
    return (
        stored.withColumn("later", later)
        .groupBy((F.col("hour") + F.make_dt_interval(hours=F.col("later"))).alias("as_of"), "zone_id")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("riders")).alias("riders"),
            F.hll_sketch_estimate(F.hll_union_agg("drivers")).alias("drivers"),
        )
    )
