"""Surge results over the landed event stream, in batch."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse.config import DEFAULT_PRICING, PricingConfig
from zonepulse.functions.codec import decode_events
from zonepulse.functions.pricing import hotspot_label, multiplier_label, surge_tier
from zonepulse.operators.counting import counted_events, surge_results, window_counts, with_ratio
from zonepulse.schemas import RESULT_COLUMNS
from zonepulse.session import job_dir
from zonepulse.sources.events_table import write_rejects_by_day
from zonepulse.sources.results_table import read_results, write_results_by_day
from zonepulse.sources.tables import ride_messages

DAILY_PRICING = replace(DEFAULT_PRICING, window="1 day")
# An example of repricing: 10-minute windows, a lower cap and hotspot bar.
CUSTOM_PRICING = PricingConfig(window="10 minutes", floor=1.0, cap=3.0, hotspot_threshold=1.5)


def decoded_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw record decoded into the ten event fields plus ``event_ts``."""
    return decode_events(ride_messages(spark, base_dir))


def demand_supply_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ride requests and driver pings per zone and 5-minute window."""
    return window_counts(counted_events(ride_messages(spark, base_dir)))


def surge_5min(spark: SparkSession, base_dir: str) -> DataFrame:
    """Multiplier and hotspot flag per zone and 5-minute window: the core result."""
    return surge_results(ride_messages(spark, base_dir)).select(*RESULT_COLUMNS)


def surge_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """The surge result with one-day windows (UTC midnight to midnight)."""
    return surge_results(ride_messages(spark, base_dir), DAILY_PRICING).select(*RESULT_COLUMNS)


def surge_with_pricing(
    spark: SparkSession, base_dir: str, cfg: PricingConfig = CUSTOM_PRICING
) -> DataFrame:
    """The surge result under pricing constants given as parameters."""
    return surge_results(ride_messages(spark, base_dir), cfg).select(*RESULT_COLUMNS)


def demand_supply_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unclamped demand-to-supply ratio per 5-minute window and zone, and whether it is capped."""
    counts = window_counts(counted_events(ride_messages(spark, base_dir)))
    return with_ratio(counts).select(
        "window_start", "zone_id", "demand_count", "supply_count", "ratio", "capped"
    )


def surge_tiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Surge rows with the dashboard's severity tier."""
    rows = surge_results(ride_messages(spark, base_dir))
    return rows.select(
        "window_start",
        "zone_id",
        "demand_count",
        "supply_count",
        "surge_multiplier",
        "is_hotspot",
        surge_tier(F.col("surge_multiplier")).alias("tier"),
    )


def surge_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Display labels of each surge row, as the dashboard prints them."""
    rows = surge_results(ride_messages(spark, base_dir))
    return rows.select(
        "window_start",
        "zone_id",
        "surge_multiplier",
        multiplier_label(F.col("surge_multiplier")).alias("multiplier_label"),
        hotspot_label(F.col("is_hotspot")).alias("hotspot_label"),
    )


def backfill_surge(raw: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Recompute 5-minute surge results for the whole history and store them by day.

    A batch run with no watermark, so late events count.  Records without a
    readable event time are written to the quarantine table.  Rerunning
    replaces the days it covers.
    """
    write_results_by_day(surge_results(raw).select(*RESULT_COLUMNS), table_path)
    write_rejects_by_day(raw, quarantine_path)


def surge_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Backfill the surge results table from the landed stream and read it back."""
    root = job_dir(spark, "surge-backfill")
    backfill_surge(ride_messages(spark, base_dir), f"{root}/surge_results", f"{root}/quarantine")
    return read_results(spark, f"{root}/surge_results")


__all__ = [
    "decoded_messages",
    "demand_supply_counts",
    "demand_supply_ratio",
    "surge_5min",
    "surge_backfill",
    "surge_daily",
    "surge_labels",
    "surge_tiers",
    "surge_with_pricing",
    "backfill_surge",
]
