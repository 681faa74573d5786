"""Demand and supply per zone and event-time window, and the surge result.

One hash aggregate keyed by (window, zone).  Both counters are additive, so
Spark combines them map-side before the shuffle: a zone that carries a third
of all events still sends one partial row per task and window, not its
events.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonepulse.config import DEFAULT_PRICING, PricingConfig
from zonepulse.functions.codec import decode_events
from zonepulse.functions.pricing import demand_ratio, is_hotspot, surge_multiplier

# Event members the pricing path needs; the decoder parses nothing else.
PRICING_FIELDS = ("event_type", "zone_id")


_UNIT_MICROS = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
    "week": 604_800_000_000,
}


def duration_micros(duration: str) -> int:
    """Length of a duration string such as '5 minutes' or '1 day', in microseconds."""
    total = 0
    for amount, unit in re.findall(r"(\d+)\s*([a-z]+?)s?\b", duration.lower()):
        total += int(amount) * _UNIT_MICROS[unit]
    if total <= 0:
        raise ValueError(f"not a positive duration: {duration!r}")
    return total


def window_start_micros(ts: Column, duration: str) -> Column:
    """Start, in epoch microseconds, of the epoch-aligned tumbling window holding ``ts``."""
    us = F.unix_micros(ts)
    return us - F.pmod(us, F.lit(duration_micros(duration)))


def counted_events(raw: DataFrame, keep=()) -> DataFrame:
    """Decoded events as pricing sees them: zone, type and event time.

    Rows whose event time cannot be read stay in (with a null ``event_ts``);
    :func:`window_counts` leaves them out after its map-side combine, so the
    counting path needs no row filter at all.
    """
    return decode_events(raw, fields=PRICING_FIELDS, keep=keep)


def with_archive(raw: DataFrame, archive: DataFrame) -> DataFrame:
    """Events of the stream and the archive together, as pricing sees them.

    Late events of the stream can fall into windows that the archive has too, so
    both have to be counted as one table.
    """
    columns = ("event_ts", *PRICING_FIELDS)
    return decode_events(raw, fields=PRICING_FIELDS, keep=()).select(*columns).unionByName(archive.select(*columns))


def window_counts(
    events: DataFrame,
    cfg: PricingConfig = DEFAULT_PRICING,
    extra: dict[str, Column] | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Count demand and supply per (tumbling window, zone).

    ``events`` needs ``event_ts``, ``event_type`` and ``zone_id``.  Windows are
    aligned to the Unix epoch, start inclusive and end exclusive; events with
    a null time are left out (``extra`` aggregates must ignore them too).  Any event creates its group, so a group of
    lifecycle events only has both counts 0.  The zone is compared as exact
    text and a null zone is its own group.  ``extra`` adds more aggregates.
    ``weight`` names a column that says how many events a row stands for.
    """
    timed = F.col("event_ts").isNotNull()

    def events_of(event_type: str) -> Column:
        matches = timed & (F.col("event_type") == F.lit(event_type))
        if weight is None:
            return F.count_if(matches)
        return F.sum(F.when(matches, F.col(weight)).otherwise(0))

    aggs = [
        events_of(cfg.demand_type).alias("demand_count"),
        events_of(cfg.supply_type).alias("supply_count"),
        F.count("event_ts").alias("_timed"),
    ]
    aggs += [expr.alias(name) for name, expr in (extra or {}).items()]
    size = duration_micros(cfg.window)
    start = window_start_micros(F.col("event_ts"), cfg.window)
    grouped = (
        events.groupBy(start.alias("_start"), F.col("zone_id"))
        .agg(*aggs)
        # Rows without an event time form (null, zone) groups; dropping them
        # after the aggregate keeps the decode a single pass.
        .where(F.col("_timed") > 0)
    )
    return grouped.select(
        F.timestamp_micros(F.col("_start")).alias("window_start"),
        F.timestamp_micros(F.col("_start") + F.lit(size)).alias("window_end"),
        "zone_id",
        "demand_count",
        "supply_count",
        *(extra or {}).keys(),
    )


def price(counts: DataFrame, cfg: PricingConfig = DEFAULT_PRICING) -> DataFrame:
    """Add ``surge_multiplier`` and ``is_hotspot`` to demand/supply counts."""
    m = surge_multiplier(F.col("demand_count"), F.col("supply_count"), cfg)
    return counts.withColumn("surge_multiplier", m).withColumn(
        "is_hotspot", is_hotspot(F.col("surge_multiplier"), cfg)
    )


def with_ratio(counts: DataFrame, cap: float = DEFAULT_PRICING.cap) -> DataFrame:
    """Add the unclamped ``ratio`` and whether the cap would hold it (``capped``)."""
    r = demand_ratio(F.col("demand_count"), F.col("supply_count"))
    return counts.withColumn("ratio", r).withColumn("capped", F.col("ratio") > F.lit(cap))


def surge_results(
    raw: DataFrame,
    cfg: PricingConfig = DEFAULT_PRICING,
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """The surge result rows of raw messages: window, zone, counts and pricing."""
    return price(window_counts(counted_events(raw), cfg, extra), cfg)
