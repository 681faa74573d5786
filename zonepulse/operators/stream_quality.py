"""Checks of the raw stream: rejects, repeats, lag, offsets and zone codes."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonepulse.config import DEFAULT_GRID, LIFECYCLE_TYPES, GridConfig
from zonepulse.functions.codec import decode_events, followed, payload_text, stands_alone
from zonepulse.functions.timeutil import hour_start, utc_day
from zonepulse.functions.zones import cell_edges, exact, grid_col, grid_row, implied_zone, on_grid
from zonepulse.schemas import RECORD_KEY


def rejects(raw: DataFrame) -> DataFrame:
    """Records that cannot be counted because no event time can be read.

    ``reason`` is 'not_an_object' (value null or not exactly one JSON object),
    'no_event_time' (member missing, null or not a JSON string) or
    'bad_event_time' (text that is not an ISO-8601 date-time).  The payload is
    kept as text for inspection.  The JSON structure is only examined for the
    rejected records, which are few.
    """
    decoded = decode_events(raw, fields=(), keep=RECORD_KEY + ("broker_time", "value"))
    bad = decoded.where(F.col("event_ts").isNull())
    text = payload_text(F.col("value"))
    v = F.try_parse_json(text)
    shape = F.schema_of_variant(v)
    alone = stands_alone(text, followed(text, "_event", "_end"))
    is_object = F.coalesce(shape.startswith("OBJECT") & alone, F.lit(False))
    member = F.schema_of_variant(F.try_variant_get(v, "$.event_time", "variant"))
    reason = (
        F.when(F.col("value").isNull() | ~is_object, "not_an_object")
        .when(F.coalesce(member != F.lit("STRING"), F.lit(True)), "no_event_time")
        .otherwise("bad_event_time")
    )
    return bad.select(*RECORD_KEY, "broker_time", reason.alias("reason"), text.alias("payload"))


def partition_offsets(raw: DataFrame) -> DataFrame:
    """Offset range, gaps, broker-time span and empty values per topic partition."""
    agg = raw.groupBy("topic", "kafka_partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("kafka_offset").alias("min_offset"),
        F.max("kafka_offset").alias("max_offset"),
        F.min("broker_time").alias("first_broker_time"),
        F.max("broker_time").alias("last_broker_time"),
        F.count_if(F.col("value").isNull() | (F.length("value") == 0)).alias("empty_values"),
    )
    missing = F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")
    return agg.select(
        "topic", "kafka_partition", "records", "min_offset", "max_offset",
        missing.alias("missing_offsets"), "first_broker_time", "last_broker_time", "empty_values",
    )


def duplicate_payloads(raw: DataFrame) -> DataFrame:
    """Byte-identical repeated deliveries per (arrival day, zone).

    A payload determines its request id, so distinct payloads are counted
    within each (day, zone, request_id) group and then summed: three
    aggregation levels, each on the previous level's much smaller output.
    Payloads are compared through a SHA-256 digest so the shuffle carries 32
    bytes instead of the payload.
    """
    decoded = decode_events(
        raw, fields=("request_id", "zone_id"), keep=("broker_time", "value"), with_ts=False
    )
    keyed = decoded.select(
        utc_day(F.col("broker_time")).alias("arrival_day"),
        "zone_id",
        "request_id",
        F.sha2(F.col("value"), 256).alias("digest"),
    )
    per_value = keyed.groupBy("arrival_day", "zone_id", "request_id", "digest").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_request = per_value.groupBy("arrival_day", "zone_id", "request_id").agg(
        F.sum("n").alias("records"), F.count(F.lit(1)).alias("values")
    )
    out = per_request.groupBy("arrival_day", "zone_id").agg(
        F.sum("records").alias("records"),
        F.sum("values").alias("distinct_values"),
        F.count_if(F.col("request_id").isNotNull() & (F.col("records") > 1)).alias("repeated_requests"),
    )
    return out.select(
        "arrival_day", "zone_id", "records", "distinct_values",
        (F.col("records") - F.col("distinct_values")).alias("extra_copies"), "repeated_requests",
    )


def event_type_mix(raw: DataFrame) -> DataFrame:
    """Records per (zone, exact event type) and their share of the zone's records."""
    decoded = decode_events(raw, fields=("zone_id", "event_type"), keep=(), with_ts=False)
    counts = decoded.groupBy("zone_id", "event_type").agg(F.count(F.lit(1)).alias("events"))
    # One row per (zone, type) pair: the window runs over the small aggregate.
    zone_total = F.sum("events").over(Window.partitionBy("zone_id"))
    return counts.withColumn("share", F.col("events") / zone_total)


def zone_codes(raw: DataFrame, grid: GridConfig = DEFAULT_GRID) -> DataFrame:
    """Each distinct zone text with its record count, grid cell and on-grid flag."""
    decoded = decode_events(raw, fields=("zone_id",), keep=(), with_ts=False)
    counts = decoded.groupBy("zone_id").agg(F.count(F.lit(1)).alias("events"))
    z = F.col("zone_id")
    return counts.select(
        "zone_id", "events", grid_row(z).alias("grid_row"), grid_col(z).alias("grid_col"),
        on_grid(z, grid).alias("on_grid"),
    )


def zone_mismatch(raw: DataFrame, grid: GridConfig = DEFAULT_GRID) -> DataFrame:
    """Events whose pickup point lies outside the grid cell of the zone they name."""
    decoded = decode_events(raw, fields=("zone_id", "pickup_lat", "pickup_lon"), with_ts=False)
    z = F.col("zone_id")
    r, c = grid_row(z), grid_col(z)
    lat, lon = F.col("pickup_lat"), F.col("pickup_lon")
    named = (r < grid.rows) & (c < grid.cols) & lat.isNotNull() & lon.isNotNull()
    lat_lo, lat_hi = cell_edges(grid.origin_lat, grid.step, 1)[0]
    lon_lo, lon_hi = cell_edges(grid.origin_lon, grid.step, 1)[0]
    step = F.lit(Decimal(repr(grid.step)))
    xlat, xlon = exact(lat), exact(lon)
    inside = (
        (xlat >= F.lit(lat_lo) + step * r)
        & (xlat < F.lit(lat_hi) + step * r)
        & (xlon >= F.lit(lon_lo) + step * c)
        & (xlon < F.lit(lon_hi) + step * c)
    )
    return decoded.where(named & ~inside).select(
        *RECORD_KEY, "zone_id", "pickup_lat", "pickup_lon",
        implied_zone(lat, lon, grid).alias("implied_zone"),
    )


def _lag_micros():
    return F.unix_micros(F.col("broker_time")) - F.unix_micros(F.col("event_ts"))


def late_event_share(raw: DataFrame) -> DataFrame:
    """Late and early arrivals per (UTC hour of arrival, zone)."""
    ev = decode_events(raw, fields=("zone_id",), keep=("broker_time",))
    lag = _lag_micros()
    agg = (
        ev.where(F.col("event_ts").isNotNull())
        .groupBy(hour_start(F.col("broker_time")).alias("arrival_hour"), "zone_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(lag > 60_000_000).alias("late_1m"),
            F.count_if(lag > 300_000_000).alias("late_5m"),
            F.count_if(lag < 0).alias("ahead"),
        )
    )
    return agg.withColumn("late_share", F.col("late_1m") / F.col("events"))


def ingest_lag_quantiles(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50 / p90 / p99 and exact maximum of arrival lag (seconds) per zone.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across tasks, so a busy zone costs no more memory than a quiet one; its
    rank error is at most events / accuracy.
    """
    ev = decode_events(raw, fields=("zone_id",), keep=("broker_time",))
    lag = (_lag_micros() / F.lit(1_000_000.0)).alias("lag")
    timed = ev.where(F.col("event_ts").isNotNull()).select("zone_id", lag)
    agg = timed.groupBy("zone_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy).alias("_q"),
        F.max("lag").alias("max_lag"),
    )
    return agg.select(
        "zone_id", "events", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"), "max_lag",
    )


def lifecycle_counts(raw: DataFrame) -> DataFrame:
    """Hourly acceptances, starts and completions per zone."""
    ev = decode_events(raw, fields=("zone_id", "event_type"), keep=())
    t = F.col("event_type")
    kept = ev.where(F.col("event_ts").isNotNull() & t.isin(*LIFECYCLE_TYPES))
    return kept.groupBy(hour_start(F.col("event_ts")).alias("hour_start"), "zone_id").agg(
        F.count_if(t == "ride_accepted").alias("accepted"),
        F.count_if(t == "ride_started").alias("started"),
        F.count_if(t == "ride_completed").alias("completed"),
    )


def active_riders(raw: DataFrame, exact: bool = True, lg_k: int = 14) -> DataFrame:
    """Distinct requesting riders and available drivers per (UTC day, zone).

    The exact form lets Spark rewrite the two distinct counts into a
    two-phase aggregate (deduplicate (group, id) pairs, then count).  The
    approximate form keeps one mergeable HLL sketch per group instead
    (2^lg_k buckets, about 0.8% standard error at 14).  The sketch keeps a
    list of hashed ids while a group is small, so small groups are counted
    exactly rather than with a birthday-collision error.
    """
    ev = decode_events(raw, fields=("zone_id", "event_type", "rider_id", "driver_id"), keep=())
    rider = F.when(F.col("event_type") == "ride_request", F.col("rider_id"))
    driver = F.when(F.col("event_type") == "driver_available", F.col("driver_id"))
    timed = ev.where(F.col("event_ts").isNotNull()).select(
        utc_day(F.col("event_ts")).alias("day"), "zone_id", rider.alias("r"), driver.alias("d")
    )
    if exact:
        aggs = [F.count_distinct("r").alias("riders"), F.count_distinct("d").alias("drivers")]
    else:
        aggs = [
            F.hll_sketch_estimate(F.hll_sketch_agg("r", lg_k)).alias("riders"),
            F.hll_sketch_estimate(F.hll_sketch_agg("d", lg_k)).alias("drivers"),
        ]
    return timed.groupBy("day", "zone_id").agg(*aggs)
