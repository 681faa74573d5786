"""Seeded synthetic ride events and fault injection (late and repeated deliveries).

Every random choice is a :func:`zonepulse.functions.draws.uniform` draw keyed
by the row, so the output does not depend on partitioning and a retried task
reproduces its rows exactly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse.config import DEFAULT_GRID, GridConfig
from zonepulse.functions.codec import event_json, iso_micros_text
from zonepulse.functions.draws import uniform
from zonepulse.functions.zones import zone_code
from zonepulse.operators.positions import with_position

# Shares of the generated event types: 55% ride requests; of the rest, 65% are
# driver pings and the remainder splits evenly over the three lifecycle types.
REQUEST_SHARE = 0.55
AVAILABLE_SHARE = 0.45 * 0.65
LIFECYCLE_SHARE = (1.0 - REQUEST_SHARE - AVAILABLE_SHARE) / 3


def zone_grid(spark: SparkSession, grid: GridConfig = DEFAULT_GRID) -> DataFrame:
    """The grid's zones with their row, column and centre point."""
    cells = spark.range(grid.rows * grid.cols).select(
        (F.col("id") / grid.cols).cast("int").alias("grid_row"),
        (F.col("id") % grid.cols).cast("int").alias("grid_col"),
    )
    return cells.select(
        zone_code(F.col("grid_row"), F.col("grid_col")).alias("zone_id"),
        "grid_row",
        "grid_col",
        (F.lit(grid.origin_lat) + F.lit(grid.step) * F.col("grid_row")).alias("center_lat"),
        (F.lit(grid.origin_lon) + F.lit(grid.step) * F.col("grid_col")).alias("center_lon"),
    )


def _jitter(seed: int, purpose: str, key: Column, half_width: float) -> Column:
    return (uniform(seed, purpose, key) * 2 - 1) * F.lit(half_width)


def generate_events(
    spark: SparkSession,
    n: int,
    start: dt.datetime,
    rate_per_second: float = 5.0,
    seed: int = 42,
    grid: GridConfig = DEFAULT_GRID,
    partitions: int | None = None,
) -> DataFrame:
    """``n`` ride events at ``rate_per_second`` from ``start``, as the producer emits them.

    Zones are uniform over the grid; pickups fall within half a cell of the
    zone centre and drop-offs within 0.03 degrees of the pickup.  Requests
    have no driver; driver pings have no rider and no drop-off.  Columns are
    the ten event fields plus ``event_ts`` and the row ``id``.
    """
    return events_from_ids(spark.range(0, n, 1, partitions), start, rate_per_second, seed, grid)


def synthetic_stream(
    spark: SparkSession,
    rows_per_batch: int,
    start: dt.datetime,
    rate_per_second: float = 5.0,
    seed: int = 42,
    grid: GridConfig = DEFAULT_GRID,
) -> DataFrame:
    """An unbounded stream of generated raw records, ``rows_per_batch`` per micro-batch.

    Built on the ``rate-micro-batch`` source, whose row numbers are
    deterministic per batch, so a replayed batch regenerates the same events.
    """
    ids = (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", str(rows_per_batch))
        .load()
        .select(F.col("value").alias("id"))
    )
    return as_messages(events_from_ids(ids, start, rate_per_second, seed, grid))


def events_from_ids(
    ids: DataFrame,
    start: dt.datetime,
    rate_per_second: float = 5.0,
    seed: int = 42,
    grid: GridConfig = DEFAULT_GRID,
) -> DataFrame:
    """Generated events for a DataFrame of row numbers ``id`` (batch or streaming)."""
    i = F.col("id")
    cell = F.floor(uniform(seed, "zone", i) * grid.rows * grid.cols).cast("int")
    r, c = (cell / grid.cols).cast("int"), cell % grid.cols
    u = uniform(seed, "type", i)
    etype = (
        F.when(u < REQUEST_SHARE, "ride_request")
        .when(u < REQUEST_SHARE + AVAILABLE_SHARE, "driver_available")
        .when(u < REQUEST_SHARE + AVAILABLE_SHARE + LIFECYCLE_SHARE, "ride_accepted")
        .when(u < REQUEST_SHARE + AVAILABLE_SHARE + 2 * LIFECYCLE_SHARE, "ride_started")
        .otherwise("ride_completed")
    )
    lat = F.lit(grid.origin_lat) + F.lit(grid.step) * r + _jitter(seed, "plat", i, grid.step / 2)
    lon = F.lit(grid.origin_lon) + F.lit(grid.step) * c + _jitter(seed, "plon", i, grid.step / 2)
    base = ids.select(
        "id",
        F.concat(F.lit("REQ-"), F.upper(F.substring(F.md5(F.concat_ws("|", F.lit(seed), F.lit("req"), i)), 1, 10))).alias("request_id"),
        F.concat(F.lit("RDR-"), (F.floor(uniform(seed, "rider", i) * 90000) + 10000).cast("string")).alias("_rider"),
        F.concat(F.lit("DRV-"), (F.floor(uniform(seed, "driver", i) * 9000) + 1000).cast("string")).alias("_driver"),
        etype.alias("event_type"),
        lat.alias("_lat"),
        lon.alias("_lon"),
        (lat + _jitter(seed, "dlat", i, 0.03)).alias("_dlat"),
        (lon + _jitter(seed, "dlon", i, 0.03)).alias("_dlon"),
        zone_code(r, c).alias("zone_id"),
        F.timestamp_micros(
            F.lit(int(start.timestamp() * 1_000_000)) + (i * F.lit(1_000_000.0 / rate_per_second)).cast("long")
        ).alias("event_ts"),
    )
    is_req = F.col("event_type") == "ride_request"
    is_avail = F.col("event_type") == "driver_available"
    return base.select(
        "id",
        "request_id",
        F.when(~is_avail, F.col("_rider")).alias("rider_id"),
        F.when(~is_req, F.col("_driver")).alias("driver_id"),
        "event_type",
        F.round("_lat", 6).alias("pickup_lat"),
        F.round("_lon", 6).alias("pickup_lon"),
        F.when(~is_avail, F.round("_dlat", 6)).alias("dropoff_lat"),
        F.when(~is_avail, F.round("_dlon", 6)).alias("dropoff_lon"),
        "zone_id",
        iso_micros_text(F.col("event_ts")).alias("event_time"),
        "event_ts",
    )


def as_messages(events: DataFrame, topic: str = "ride-events", partitions: int = 6) -> DataFrame:
    """Generated events as landed raw records (UTF-8 JSON values, unkeyed)."""
    part = (F.col("id") % partitions).cast("int")
    return events.select(
        part.alias("kafka_partition"),
        (F.col("id") / partitions).cast("long").alias("kafka_offset"),
        F.lit(topic).alias("topic"),
        F.col("event_ts").alias("broker_time"),
        F.lit(0).alias("timestamp_type"),
        F.lit(None).cast("binary").alias("msg_key"),
        F.encode(event_json(events), "UTF-8").alias("value"),
    )


def inject_late(
    events: DataFrame,
    key: list[str],
    share: float = 0.10,
    min_shift_minutes: float = 1.0,
    max_shift_minutes: float = 5.0,
    seed: int = 42,
) -> DataFrame:
    """Back-date a random ``share`` of events by a uniform shift, at microsecond precision.

    Each event is chosen independently from (seed, its key); arrival order is
    left alone.  Adds ``is_late``, ``shifted_ts`` and ``event_time_text``.
    """
    keys = [F.col(k) for k in key]
    late = uniform(seed, "late", *keys) < F.lit(share)
    lo = int(min_shift_minutes * 60_000_000)
    span = int((max_shift_minutes - min_shift_minutes) * 60_000_000)
    shift = F.lit(lo) + F.floor(uniform(seed, "shift", *keys) * F.lit(span)).cast("long")
    shifted = F.when(late, F.timestamp_micros(F.unix_micros(F.col("event_ts")) - shift)).otherwise(
        F.col("event_ts")
    )
    return (
        events.withColumn("is_late", late)
        .withColumn("shifted_ts", shifted)
        .withColumn("event_time_text", iso_micros_text(F.col("shifted_ts")))
    )


def inject_duplicates(
    records: DataFrame,
    order: list[Column],
    key: list[str],
    share: float = 0.05,
    lookback: int = 20,
    seed: int = 42,
) -> DataFrame:
    """Replace a random ``share`` of records with exact copies of recent originals.

    Records are numbered 0.. in ``order`` (stream order).  A position from
    ``lookback`` on is replaced with probability ``share``; it takes the value
    of a position 1..lookback earlier that was not itself replaced, chosen
    uniformly.  Whether a position is replaced is a pure function of (seed,
    position), so each row finds its candidates without looking at other
    rows.  The row count is unchanged.  Adds ``position`` and ``source_position``.

    Only the columns of ``key`` (unique) and ``order`` are numbered and matched.  The
    values are moved once, each to the positions that use it.
    """

    def replaced(p: Column) -> Column:
        return (p >= F.lit(lookback)) & (uniform(seed, "dup", p) < F.lit(share))

    others = [c for c in records.columns if c != "value"]
    numbered = with_position(records.select(others), order, "position", start=0)
    p = F.col("position")
    candidates = F.filter(F.sequence(p - F.lit(lookback), p - F.lit(1)), lambda q: ~replaced(q))
    n = F.size(candidates)
    pick = F.element_at(candidates, (F.floor(uniform(seed, "source", p) * n) + 1).cast("int"))
    chosen = numbered.withColumn("source_position", F.when(replaced(p) & (n > 0), pick).otherwise(p))
    own = F.struct(*key)
    sources = numbered.select(p.alias("_position"), own.alias("_source"))
    copies = chosen.where(F.col("source_position") != p).join(sources, F.col("source_position") == F.col("_position"))
    used = chosen.where(F.col("source_position") == p).withColumn("_source", own).unionByName(copies.drop("_position"))
    values = records.select(own.alias("_key"), "value")
    return used.join(values, F.col("_source") == F.col("_key")).drop("_source", "_key")
