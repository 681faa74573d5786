"""Questions about rides: what a request cost, where riders go, which hours are unusual, where to send drivers."""

from __future__ import annotations

import datetime as dt
from collections import deque

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonepulse.config import DEFAULT_GRID, DEFAULT_PRICING, GridConfig, PricingConfig
from zonepulse.functions.codec import decode_events
from zonepulse.functions.timeutil import hour_start, utc_day
from zonepulse.functions.zones import implied_zone, on_grid, zone_code
from zonepulse.operators.counting import surge_results, window_start_micros, with_archive
from zonepulse.schemas import RECORD_KEY


def ride_quotes(raw: DataFrame, cfg: PricingConfig = DEFAULT_PRICING) -> DataFrame:
    """Each ride request with the multiplier of its zone's newest finished window.

    The request itself gives its zone a result row for the window that holds it,
    so the window in force is the row before that one.  Stepping back over the
    small result table leaves one plain equality join with the requests, and
    no request is sorted or grouped by zone.  A zone's first window costs the floor.
    """
    before = Window.partitionBy("zone_id").orderBy("window_start")
    in_force = surge_results(raw, cfg).select(
        F.unix_micros("window_start").alias("_window"),
        F.col("zone_id").alias("_zone"),
        F.lag("window_start").over(before).alias("priced_window"),
        F.coalesce(F.lag("surge_multiplier").over(before), F.lit(cfg.floor)).alias("surge_multiplier"),
        F.coalesce(F.lag("is_hotspot").over(before), F.lit(False)).alias("is_hotspot"),
    )
    events = decode_events(raw, fields=("request_id", "rider_id", "event_type", "zone_id"))
    requests = events.where(F.col("event_ts").isNotNull() & (F.col("event_type") == cfg.demand_type))
    same_window = window_start_micros(F.col("event_ts"), cfg.window) == F.col("_window")
    return requests.join(in_force, same_window & F.col("zone_id").eqNullSafe(F.col("_zone"))).select(
        *RECORD_KEY, "request_id", "rider_id", "zone_id", "event_ts", "priced_window", "surge_multiplier", "is_hotspot"
    )


def trip_flows(
    raw: DataFrame, cfg: PricingConfig = DEFAULT_PRICING, grid: GridConfig = DEFAULT_GRID
) -> DataFrame:
    """Ride requests per (UTC day, pickup zone, drop-off cell) and their share of the day and pickup zone."""
    events = decode_events(raw, fields=("event_type", "zone_id", "dropoff_lat", "dropoff_lon"), keep=())
    requests = events.where(F.col("event_ts").isNotNull() & (F.col("event_type") == cfg.demand_type)).select(
        utc_day(F.col("event_ts")).alias("day"),
        "zone_id",
        implied_zone(F.col("dropoff_lat"), F.col("dropoff_lon"), grid).alias("dropoff_zone"),
    )
    flows = requests.groupBy("day", "zone_id", "dropoff_zone").agg(F.count(F.lit(1)).alias("requests"))
    # at most one row per drop-off cell in a window
    total = F.sum("requests").over(Window.partitionBy("day", "zone_id"))
    return flows.withColumn("share", F.col("requests") / total)


def unusual_demand(
    raw: DataFrame,
    archive: DataFrame,
    first_day: dt.date,
    days: int = 7,
    weeks: int = 4,
    deviations: float = 3.0,
    cfg: PricingConfig = DEFAULT_PRICING,
    grid: GridConfig = DEFAULT_GRID,
) -> DataFrame:
    """Hourly demand per grid zone against the mean of the same hour in the ``weeks`` before.

    An hour is unusual when demand is more than ``deviations`` standard deviations
    of a Poisson count from its usual value (taken as at least 1).  Events of
    the stream and the archive are counted together, because late ones can fall
    on either side of the turn between them.  Each hourly count is then handed to
    the later weeks that compare with it, which needs no self-join.
    """
    start = dt.datetime.combine(first_day, dt.time())
    end = start + dt.timedelta(days=days)
    events = with_archive(raw, archive)

    def instant(t: dt.datetime):
        return F.lit(f"{t.isoformat()}Z").cast("timestamp")

    counts = (
        events.where(
            (F.col("event_type") == cfg.demand_type)
            & (F.col("event_ts") >= instant(start - dt.timedelta(weeks=weeks)))
            & (F.col("event_ts") < instant(end))
            & on_grid(F.col("zone_id"), grid)
        )
        .groupBy(hour_start(F.col("event_ts")).alias("hour"), "zone_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    weeks_later = F.explode(F.sequence(F.lit(0), F.lit(weeks))).alias("week")
    known = (
        counts.select("hour", "zone_id", "n", weeks_later)
        .groupBy((F.col("hour") + F.make_dt_interval(F.col("week") * 7)).alias("hour_start"), "zone_id")
        .agg(
            F.sum(F.when(F.col("week") == 0, F.col("n"))).alias("now"),
            F.sum(F.when(F.col("week") > 0, F.col("n"))).alias("past"),
        )
    )
    cells = grid.rows * grid.cols
    slot = F.col("id")
    cell = (slot % cells).cast("int")
    hours = raw.sparkSession.range(days * 24 * cells).select(
        (instant(start) + F.make_dt_interval(hours=F.floor(slot / cells).cast("int"))).alias("hour_start"),
        zone_code(F.floor(cell / grid.cols).cast("int"), cell % grid.cols).alias("zone_id"),
    )
    demand = hours.join(known, ["hour_start", "zone_id"], "left").select(
        "hour_start",
        "zone_id",
        F.coalesce("now", F.lit(0)).cast("long").alias("demand_count"),
        (F.coalesce("past", F.lit(0)) / F.lit(weeks)).alias("usual_demand"),
    )
    off = F.col("demand_count") - F.col("usual_demand")
    allowed = F.lit(deviations**2) * F.greatest("usual_demand", F.lit(1.0))
    return demand.withColumn("is_unusual", off * off > allowed)


def edge_neighbours(grid: GridConfig = DEFAULT_GRID) -> dict[str, list[str]]:
    """Codes of the cells that share an edge with each cell of the grid."""

    def code(r: int, c: int) -> str:
        return f"ZONE-{chr(65 + r)}{c + 1}"

    return {
        code(r, c): [
            code(r + dr, c + dc)
            for dr, dc in ((-1, 0), (0, -1), (0, 1), (1, 0))
            if 0 <= r + dr < grid.rows and 0 <= c + dc < grid.cols
        ]
        for r in range(grid.rows)
        for c in range(grid.cols)
    }


def best_moves(balance: dict[str, int], neighbours: dict[str, list[str]]) -> list[tuple[str, str, int]]:
    """Moves (from, to, drivers) between neighbours that serve as much of the shortage as possible.

    ``balance`` has the drivers each zone can spare, or lacks if negative.  Drivers
    go along the shortest open chain of zones: one that has some to spare sends them
    to a short neighbour, which may free a driver already promised to it for
    another.  When no chain is left, no plan serves more.
    """
    left = dict(balance)
    sent: dict[tuple[str, str], int] = {}
    while True:
        came_from: dict[str, str | None] = {z: None for z in sorted(left) if left[z] > 0}
        queue, short = deque(came_from), None
        while queue and short is None:
            zone = queue.popleft()
            if balance[zone] > 0:
                onward = [z for z in neighbours[zone] if balance.get(z, 0) < 0]
            else:
                onward = [z for z in neighbours[zone] if sent.get((z, zone), 0) > 0]
            for z in onward:
                if z not in came_from:
                    came_from[z] = zone
                    queue.append(z)
            short = zone if left[zone] < 0 else None
        if short is None:
            return [(a, b, n) for (a, b), n in sorted(sent.items()) if n > 0]
        chain = [short]
        while came_from[chain[-1]] is not None:
            chain.append(came_from[chain[-1]])
        chain.reverse()
        steps = list(zip(chain, chain[1:]))
        freed = [sent[b, a] for a, b in steps if balance[a] < 0]
        drivers = min(left[chain[0]], -left[short], *freed)
        for a, b in steps:
            if balance[a] > 0:
                sent[a, b] = sent.get((a, b), 0) + drivers
            else:
                sent[b, a] -= drivers
        left[chain[0]] -= drivers
        left[short] += drivers


def driver_moves(rows: DataFrame, grid: GridConfig = DEFAULT_GRID) -> DataFrame:
    """Spare drivers to send into neighbouring hotspots, per window of the surge results ``rows``.

    A hotspot lacks the drivers its demand exceeds its supply by; a zone with more
    supply than demand can spare the difference.  Each window is planned by itself
    over the cells of the grid, so a plan never holds more than one row per cell.
    """
    neighbours = edge_neighbours(grid)
    plan = F.udf(
        lambda balance: best_moves(balance, neighbours),
        "array<struct<from_zone: string, to_zone: string, drivers: bigint>>",
    )
    spare = F.col("supply_count") - F.col("demand_count")
    windows = (
        rows.where(on_grid(F.col("zone_id"), grid) & (F.col("is_hotspot") | (spare > 0)))
        .groupBy("window_start")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("zone_id", spare))).alias("balance"),
            F.bool_or("is_hotspot").alias("_short"),
            F.bool_or(~F.col("is_hotspot")).alias("_spare"),
        )
        .where(F.col("_short") & F.col("_spare"))
    )
    return windows.select("window_start", F.inline(plan("balance")))
