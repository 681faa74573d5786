"""Questions about the stream and the archive before it together: what surge does, and when demand changed for good."""

from __future__ import annotations

import datetime as dt
from math import inf, log

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonepulse.config import DEFAULT_GRID, DEFAULT_PRICING, GridConfig, PricingConfig
from zonepulse.functions.timeutil import utc_day
from zonepulse.functions.zones import on_grid, zone_code
from zonepulse.operators.counting import duration_micros, price, window_counts, with_archive


def instant(day: dt.date) -> Column:
    """Start of a UTC day."""
    return F.lit(f"{day.isoformat()}T00:00:00Z").cast("timestamp")


def grid_zones(spark: SparkSession, per_zone: int, grid: GridConfig = DEFAULT_GRID) -> DataFrame:
    """Every zone of the grid with a row for each ``slot`` from 0 to ``per_zone`` - 1."""
    zone = F.floor(F.col("id") / per_zone).cast("int")
    return spark.range(grid.rows * grid.cols * per_zone).select(
        zone_code(F.floor(zone / grid.cols).cast("int"), zone % grid.cols).alias("zone_id"),
        (F.col("id") % per_zone).alias("slot"),
    )


def surge_response(
    raw: DataFrame,
    archive: DataFrame,
    first_day: dt.date,
    weeks: int = 5,
    before: int = 6,
    after: int = 12,
    cfg: PricingConfig = DEFAULT_PRICING,
    grid: GridConfig = DEFAULT_GRID,
) -> DataFrame:
    """Mean demand and supply around the windows in which a zone becomes a hotspot, and what is usual then.

    One row per zone and number of windows from ``before`` windows earlier to
    ``after`` later.  What is usual is the mean of the same time of the week in the
    other weeks.  After counting, all work is on one row per zone and window.
    """
    size = duration_micros(cfg.window)
    a_week = duration_micros("1 week") // size
    end = first_day + dt.timedelta(weeks=weeks)
    counts = price(window_counts(with_archive(raw, archive), cfg), cfg).where(
        (F.col("window_start") >= instant(first_day)) & (F.col("window_start") < instant(end)) & on_grid(F.col("zone_id"), grid)
    )
    slot = ((F.unix_micros("window_start") - F.unix_micros(instant(first_day))) / size).cast("bigint")
    known = counts.select("zone_id", slot.alias("slot"), "demand_count", "supply_count", "is_hotspot")
    same_time = Window.partitionBy("zone_id", F.col("slot") % a_week)

    def usual(count: str) -> Column:
        return (F.sum(count).over(same_time) - F.col(count)) / (weeks - 1)

    filled = {c: F.coalesce(c, F.lit(0)) for c in ("demand_count", "supply_count")}
    every = grid_zones(raw.sparkSession, weeks * a_week, grid).join(known, ["zone_id", "slot"], "left").withColumns(
        {**filled, "is_hotspot": F.coalesce("is_hotspot", F.lit(False))}
    )
    every = every.withColumns({"usual_demand": usual("demand_count"), "usual_supply": usual("supply_count")})
    was_hot = F.lag("is_hotspot", 1, False).over(Window.partitionBy("zone_id").orderBy("slot"))
    starts = every.withColumn("was_hot", was_hot).where("is_hotspot AND NOT was_hot").select(
        "zone_id", F.col("slot").alias("start"), F.explode(F.sequence(F.lit(-before), F.lit(after))).alias("windows_after")
    )
    around = (
        starts.withColumn("slot", F.col("start") + F.col("windows_after"))
        .join(every, ["zone_id", "slot"])
        .groupBy("zone_id", "windows_after")
        .agg(
            F.count(F.lit(1)).alias("starts"),
            F.avg("demand_count").alias("mean_demand"),
            F.avg("supply_count").alias("mean_supply"),
            F.avg("usual_demand").alias("usual_demand"),
            F.avg("usual_supply").alias("usual_supply"),
        )
    )
    rows = grid_zones(raw.sparkSession, before + after + 1, grid).select(
        "zone_id", (F.col("slot") - before).cast("int").alias("windows_after")
    )
    return rows.join(around, ["zone_id", "windows_after"], "left").withColumn("starts", F.coalesce("starts", F.lit(0)))


def level_shifts(counts: list[float], exposure: list[float], shortest: int, strictness: float) -> list[tuple[int, float, float]]:
    """Where a series of counts changes its level: (first place of the new level, level before, level after).

    The series is cut into stretches of at least ``shortest`` places, each with its own
    level per unit of ``exposure``, by dynamic programming over the place of the
    last cut.  A cut has to make the counts likelier by more than ``strictness`` times
    the logarithm of their number.  Counts that scatter more than
    independent events do weigh less by as much.
    """
    n = len(counts)
    sums, exposures = [0.0], [0.0]
    for count, weight in zip(counts, exposure):
        sums.append(sums[-1] + count)
        exposures.append(exposures[-1] + weight)
    if n < 2 * shortest or not sums[-1]:
        return []
    level = sums[-1] / exposures[-1]
    rates = [c / e for c, e in zip(counts, exposure)]
    # half the squared step between neighbours is their variance, whatever the level does elsewhere
    scatter = sorted((b - a) ** 2 / 2 / level * e for a, b, e in zip(rates, rates[1:], exposure))
    # the median of a squared normal deviate is 0.455
    spread = max(1.0, scatter[len(scatter) // 2] / 0.455)

    def misfit(a: int, b: int) -> float:
        total = sums[b] - sums[a]
        return -total * log(total / (exposures[b] - exposures[a])) / spread if total else 0.0

    best, cut = [0.0] + [inf] * n, [0] * (n + 1)
    for end in range(shortest, n + 1):
        for start in range(0, end - shortest + 1):
            cost = best[start] + misfit(start, end) + (strictness * log(n) if start else 0.0)
            if cost < best[end]:
                best[end], cut[end] = cost, start
    ends = [n]
    while cut[ends[-1]]:
        ends.append(cut[ends[-1]])
    edges = [0, *reversed(ends)]
    levels = [(sums[b] - sums[a]) / (exposures[b] - exposures[a]) for a, b in zip(edges, edges[1:])]
    return list(zip(edges[1:-1], levels, levels[1:]))


def demand_shifts(
    raw: DataFrame,
    archive: DataFrame,
    first_day: dt.date,
    days: int = 35,
    shortest: int = 5,
    strictness: float = 3.0,
    cfg: PricingConfig = DEFAULT_PRICING,
    grid: GridConfig = DEFAULT_GRID,
) -> DataFrame:
    """Days on which a zone's daily ride demand changed to a new level, and the levels before and after.

    Days of the week count by how busy they are over all zones, so a weekend is no
    change.  A level has to last ``shortest`` days.  Columns: zone_id, changed_on,
    demand_before, demand_after (requests on a day of usual busyness).  The search sees
    one count per zone and day.
    """
    last_day = first_day + dt.timedelta(days=days)
    requests = with_archive(raw, archive).where(
        (F.col("event_type") == cfg.demand_type) & (F.col("event_ts") >= instant(first_day))
        & (F.col("event_ts") < instant(last_day)) & on_grid(F.col("zone_id"), grid)
    )
    counted = requests.groupBy("zone_id", F.date_diff(utc_day(F.col("event_ts")), F.lit(first_day)).cast("bigint").alias("slot")).agg(
        F.count(F.lit(1)).alias("requests")
    )
    every = grid_zones(raw.sparkSession, days, grid).join(counted, ["zone_id", "slot"], "left").fillna(0, ["requests"])
    weekday = Window.partitionBy(F.col("slot") % 7)
    busyness = F.avg("requests").over(weekday) / F.avg("requests").over(Window.partitionBy())
    series = every.withColumn("busyness", F.greatest(F.coalesce(busyness, F.lit(1.0)), F.lit(0.01))).groupBy("zone_id").agg(
        F.array_sort(F.collect_list(F.struct("slot", "requests", "busyness"))).alias("days")
    )
    find = F.udf(
        lambda series: level_shifts([d["requests"] for d in series], [d["busyness"] for d in series], shortest, strictness),
        "array<struct<day: int, demand_before: double, demand_after: double>>",
    )
    return series.select("zone_id", F.inline(find("days"))).select(
        "zone_id", F.date_add(F.lit(first_day), F.col("day")).alias("changed_on"), "demand_before", "demand_after"
    )
