"""What riders were quoted with the data received by then, beside the price on complete data."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonepulse.config import DEFAULT_PRICING, PricingConfig
from zonepulse.functions.codec import decode_events
from zonepulse.functions.pricing import surge_multiplier
from zonepulse.operators.counting import window_start_micros
from zonepulse.schemas import RECORD_KEY


def known_windows(windows: pd.DataFrame) -> Iterator[tuple[list[int], list[int]]]:
    """For each of a zone's windows, in order, the earlier ones that its requests can be priced by.

    ``windows`` has ``known`` (when the first of its events arrived) and ``asked`` (when
    the first request in it arrived, if any).  The result gives the places of the
    windows and when they became known, the newest first.  A window is left out if
    a newer one was known as soon, and so is everything older than one known to all.
    """
    newest_last: list[tuple[int, int]] = []
    for place, (known, asked) in enumerate(zip(windows["known"], windows["asked"])):
        usable = []
        if not pd.isna(asked):
            for earlier in reversed(newest_last):
                usable.append(earlier)
                if earlier[1] <= asked:
                    break
        yield [p for p, _ in usable], [since for _, since in usable]
        while newest_last and newest_last[-1][1] >= known:
            newest_last.pop()
        newest_last.append((place, known))


def _choices(windows: pd.DataFrame) -> pd.DataFrame:
    windows = windows.sort_values("start", ignore_index=True)
    choices = [
        [{"window": int(windows["start"][p]), "since": since} for p, since in zip(*usable)] for usable in known_windows(windows)
    ]
    return windows[["zone_id", "start"]].assign(choices=choices)


def live_quotes(raw: DataFrame, cfg: PricingConfig = DEFAULT_PRICING) -> DataFrame:
    """Each ride request with its quote at the time it arrived and its price on complete data.

    Both take the zone's newest finished window.  The quote knows only records that
    had reached the broker by then: a window none of whose events had arrived does
    not exist for it, and of the window it takes it counts only what had arrived.

    Which windows were known is worked out on the table of windows.  The counts at
    the time of a quote are running sums over one window of one zone in order of
    arrival, so no step orders a zone's whole history of events.
    """
    fields = ("request_id", "event_type", "zone_id")
    events = decode_events(raw, fields=fields, keep=(*RECORD_KEY, "broker_time"))
    timed = events.where(F.col("event_ts").isNotNull()).select(
        *RECORD_KEY, "request_id", "zone_id", "event_ts",
        F.unix_micros("broker_time").alias("at"),
        window_start_micros(F.col("event_ts"), cfg.window).alias("start"),
        F.coalesce(F.col("event_type") == cfg.demand_type, F.lit(False)).alias("demand"),
        F.coalesce(F.col("event_type") == cfg.supply_type, F.lit(False)).alias("supply"),
    )
    windows = timed.groupBy("zone_id", "start").agg(
        F.min("at").alias("known"),
        F.min(F.when(F.col("demand"), F.col("at"))).alias("asked"),
        F.count_if("demand").alias("n_demand"),
        F.count_if("supply").alias("n_supply"),
    )
    before = Window.partitionBy("zone_id").orderBy("start")
    final = windows.select(
        F.col("zone_id").alias("_zone"),
        F.col("start").alias("_start"),
        F.lag("start").over(before).alias("final"),
        F.coalesce(
            F.lag(surge_multiplier(F.col("n_demand"), F.col("n_supply"), cfg)).over(before), F.lit(cfg.floor)
        ).alias("final_multiplier"),
    )
    choices = (
        windows.select("zone_id", "start", "known", "asked")
        .groupBy("zone_id")
        .applyInPandas(_choices, "zone_id string, start bigint, choices array<struct<window: bigint, since: bigint>>")
        .select(F.col("zone_id").alias("_of_zone"), F.col("start").alias("_of_start"), "choices")
    )
    in_window = F.col("zone_id").eqNullSafe(F.col("_zone")) & (F.col("start") == F.col("_start"))
    with_choices = F.col("_zone").eqNullSafe(F.col("_of_zone")) & (F.col("_start") == F.col("_of_start"))
    quoted = F.get(F.filter("choices", lambda c: c["since"] <= F.col("at")), F.lit(0))["window"]
    requests = timed.where("demand").join(final.join(choices, with_choices), in_window).withColumn("quoted", quoted)

    details = (*RECORD_KEY, "request_id", "event_ts", "quoted", "final", "final_multiplier")
    # A request reads its window's counts as they stood when it arrived.  Without a window
    # to read it stays with its own, and costs the floor.
    asking = requests.select(
        *details, "zone_id", F.coalesce("quoted", "start").alias("start"), "at", F.lit(True).alias("asks"),
        F.lit(False).alias("demand"), F.lit(False).alias("supply"),
    )
    arriving = timed.select("zone_id", "start", "at", F.lit(False).alias("asks"), "demand", "supply")
    so_far = (
        Window.partitionBy("zone_id", "start").orderBy("at", "asks").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    counted = asking.unionByName(arriving, allowMissingColumns=True).withColumns({
        "n_demand": F.count_if("demand").over(so_far), "n_supply": F.count_if("supply").over(so_far),
    })
    multiplier = surge_multiplier(F.col("n_demand"), F.col("n_supply"), cfg)
    return counted.where("asks").select(
        *RECORD_KEY, "request_id", "zone_id", "event_ts",
        F.timestamp_micros("quoted").alias("quoted_window"),
        F.when(F.col("quoted").isNull(), F.lit(cfg.floor)).otherwise(multiplier).alias("quoted_multiplier"),
        F.timestamp_micros("final").alias("final_window"),
        "final_multiplier",
    )
