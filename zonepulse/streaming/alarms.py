"""Hotspot alarms on the live stream: one message when a zone becomes a hotspot, one when it is over.

The stream's windows come out once, when the watermark closes them.  Each zone with
an alarm keeps one row of state, its last hotspot window, and a timer: if no hotspot
window follows within the quiet time, the timer gives the all-clear, even if the zone
sends nothing any more.  State and timers are in the checkpoint, and the file sink
commits each micro-batch once, so a restart neither loses nor repeats a message.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from zonepulse.config import DEFAULT_PRICING, PricingConfig
from zonepulse.operators.counting import duration_micros
from zonepulse.session import session_settings
from zonepulse.streaming.surge_job import ROCKSDB_PROVIDER, surge_updates

QUIET = "15 minutes"
MESSAGE = "zone_id string, kind string, message_time bigint, window_start bigint, surge_multiplier double"
LAST_HOTSPOT = "window_start bigint, surge_multiplier double"


class AlarmsOfZone(StatefulProcessor):
    """Turns a zone's hotspot windows (start, multiplier) into messages; times are in microseconds."""

    def __init__(self, window: int, quiet: int) -> None:
        self.window, self.quiet = window, quiet

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.last = handle.getValueState("last", LAST_HOTSPOT)

    def over_at(self, start: int) -> int:
        """When an alarm whose last window began at ``start`` is over."""
        return start + self.window + self.quiet

    def messages(self, zone: str | None, rows: list[tuple]) -> pd.DataFrame:
        columns = ["kind", "message_time", "window_start", "surge_multiplier"]
        out = pd.DataFrame(rows, columns=columns)
        out.insert(0, "zone_id", pd.Series([zone] * len(rows), dtype=object))
        return out

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        last = self.last.get() if self.last.exists() else None
        if last is not None:
            self.handle.deleteTimer(self.over_at(last[0]) // 1000)
        out: list[tuple] = []
        for start, multiplier in sorted(x for part in rows for x in zip(part["start"].tolist(), part["multiplier"].tolist())):
            if last is None or start >= self.over_at(last[0]):
                if last is not None:
                    out.append(("clear", self.over_at(last[0]), *last))
                out.append(("raise", start + self.window, start, multiplier))
            last = (start, multiplier)
        over = self.over_at(last[0])
        if over <= timerValues.getCurrentWatermarkInMs() * 1000:
            out.append(("clear", over, *last))
            self.last.clear()
        else:
            self.last.update(last)
            self.handle.registerTimer(over // 1000)
        yield self.messages(key[0], out)

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        last = self.last.get()
        self.last.clear()
        yield self.messages(key[0], [("clear", self.over_at(last[0]), *last)])

    def close(self) -> None:
        pass


def hotspot_alarms(raw: DataFrame, cfg: PricingConfig = DEFAULT_PRICING, quiet: str = QUIET) -> DataFrame:
    """Stream of messages: zone_id, kind, message_time, window_start, surge_multiplier.

    'raise' is due at the end of an alarm's first hotspot window and 'clear' when the
    quiet time after its last one has passed.  Windows and prices in a message are
    those of that first or last window.
    """
    hot = surge_updates(raw, cfg).where("is_hotspot").select(
        "zone_id", F.unix_micros("window_start").alias("start"), F.col("surge_multiplier").alias("multiplier")
    )
    alarms = AlarmsOfZone(duration_micros(cfg.window), duration_micros(quiet))
    sent = hot.groupBy("zone_id").transformWithStateInPandas(alarms, MESSAGE, "append", "eventTime")
    return sent.withColumns({name: F.timestamp_micros(name) for name in ("message_time", "window_start")})


def start_alarms(
    raw: DataFrame, path: str, checkpoint: str, cfg: PricingConfig = DEFAULT_PRICING, quiet: str = QUIET,
    trigger: dict | None = None, state_partitions: int | None = None,
) -> StreamingQuery:
    """Write the messages for the stream ``raw`` to a table at ``path``; the same checkpoint resumes where it stopped."""
    writer = (
        hotspot_alarms(raw, cfg, quiet)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", path)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    settings = {
        # the only store that keeps timers
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
        "spark.sql.shuffle.partitions": str(state_partitions) if state_partitions else None,
    }
    with session_settings(raw.sparkSession, settings):
        return writer.start()
