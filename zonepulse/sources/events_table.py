"""A landed table of decoded ride events: decode the stream once, report many times.

Parsing JSON payloads is the dominant cost of every report over the raw
stream.  Landing the decoded events once, as typed Parquet partitioned by UTC
day of arrival, lets each later report read only the two or three columns it
needs (the decoder recognises a landed table and skips parsing).  Records
without a readable event time stay in the table with a null ``event_ts``, so
reports over it give the same results as over the raw records; the
unreadable ones are also written to a quarantine table with their reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse.functions.codec import decode_events
from zonepulse.functions.timeutil import utc_day
from zonepulse.operators.stream_quality import rejects
from zonepulse.schemas import EVENT_FIELDS, RECORD_KEY

LANDED_COLUMNS = RECORD_KEY + ("broker_time",) + EVENT_FIELDS + ("event_ts",)


def land_events(raw: DataFrame, path: str, quarantine_path: str | None = None, load: str = "all") -> None:
    """Decode raw records and store them by arrival day and ``load``.

    ``load`` names a delivery, such as the hour or the files it covers.  A rerun
    replaces what the same load stored for the days it covers; other loads of
    those days stay, so a day can be landed in parts.
    """
    _store_by_day(decode_events(raw, keep=RECORD_KEY + ("broker_time",)), path, load)
    if quarantine_path:
        write_rejects_by_day(raw, quarantine_path, load)


def write_rejects_by_day(raw: DataFrame, path: str, load: str = "all") -> None:
    """Store unreadable records by arrival day and load, replaced as in :func:`land_events`."""
    _store_by_day(rejects(raw), path, load)


def _store_by_day(rows: DataFrame, path: str, load: str) -> None:
    """Replace the days of ``load`` that ``rows`` cover, each in files of even size."""
    (
        rows.withColumns({"arrival_day": utc_day(F.col("broker_time")), "load": F.lit(load)})
        .hint("rebalance", "arrival_day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("arrival_day", "load")
        .parquet(path)
    )


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """The landed events (arrival-day partitions prune on ``broker_time`` day filters)."""
    return spark.read.parquet(path).select(*LANDED_COLUMNS)
