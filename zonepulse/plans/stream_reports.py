"""Reports over the landed event stream: quality checks, analytics, fault injection."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse.functions.codec import decode_events, event_json
from zonepulse.operators import stream_quality as Q
from zonepulse.operators import surge_analytics as A
from zonepulse.operators import synth
from zonepulse.operators.counting import price, surge_results, window_counts, with_archive
from zonepulse.operators.forecast import forecast_demand
from zonepulse.schemas import RECORD_KEY, RESULT_COLUMNS
from zonepulse.session import job_dir
from zonepulse.sources.events_table import land_events, read_events
from zonepulse.sources.tables import ride_archive, ride_messages

FORECAST_DAY = dt.date(2025, 3, 9)


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return ride_messages(spark, base_dir)


def _surge_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return surge_results(_raw(spark, base_dir))


def quarantine(rows: DataFrame, path: str) -> DataFrame:
    """Write rejected records to a quarantine table and return that table."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.parquet(path)


def event_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records without a readable event time, with the reason, written to quarantine."""
    return quarantine(Q.rejects(_raw(spark, base_dir)), job_dir(spark, "event-rejects"))


def events_landing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the decoded events once (typed, by arrival day, with quarantine) and read them back."""
    root = job_dir(spark, "events")
    land_events(_raw(spark, base_dir), f"{root}/events", f"{root}/quarantine")
    return read_events(spark, f"{root}/events")


def partition_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offset range, gaps and broker-time span per topic partition."""
    return Q.partition_offsets(_raw(spark, base_dir))


def duplicate_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Byte-identical repeated deliveries by arrival day and zone."""
    return Q.duplicate_payloads(_raw(spark, base_dir))


def event_type_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per exact event type and zone, with their share of the zone."""
    return Q.event_type_mix(_raw(spark, base_dir))


def zone_code_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every zone text seen, parsed into grid row and column, flagged off-grid or malformed."""
    return Q.zone_codes(_raw(spark, base_dir))


def zone_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events whose pickup lies outside the cell of the zone they name."""
    return Q.zone_mismatch(_raw(spark, base_dir))


def late_event_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Late and early arrivals by arrival hour and zone."""
    return Q.late_event_share(_raw(spark, base_dir))


def ingest_lag_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate arrival-lag quantiles per zone."""
    return Q.ingest_lag_quantiles(_raw(spark, base_dir))


def lifecycle_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly ride acceptances, starts and completions per zone."""
    return Q.lifecycle_counts(_raw(spark, base_dir))


def active_riders_exact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact daily distinct requesting riders and available drivers per zone."""
    return Q.active_riders(_raw(spark, base_dir), exact=True)


def active_riders_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate daily distinct requesting riders and available drivers per zone."""
    return Q.active_riders(_raw(spark, base_dir), exact=False)


def zone_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One summary line per zone over the whole stream."""
    return A.zone_summary(_raw(spark, base_dir))


def zone_hour_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean surge and hotspot share per zone and hour of day."""
    return A.zone_hour_profile(_surge_rows(spark, base_dir))


def zone_hour_of_week_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean surge and hotspot share per zone and hour of the week, to staff for recurring peaks."""
    events = with_archive(_raw(spark, base_dir), ride_archive(spark, base_dir))
    return A.zone_hour_of_week_profile(price(window_counts(events)))


def tier_minutes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minutes per zone and day in each surge tier."""
    return A.tier_minutes(_surge_rows(spark, base_dir))


def multiplier_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of the 5-minute multiplier per zone."""
    return A.multiplier_quantiles(_surge_rows(spark, base_dir))


def hotspot_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of consecutive hotspot windows per zone."""
    return A.hotspot_episodes(_surge_rows(spark, base_dir))


def hotspot_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hotspot zones touching on the grid, grouped into clusters per window."""
    return A.hotspot_clusters(_surge_rows(spark, base_dir))


def surge_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Surge results counting each request id once (its earliest delivery)."""
    return A.dedup_surge(_raw(spark, base_dir)).select(*RESULT_COLUMNS)


def demand_forecast(spark: SparkSession, base_dir: str, day: dt.date = FORECAST_DAY) -> DataFrame:
    """Day-ahead 5-minute demand forecast per grid zone, learned from earlier days."""
    return forecast_demand(_raw(spark, base_dir), day)


def event_to_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded events with a readable time re-encoded as wire JSON, nulls explicit."""
    ev = decode_events(_raw(spark, base_dir))
    return ev.where(F.col("event_ts").isNotNull()).select(*RECORD_KEY, event_json(ev).alias("message"))


def inject_late(spark: SparkSession, base_dir: str) -> DataFrame:
    """A tenth of timed events back-dated by one to five minutes, reproducibly."""
    ev = decode_events(_raw(spark, base_dir), fields=(), keep=RECORD_KEY)
    timed = ev.where(F.col("event_ts").isNotNull())
    return synth.inject_late(timed, list(RECORD_KEY)).select(
        *RECORD_KEY, "event_ts", "is_late", "shifted_ts", "event_time_text"
    )


def inject_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """A twentieth of records replaced by copies of recent originals, row count kept."""
    raw = _raw(spark, base_dir).select(*RECORD_KEY, "broker_time", "value")
    order = [F.col("broker_time"), F.col("kafka_partition"), F.col("kafka_offset")]
    out = synth.inject_duplicates(raw, order, list(RECORD_KEY))
    return out.select("position", *RECORD_KEY, "source_position", "value")
