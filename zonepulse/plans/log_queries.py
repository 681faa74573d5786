"""Jobs over the update log: views, boards, checks and log maintenance."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse.operators import log_views as V
from zonepulse.schemas import LOG_COLUMNS, RESULT_COLUMNS
from zonepulse.session import job_dir
from zonepulse.sources import log_store, log_table
from zonepulse.sources.legacy_log import legacy_rejects, parse_legacy_lines
from zonepulse.sources.tables import legacy_log_lines, restart_log, surge_log

UTC = dt.timezone.utc
# The cut between the "before" and "after" boards of board_changes.
BOARD_CUT = dt.datetime(2025, 3, 5, 7, 0, tzinfo=UTC)
# Retention: results expire 30 days after their window, judged on this date.
RETENTION_AS_OF = dt.datetime(2025, 4, 6, 0, 0, tzinfo=UTC)
RETENTION_DAYS = 30


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    return surge_log(spark, base_dir).select(*LOG_COLUMNS)


def log_read(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored log read back with the fixed schema; a missing log reads as no rows."""
    return log_store.read_log(spark, f"{base_dir.rstrip('/')}/surge_log.parquet")


def log_compacted(spark: SparkSession, base_dir: str) -> DataFrame:
    """The final revision of every window and zone."""
    return V.compact_log(_log(spark, base_dir)).select(
        "window_start",
        "window_end",
        "zone_id",
        "demand_count",
        "supply_count",
        "surge_multiplier",
        "is_hotspot",
        "run_id",
        "batch_id",
    )


def board_last(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per zone, the row appended last."""
    return V.board_last(_log(spark, base_dir)).select(
        "zone_id", "run_id", "batch_id", "window_start", "window_end",
        "demand_count", "supply_count", "surge_multiplier", "is_hotspot",
    )


_EXTREME_COLUMNS = (
    "zone_id", "run_id", "batch_id", "window_start",
    "demand_count", "supply_count", "surge_multiplier", "is_hotspot",
)


def board_lowest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per zone, the logged row with the lowest multiplier."""
    return V.board_lowest(_log(spark, base_dir)).select(*_EXTREME_COLUMNS)


def board_peak(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per zone, the logged row with the highest multiplier."""
    return V.board_peak(_log(spark, base_dir)).select(*_EXTREME_COLUMNS)


def board_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Card positions of the lowest-multiplier board."""
    return V.board_positions(_log(spark, base_dir)).select(
        F.col("position").cast("int").alias("position"), "zone_id", "surge_multiplier", "window_start"
    )


def board_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per zone, the final revision of its newest window."""
    return V.board_current(_log(spark, base_dir)).select(
        "zone_id", "window_start", "window_end", "demand_count", "supply_count",
        "surge_multiplier", "is_hotspot", "run_id", "batch_id",
    )


def board_top_k(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The k zones with the highest current multiplier."""
    return V.board_top_k(_log(spark, base_dir), k).select(
        F.col("rank").cast("int").alias("rank"), "zone_id", "window_start", "demand_count",
        "supply_count", "surge_multiplier", "is_hotspot",
    )


def dashboard_board(spark: SparkSession, base_dir: str) -> DataFrame:
    """The default zone board: each zone's last logged row, labelled, ordered by zone code."""
    log = log_store.read_log(spark, f"{base_dir.rstrip('/')}/surge_log.parquet")
    board = V.labelled(V.board_last(log))
    ranked = V.rank_board(board, [F.col("zone_id").asc_nulls_last()])
    return ranked.select(
        F.col("position").cast("int").alias("position"), "zone_id", "window_start", "demand_count",
        "supply_count", "surge_multiplier", "multiplier_label", "tier", "is_hotspot", "hotspot_label",
    )


def history_by_zone(spark: SparkSession, base_dir: str) -> DataFrame:
    """The history table: every log row, labelled, ordered by zone code."""
    return V.history_by_zone(_log(spark, base_dir)).select(
        "position", "zone_id", "run_id", "batch_id", "window_start", "demand_count",
        "supply_count", "multiplier_label", "tier", "hotspot_label",
    )


def history_by_surge(spark: SparkSession, base_dir: str) -> DataFrame:
    """The history table sorted by multiplier, highest first."""
    return V.history_by_surge(_log(spark, base_dir)).select(
        "position", "zone_id", "run_id", "batch_id", "window_start", "demand_count",
        "supply_count", "surge_multiplier", "multiplier_label", "tier", "hotspot_label",
    )


def zones_present(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each zone text appearing in the log, with its row count."""
    return V.zones_present(_log(spark, base_dir))


def board_changes(spark: SparkSession, base_dir: str, cut: dt.datetime = BOARD_CUT) -> DataFrame:
    """Zones inserted, updated or retired between the boards before and after the cut."""
    return V.board_changes(_log(spark, base_dir), cut)


def hotspot_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Windows in which a zone turns into a hotspot, from the compacted log."""
    return V.hotspot_transitions(_log(spark, base_dir))


def log_hourly_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly demand, supply and repriced surge per zone from final revisions."""
    return V.hourly_rollup(_log(spark, base_dir)).select(
        "hour_start", "zone_id", "windows", "demand_count", "supply_count",
        "surge_multiplier", "is_hotspot",
    )


def log_daily_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily demand, supply, hotspot windows and peak surge per zone from final revisions."""
    return V.daily_summary(_log(spark, base_dir))


def log_run_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Windows logged by several runs and whether the runs' final counts agree."""
    return V.run_overlap(_log(spark, base_dir))


def log_revision_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revisions per run, window and zone, and whether counts ever went down."""
    return V.revision_counts(_log(spark, base_dir))


def log_replayed_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Micro-batches appended to the log more than once."""
    return V.replayed_batches(_log(spark, base_dir))


def result_to_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each log row as one JSON line of the wire format."""
    return V.result_lines(_log(spark, base_dir))


def log_export_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log as JSON array documents, one per zone and day."""
    return V.export_documents(_log(spark, base_dir))


def legacy_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Result rows parsed from old newline-delimited log objects."""
    return parse_legacy_lines(legacy_log_lines(spark, base_dir))


def log_legacy_read(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse the old log lines into result rows, quarantining lines with no readable object."""
    lines = legacy_log_lines(spark, base_dir)
    legacy_rejects(lines).write.mode("overwrite").parquet(job_dir(spark, "legacy-quarantine"))
    return parse_legacy_lines(lines)


def legacy_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Legacy lines that hold text but no readable result object."""
    return legacy_rejects(legacy_log_lines(spark, base_dir))


def log_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current log followed by every row of the old log, nothing removed."""
    current = _log(spark, base_dir).select(F.lit("log").alias("source"), *LOG_COLUMNS)
    old = legacy_rows(spark, base_dir).select(
        F.lit("legacy").alias("source"),
        F.lit(None).cast("long").alias("run_id"),
        F.lit(None).cast("long").alias("batch_id"),
        *LOG_COLUMNS[2:],
    )
    return current.unionByName(old)


def stream_log_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deliver each (run, batch) of the log to the sink and read the stored log back.

    Every batch is written under its own run_id / batch_id directory; a batch
    delivered twice replaces itself, so its repeated rows are stored once.
    """
    path = job_dir(spark, "log-sink")
    log_store.store_batches(_log(spark, base_dir), path)
    return log_store.read_log(spark, path)


def log_truncate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the log, clear it in place, and read what is left: no rows, same columns."""
    path = job_dir(spark, "log-truncate")
    log_store.store_batches(_log(spark, base_dir), path)
    log_store.truncate_log(spark, path)
    return log_store.read_log(spark, path)


def log_retention(
    spark: SparkSession,
    base_dir: str,
    as_of: dt.datetime = RETENTION_AS_OF,
    days: int = RETENTION_DAYS,
) -> DataFrame:
    """Expire results 30 days old by window end and return the log that remains.

    The log is delivered to a catalog table as it is, repeats included, and expired
    there.  The table is kept in a database of its own below the shared job folder.
    """
    database = f"zonepulse_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{job_dir(spark, 'log-retention')}'")
    table = f"{database}.surge_log"
    log_table.create_log_table(spark, table)
    log_table.replace_batches(_log(spark, base_dir), table)
    log_table.expire_log_table(spark, table, as_of, days)
    return log_table.read_log_table(spark, table)


def log_stitch(spark: SparkSession, base_dir: str) -> DataFrame:
    """The results of overlapping job runs as one history without undercounted windows."""
    return V.stitch_runs(restart_log(spark, base_dir)).select(*RESULT_COLUMNS, "run_id", "runs")
