"""Reports over a landed decoded-events table equal the same reports over raw records."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import data_dir
from zonepulse.operators import stream_quality as Q
from zonepulse.operators import surge_analytics as A
from zonepulse.operators.counting import surge_results
from zonepulse.sources.events_table import land_events, read_events
from zonepulse.sources.tables import ride_messages
from zonepulse.streaming import replay


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    raw = ride_messages(spark, data_dir("odd"))
    path = str(tmp_path_factory.mktemp("events") / "events")
    land_events(raw, path, quarantine_path=path + "-quarantine")
    return raw, read_events(spark, path)


@pytest.mark.parametrize(
    "report",
    [
        surge_results,
        A.zone_summary,
        A.dedup_surge,
        Q.late_event_share,
        Q.event_type_mix,
        Q.zone_mismatch,
        Q.lifecycle_counts,
        Q.active_riders,
        replay.stream_updates,
    ],
    ids=lambda f: f.__name__,
)
def test_landed_equals_raw(tables, report):
    raw, landed = tables
    a, b = report(raw), report(landed)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_a_day_landed_in_two_parts_keeps_both(spark, tmp_path):
    raw = ride_messages(spark, data_dir("odd"))
    path, quarantine = str(tmp_path / "events"), str(tmp_path / "quarantine")
    even = F.coalesce(F.col("kafka_offset") % 2 == 0, F.lit(True))
    for load, part in (("even", raw.where(even)), ("odd", raw.where(~even)), ("odd", raw.where(~even))):
        land_events(part, path, quarantine, load=load)
    assert read_events(spark, path).count() == raw.count()
    assert spark.read.parquet(quarantine).count() == Q.rejects(raw).count()
