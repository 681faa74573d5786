"""Inputs that look nearly right: each must be refused, or read in the one way that is right."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from zonepulse.functions.codec import decode_events
from zonepulse.functions.pricing import multiplier_label
from zonepulse.operators.stream_quality import rejects
from zonepulse.operators.surge_analytics import zone_hour_of_week_profile
from zonepulse.sources.legacy_log import parse_legacy_lines

GOOD = '{"zone_id":"ZONE-C3","event_type":"ride_request","event_time":"2025-03-03T00:01:00"}'


@pytest.mark.parametrize(
    "payload", [GOOD + " x", GOOD + GOOD, GOOD + ',"x":1', GOOD + ',"_end":1', f'1,"_event":{GOOD}', f'{GOOD},"_event":{GOOD}', f"[{GOOD}]", GOOD.replace('"', "'"), '{"pickup_lat":NaN,"zone_id":"A"}', GOOD[:-1], "1", ""]
)
def test_only_one_json_object_is_an_event(spark, payload):
    raw = spark.createDataFrame([(payload.encode(),), (f" {GOOD}\n".encode(),)], "value binary")
    rows = decode_events(raw, keep=()).select("zone_id", "event_type", "event_ts").collect()
    assert tuple(rows[0]) == (None, None, None)
    assert rows[1]["zone_id"] == "ZONE-C3" and rows[1]["event_ts"] is not None


def test_what_is_no_single_object_is_refused_as_such(spark):
    payloads = [GOOD + " x", GOOD + GOOD, GOOD + ',"x":1', "[]", "", "{}", '{"event_time":7}', '{"event_time":"soon","more":{}}']
    rows = [("t", 0, i, p.encode()) for i, p in enumerate(payloads)]
    raw = spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long, value binary")
    found = {r["kafka_offset"]: r["reason"] for r in rejects(raw.selectExpr("*", "timestamp'2025-03-03' AS broker_time")).collect()}
    assert found == {**dict.fromkeys(range(5), "not_an_object"), 5: "no_event_time", 6: "no_event_time", 7: "bad_event_time"}


def test_labels_follow_one_rule_at_any_size(spark):
    values = [1.025, 1.125, 1.995, 1.999, 15.125, 17.125, 123456.125]
    labels = spark.createDataFrame([(v,) for v in values], "m double").select(multiplier_label(F.col("m"))).collect()
    assert [r[0] for r in labels] == ["x1.02", "x1.13", "x2.00", "x2.00", "x15.13", "x17.13", "x123456.13"]


def test_legacy_lines_hold_whole_objects_only(spark):
    item = '{"zone_id":"ZONE-A1","demand_count":1}'
    lines = [item, item + item, item + " x", f"[{item},{item}]", f"[{item},7]", f"[]{item}", item[:-1], item + ',"x":1', f'1,"p":{item}']
    table = spark.createDataFrame([("o", i, x) for i, x in enumerate(lines)], "object_name string, line_no long, line string")
    rows = sorted((r["line_no"], r["item"], r["zone_id"]) for r in parse_legacy_lines(table).collect())
    assert rows == [(0, 1, "ZONE-A1"), (3, 1, "ZONE-A1"), (3, 2, "ZONE-A1"), (5, 1, "ZONE-A1")]


def test_hours_of_the_week_start_on_monday(spark):
    monday = dt.datetime(2025, 3, 3, 1, 5)
    rows = [("Z", monday, 1.0, False), ("Z", monday + dt.timedelta(days=7), 3.0, True), ("Z", monday + dt.timedelta(days=6), 2.0, False)]
    table = spark.createDataFrame(rows, "zone_id string, window_start timestamp, surge_multiplier double, is_hotspot boolean")
    found = {r["hour_of_week"]: tuple(r)[2:] for r in zone_hour_of_week_profile(table).collect()}
    assert found == {1: (2, 2.0, 0.5), 145: (1, 2.0, 0.0)}
