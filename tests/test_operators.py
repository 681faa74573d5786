"""Operator cases on small rows built here: pricing, dirty payloads, views, log encodings."""

import datetime as dt
import json
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from zonepulse.functions.codec import decode_events
from zonepulse.functions.pricing import hotspot_label, multiplier_label, surge_multiplier, surge_tier
from zonepulse.functions.pricing import is_hotspot as hot
from zonepulse.config import GridConfig
from zonepulse.operators import log_views as V
from zonepulse.operators.counting import surge_results
from zonepulse.operators.stream_quality import rejects
from zonepulse.operators.surge_analytics import dedup_surge, hotspot_clusters
from zonepulse.schemas import LOG_SCHEMA, RAW_MESSAGE_SCHEMA
from zonepulse.sources.legacy_log import legacy_rejects, parse_legacy_lines

T0 = dt.datetime(2024, 1, 1)

# demand, supply -> multiplier, hotspot, tier, label
PRICING = [
    (0, 0, 1.0, False, "normal", "x1.00"),
    (1, 0, 1.0, False, "normal", "x1.00"),
    (2, 0, 2.0, False, "active", "x2.00"),
    (3, 0, 3.0, True, "active", "x3.00"),
    (3, 3, 1.0, False, "normal", "x1.00"),
    (2, 7, 1.0, False, "normal", "x1.00"),
    (6, 5, 1.2, False, "normal", "x1.20"),
    (5, 4, 1.25, False, "elevated", "x1.25"),
    (4, 2, 2.0, False, "active", "x2.00"),
    (5, 2, 2.5, True, "active", "x2.50"),
    (5, 1, 5.0, True, "active", "x5.00"),
    (12, 1, 5.0, True, "active", "x5.00"),
    (41, 40, 1.025, False, "normal", "x1.02"),
    (9, 8, 1.125, False, "normal", "x1.13"),
]


def test_pricing_truth_table(spark):
    df = spark.createDataFrame([(d, s) for d, s, *_ in PRICING], "d long, s long")
    m = surge_multiplier(F.col("d"), F.col("s"))
    out = df.select(m.alias("m")).select(
        "m", hot(F.col("m")).alias("h"), surge_tier(F.col("m")).alias("t"),
        multiplier_label(F.col("m")).alias("l"), hotspot_label(hot(F.col("m"))).alias("hl"),
    ).collect()
    for row, (_, _, m_, h_, t_, l_) in zip(out, PRICING):
        assert row.m == pytest.approx(m_) and row.h == h_ and row.t == t_ and row.l == l_
        assert row.hl == ("\U0001F525 Yes" if h_ else "No")


def _event(**over):
    base = {
        "request_id": "REQ-00000000A1", "rider_id": "RDR-10001", "driver_id": None,
        "event_type": "ride_request", "pickup_lat": 40.751, "pickup_lon": -73.981,
        "dropoff_lat": 40.77, "dropoff_lon": -73.96, "zone_id": "ZONE-A1",
        "event_time": "2024-01-01T00:01:00.250000",
    }
    base.update(over)
    return json.dumps({k: v for k, v in base.items() if v is not _MISSING})


_MISSING = object()

# Payloads made up for the test: one valid request altered in one way each.
DIRTY = [
    ("broken", b'{"request_id": "REQ-1", "event_time"', None, "not_an_object"),
    ("array", b"[" + _event().encode() + b"]", None, "not_an_object"),
    ("empty", b"", None, "not_an_object"),
    ("null", b"null", None, "not_an_object"),
    ("object", b"{}", None, "no_event_time"),
    ("bad utf8", b"\xff\xfe" + _event().encode(), None, "not_an_object"),
    ("no time", _event(event_time=_MISSING).encode(), None, "no_event_time"),
    ("null time", _event(event_time=None).encode(), None, "no_event_time"),
    ("number time", _event(event_time=12345).encode(), None, "no_event_time"),
    ("soon", _event(event_time="soon").encode(), None, "bad_event_time"),
    ("date only", _event(event_time="2024-01-01").encode(), None, "bad_event_time"),
    ("offset", _event(event_time="2024-01-01T02:00:00+02:00").encode(), dt.datetime(2024, 1, 1), None),
    ("zulu", _event(event_time="2024-01-01T00:04:59.999Z").encode(), dt.datetime(2024, 1, 1, 0, 4, 59, 999000), None),
    ("space", _event(event_time="2024-01-01 00:05:00").encode(), dt.datetime(2024, 1, 1, 0, 5), None),
    ("x lat", _event(pickup_lat="x").encode(), dt.datetime(2024, 1, 1, 0, 1, 0, 250000), None),
    ("extra", _event(app_note="n" * 5000, client={"v": 1}).encode(), dt.datetime(2024, 1, 1, 0, 1, 0, 250000), None),
]


def _raw(spark, values):
    rows = [(0, i, "ride-events", T0, 0, None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, RAW_MESSAGE_SCHEMA)


def test_dirty_payloads_decode_and_rejects(spark):
    raw = _raw(spark, [d[1] for d in DIRTY])
    decoded = {r.kafka_offset: r for r in decode_events(raw).collect()}
    reasons = {r.kafka_offset: r.reason for r in rejects(raw).collect()}
    for i, (name, _, ts, reason) in enumerate(DIRTY):
        assert decoded[i].event_ts == ts, name
        assert reasons.get(i) == reason, name
    assert decoded[14].pickup_lat is None and decoded[14].zone_id == "ZONE-A1"
    assert decoded[1].request_id is None  # an array is not an event object
    assert decoded[8].event_time is None  # a number is not event-time text


def test_mistyped_members_read_as_null(spark):
    values = [
        _event(zone_id=5, rider_id={"id": 1}, event_type=True).encode(),
        _event(zone_id="5", rider_id="{not json", event_type="null").encode(),
    ]
    rows = sorted(decode_events(_raw(spark, values)).collect(), key=lambda r: r.kafka_offset)
    assert (rows[0].zone_id, rows[0].rider_id, rows[0].event_type) == (None, None, None)
    assert (rows[1].zone_id, rows[1].rider_id, rows[1].event_type) == ("5", "{not json", "null")


def test_dirty_groups_and_counts(spark):
    values = [
        _event().encode(),
        _event().encode(),  # the same event twice counts twice
        _event(zone_id=_MISSING).encode(),
        _event(event_type=None).encode(),
        _event(event_type="RIDE_REQUEST", zone_id="ZONE-B2").encode(),
        _event(event_type="ride_started", zone_id="zone-a1").encode(),
        _event(event_type="driver_available", event_time="2024-01-01T00:05:00").encode(),
    ]
    rows = {(r.window_start, r.zone_id): r for r in surge_results(_raw(spark, values)).collect()}
    a1 = rows[(T0, "ZONE-A1")]
    assert (a1.demand_count, a1.supply_count) == (2, 0)
    assert rows[(T0, None)].demand_count == 1
    assert (rows[(T0, "ZONE-B2")].demand_count, rows[(T0, "ZONE-B2")].supply_count) == (0, 0)
    assert rows[(T0, "zone-a1")].demand_count == 0
    assert rows[(T0 + dt.timedelta(minutes=5), "ZONE-A1")].supply_count == 1
    assert len(rows) == 5


# The update log of the views: (batch, minute of window, zone, demand, supply, multiplier).
VIEW_LOG = [
    (0, 0, "ZONE-A1", 1, 1, 1.0),
    (0, 0, "ZONE-B2", 3, 2, 1.5),
    (1, 5, "ZONE-A1", 4, 1, 4.0),
    (1, 5, "ZONE-B2", 5, 2, 2.5),
    (2, 0, "ZONE-A1", 2, 1, 2.0),
]


@pytest.fixture()
def view_log(spark):
    rows = [
        (1, b, T0 + dt.timedelta(minutes=m), T0 + dt.timedelta(minutes=m + 5), z, d, s, x, x > 2)
        for b, m, z, d, s, x in VIEW_LOG
    ]
    return spark.createDataFrame(rows, LOG_SCHEMA)


def _ids(rows):
    index = {(r[0], r[2]): i + 1 for i, r in enumerate(VIEW_LOG)}
    return [index[(r.batch_id, r.zone_id)] for r in rows]


def test_views(spark, view_log):
    by_zone = V.history_by_zone(view_log).orderBy("position").collect()
    assert _ids(by_zone) == [1, 3, 5, 2, 4]
    by_surge = V.history_by_surge(view_log).orderBy("position").collect()
    assert _ids(by_surge) == [3, 4, 5, 2, 1]
    assert sorted(_ids(V.board_last(view_log).collect())) == [4, 5]
    lowest = V.board_positions(view_log).orderBy("position").collect()
    assert _ids(lowest) == [2, 1]
    assert sorted(_ids(V.compact_log(view_log).collect())) == [2, 3, 4, 5]
    assert sorted(_ids(V.board_current(view_log).collect())) == [3, 4]


def test_board_changes(spark, view_log):
    old = view_log.where(F.col("batch_id") == 0)
    new = view_log.where(F.col("batch_id") == 2).withColumn("window_start", F.lit(T0 + dt.timedelta(hours=1)))
    cut = T0 + dt.timedelta(minutes=30)
    changes = {r.zone_id: r for r in V.board_changes(old.unionByName(new), cut).collect()}
    assert changes["ZONE-B2"].action == "retire"
    assert changes["ZONE-A1"].action == "update" and changes["ZONE-A1"].new_multiplier == 2.0


R_OBJ = json.dumps({
    "window_start": "2024-01-01T00:00:00.000Z", "window_end": "2024-01-01T00:05:00.000Z",
    "zone_id": "ZONE-A1", "demand_count": 1, "supply_count": 1, "surge_multiplier": 1.0,
    "is_hotspot": False,
})


@pytest.mark.parametrize(
    "lines,rows",
    [
        ([""], 0), (["   "], 0), (["[]"], 0),
        ([R_OBJ, R_OBJ], 2), (["", "  " + R_OBJ + " \r", "", R_OBJ], 2),
        (["[]" + R_OBJ, R_OBJ], 2), (["[" + R_OBJ + "," + R_OBJ + "]"], 2),
        ([R_OBJ[:40]], 0),
    ],
)
def test_legacy_encodings(spark, lines, rows):
    df = spark.createDataFrame([("obj", i + 1, t) for i, t in enumerate(lines)], "object_name string, line_no long, line string")
    parsed = parse_legacy_lines(df).collect()
    assert len(parsed) == rows
    for r in parsed:
        assert r.window_start == T0 and r.zone_id == "ZONE-A1" and r.demand_count == 1
    assert legacy_rejects(df).count() == (1 if lines == [R_OBJ[:40]] else 0)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10_000), st.integers(0, 10_000)), min_size=1, max_size=200))
def test_pricing_laws(spark, pairs):
    df = spark.createDataFrame(pairs, "d long, s long")
    m = surge_multiplier(F.col("d"), F.col("s"))
    rows = df.select("d", "s", m.alias("m"), hot(m).alias("h"), multiplier_label(m).alias("l")).collect()
    for r in rows:
        assert 1.0 <= r.m <= 5.0
        assert r.h == (r.d > 2 * max(r.s, 1))
        # Half up on the exact binary value of the double.
        assert r.l == "x" + str(Decimal(r.m).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def test_run_overlap(spark, view_log):
    later = view_log.where(F.col("batch_id") == 0).withColumn("run_id", F.lit(2).cast("long"))
    later = later.withColumn("demand_count", F.when(F.col("zone_id") == "ZONE-B2", 9).otherwise(F.col("demand_count")))
    rows = {r.zone_id: r for r in V.run_overlap(view_log.unionByName(later)).collect()}
    assert set(rows) == {"ZONE-A1", "ZONE-B2"}
    a1 = rows["ZONE-A1"]  # run 1's final revision of 00:00 is batch 2's (2, 1); run 2 logged (1, 1)
    assert (a1.runs, a1.first_run, a1.first_demand, a1.last_run, a1.last_demand, a1.agree) == (2, 1, 2, 2, 1, False)
    assert rows["ZONE-B2"].last_demand == 9 and not rows["ZONE-B2"].agree


def test_clusters_on_the_largest_grid(spark):
    zones = ["A1", "A2", "B2", "A9", "B1", "M5", "Y9", "Z9", "Z8", "Z1"]
    rows = spark.createDataFrame([(T0, f"ZONE-{z}", z != "B1") for z in zones], "window_start timestamp, zone_id string, is_hotspot boolean")
    got = {r.zone_id[5:]: (r.cluster_id[5:], r.cluster_size) for r in hotspot_clusters(rows, GridConfig(rows=26, cols=9)).collect()}
    assert got == {
        "A1": ("A1", 3), "A2": ("A1", 3), "B2": ("A1", 3), "A9": ("A9", 1), "M5": ("M5", 1),
        "Y9": ("Y9", 3), "Z9": ("Y9", 3), "Z8": ("Y9", 3), "Z1": ("Z1", 1),
    }


def test_repeated_requests_count_once_and_anonymous_events_each(spark):
    values = [
        _event(zone_id="ZONE-B2").encode(),  # the earliest delivery of this request decides its zone
        _event().encode(),
        _event(request_id="REQ-2", event_time="soon").encode(),  # no readable time: the request is left out
        _event(request_id="REQ-2").encode(),
        _event(request_id=None).encode(),
        _event(request_id=None).encode(),
        _event(request_id=None, event_type="driver_available").encode(),
        _event(request_id=None, event_time=None).encode(),
    ]
    got = {r.zone_id: (r.demand_count, r.supply_count) for r in dedup_surge(_raw(spark, values)).collect()}
    assert got == {"ZONE-B2": (1, 0), "ZONE-A1": (2, 1)}
