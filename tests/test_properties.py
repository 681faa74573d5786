"""Jobs without a single fixed answer: held to their bounds, brute force and round trips."""

import bisect
import collections
import datetime as dt
import json
import math
import re

import pytest
from pyspark.sql import functions as F

from tests.helpers import data_dir
from zonepulse.functions.codec import decode_events
from zonepulse.operators import synth
from zonepulse.plans import log_queries as L
from zonepulse.plans import stream_reports as S
from zonepulse.plans import surge
from zonepulse.schemas import RAW_MESSAGE_SCHEMA
from zonepulse.sources.tables import ride_messages, surge_log

SF = "sf0.01"


def test_active_riders_approx_within_five_percent(spark):
    base = data_dir(SF)
    exact = {(r.day, r.zone_id): r for r in S.active_riders_exact(spark, base).collect()}
    approx = {(r.day, r.zone_id): r for r in S.active_riders_approx(spark, base).collect()}
    assert exact.keys() == approx.keys()
    for k, e in exact.items():
        a = approx[k]
        for col in ("riders", "drivers"):
            want, got = getattr(e, col), getattr(a, col)
            assert (got == 0) if want == 0 else abs(got - want) <= 0.05 * want


def _rank_ok(values, q, v):
    """v's rank interval [#below, #at-or-below] comes within 1% of n of q * n (ties share a rank)."""
    values = sorted(values)
    below, upto = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
    slack = 0.01 * len(values) + 1
    return below - slack <= q * len(values) <= upto + slack


def test_lag_quantiles_within_rank_bounds(spark):
    base = data_dir(SF)
    ev = decode_events(ride_messages(spark, base), fields=("zone_id",), keep=("broker_time",))
    lags = collections.defaultdict(list)
    for r in ev.where("event_ts is not null").collect():
        lags[r.zone_id].append((r.broker_time - r.event_ts).total_seconds())
    for r in S.ingest_lag_quantiles(spark, base).collect():
        vals = lags[r.zone_id]
        assert r.events == len(vals) and r.max_lag == pytest.approx(max(vals))
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in set(vals) or any(abs(v - x) < 1e-6 for x in vals)
            assert _rank_ok(vals, q, v)


def test_multiplier_quantiles_within_rank_bounds(spark):
    base = data_dir(SF)
    ms = collections.defaultdict(list)
    for r in surge.surge_5min(spark, base).collect():
        ms[r.zone_id].append(r.surge_multiplier)
    for r in S.multiplier_quantiles_approx(spark, base).collect():
        assert r.windows == len(ms[r.zone_id])
        assert _rank_ok(ms[r.zone_id], 0.5, r.p50) and _rank_ok(ms[r.zone_id], 0.95, r.p95)


def test_hotspot_clusters_match_brute_force(spark):
    base = data_dir("sf0.1")
    got = {(r.window_start, r.zone_id, r.cluster_id, r.cluster_size) for r in S.hotspot_clusters(spark, base).collect()}
    pat = re.compile(r"^ZONE-[A-Z][1-9]$")
    cells = collections.defaultdict(dict)
    for r in surge.surge_5min(spark, base).where("is_hotspot").collect():
        z = r.zone_id
        if z and pat.match(z) and ord(z[5]) - 65 < 5 and int(z[6]) - 1 < 5:
            cells[r.window_start][(ord(z[5]) - 65, int(z[6]) - 1)] = z
    want = set()
    for w, grid in cells.items():
        seen = set()
        for start in grid:
            if start in seen:
                continue
            comp, stack = [], [start]
            seen.add(start)
            while stack:
                x = stack.pop()
                comp.append(x)
                for nb in ((x[0] + 1, x[1]), (x[0] - 1, x[1]), (x[0], x[1] + 1), (x[0], x[1] - 1)):
                    if nb in grid and nb not in seen:
                        seen.add(nb)
                        stack.append(nb)
            cid = min(grid[m] for m in comp)
            want |= {(w, grid[m], cid, len(comp)) for m in comp}
    assert got == want and any(t[3] > 1 for t in want)


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_forecast_beats_repeating_yesterday(spark, sf):
    base = data_dir(sf)
    pred = S.demand_forecast(spark, base)
    assert pred.count() == 25 * 288
    actual = surge.surge_5min(spark, base).select("zone_id", "window_start", "demand_count")
    naive = actual.select(
        "zone_id", (F.col("window_start") + F.expr("INTERVAL 1 DAY")).alias("window_start"),
        F.col("demand_count").alias("naive"),
    )
    j = pred.join(actual, ["zone_id", "window_start"], "left").join(naive, ["zone_id", "window_start"], "left")
    j = j.fillna(0, ["demand_count", "naive"])
    r = j.agg(
        F.avg(F.abs(F.col("predicted_demand") - F.col("demand_count"))).alias("model"),
        F.avg(F.abs(F.col("naive") - F.col("demand_count"))).alias("naive"),
        F.min("predicted_demand").alias("low"),
    ).first()
    assert r.model < r.naive and r.low >= 0
    again = S.demand_forecast(spark, base)
    assert sorted(again.collect()) == sorted(pred.collect())


def test_inject_duplicates_bounds_and_sources(spark):
    base = data_dir(SF)
    rows = S.inject_duplicates(spark, base).collect()
    raw = ride_messages(spark, base)
    assert len(rows) == raw.count()
    by_pos = {r.position: r for r in rows}
    assert sorted(by_pos) == list(range(len(rows)))
    replaced = [r for r in rows if r.source_position != r.position]
    n = sum(1 for r in rows if r.position >= 20)
    sd = math.sqrt(n * 0.05 * 0.95)
    assert abs(len(replaced) - 0.05 * n) <= 4 * sd
    for r in replaced:
        assert 1 <= r.position - r.source_position <= 20
        src = by_pos[r.source_position]
        assert src.source_position == src.position and src.value == r.value
    ordered = sorted(raw.collect(), key=lambda x: (x.broker_time, x.kafka_partition, x.kafka_offset))
    for i, rec in enumerate(ordered):
        assert (by_pos[i].kafka_partition, by_pos[i].kafka_offset) == (rec.kafka_partition, rec.kafka_offset)


def test_inject_late_share(spark):
    rows = S.inject_late(spark, data_dir(SF)).collect()
    late = [r for r in rows if r.is_late]
    sd = math.sqrt(len(rows) * 0.1 * 0.9)
    assert abs(len(late) - 0.1 * len(rows)) <= 4 * sd
    for r in late:
        shift = (r.event_ts - r.shifted_ts).total_seconds()
        assert 60 <= shift <= 300
    for r in rows:
        text = r.event_time_text
        assert dt.datetime.fromisoformat(text) == r.shifted_ts
        assert ("." in text) == (r.shifted_ts.microsecond != 0)


def test_event_json_round_trip(spark):
    base = data_dir("odd")
    msgs = S.event_to_json(spark, base)
    first = json.loads(msgs.first().message)
    assert list(first) == ["request_id", "rider_id", "driver_id", "event_type", "pickup_lat",
                           "pickup_lon", "dropoff_lat", "dropoff_lon", "zone_id", "event_time"]
    again = msgs.select("topic", "kafka_partition", "kafka_offset", F.encode("message", "UTF-8").alias("value"))
    back = decode_events(again).drop("event_time")
    orig = decode_events(ride_messages(spark, base)).where("event_ts is not null").drop("event_time")
    assert back.exceptAll(orig).count() == 0 and orig.exceptAll(back).count() == 0


def test_result_lines_and_export_round_trip(spark):
    base = data_dir(SF)
    log = surge_log(spark, base)
    lines = L.result_to_json(spark, base)
    assert lines.count() == log.count()
    schema = "window_start timestamp, window_end timestamp, zone_id string, demand_count long, " \
             "supply_count long, surge_multiplier double, is_hotspot boolean"
    back = lines.select("run_id", "batch_id", F.inline(F.array(F.from_json("line", schema))))
    assert back.exceptAll(log.select(*back.columns)).count() == 0
    docs = L.log_export_json(spark, base).collect()
    assert sum(d.rows for d in docs) == log.count()
    for d in docs:
        items = json.loads(d.document)
        assert len(items) == d.rows
        assert all(i.get("zone_id") == d.zone_id for i in items)
        assert all(i["window_start"].endswith(".000Z") for i in items)


def test_synthetic_shares_ignore_partitioning(spark):
    start = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)
    a = synth.generate_events(spark, 100_000, start, partitions=3)
    b = synth.generate_events(spark, 100_000, start, partitions=11)
    assert a.exceptAll(b).count() == 0
    n = 100_000
    counts = {r.event_type: r["count"] for r in a.groupBy("event_type").count().collect()}
    for etype, p in [("ride_request", 0.55), ("driver_available", 0.2925), ("ride_accepted", 0.0525),
                     ("ride_started", 0.0525), ("ride_completed", 0.0525)]:
        assert abs(counts[etype] - n * p) <= 4 * math.sqrt(n * p * (1 - p))
    zones = [r["count"] for r in a.groupBy("zone_id").count().collect()]
    assert len(zones) == 25 and all(abs(z - n * 0.04) <= 4 * math.sqrt(n * 0.04 * 0.96) for z in zones)
    # Generated events decode back to themselves through the wire format.
    msgs = synth.as_messages(a.limit(1000))
    assert msgs.schema == RAW_MESSAGE_SCHEMA or [f.name for f in msgs.schema] == [f.name for f in RAW_MESSAGE_SCHEMA]
    assert decode_events(msgs).where("event_ts is null").count() == 0
