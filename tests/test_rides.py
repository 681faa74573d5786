"""Ride jobs against expected-result SQL, known answers and brute force."""

from __future__ import annotations

import json
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import data_dir
from zonepulse.operators.counting import surge_results
from zonepulse.operators.rides import best_moves, driver_moves, edge_neighbours, ride_quotes, trip_flows
from zonepulse.sources.tables import ride_messages


def records(spark, events):
    rows = [("t", 0, i, json.dumps(e).encode()) for i, e in enumerate(events)]
    return spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long, value binary")


def request(time, zone="ZONE-A1", **more):
    return {"event_type": "ride_request", "zone_id": zone, "event_time": f"2025-03-03T{time}", **more}


def test_a_request_is_priced_by_the_last_finished_window(spark):
    events = [request("00:01:00"), request("00:02:00"), request("00:04:59"), request("00:05:00"), request("03:00:00"), request("00:06:00", None)]
    quotes = {r["kafka_offset"]: (r["surge_multiplier"], r["is_hotspot"]) for r in ride_quotes(records(spark, events)).collect()}
    floor = (1.0, False)
    assert quotes == {0: floor, 1: floor, 2: floor, 3: (3.0, True), 4: floor, 5: floor}


def test_flows_to_a_cell_edge_and_off_the_grid(spark):
    to = [(40.755, -73.985), (40.754999, -73.975), (40.795, -73.98), (None, -73.98)]
    events = [request("00:01:00", dropoff_lat=lat, dropoff_lon=lon) for lat, lon in to]
    flows = {r["dropoff_zone"]: (r["requests"], r["share"]) for r in trip_flows(records(spark, events)).collect()}
    assert flows == {"ZONE-B1": (1, 0.25), "ZONE-A2": (1, 0.25), None: (2, 0.5)}


def most_served(balance, neighbours):
    """Largest total by the minimum cut: the shortages either count whole or through all who can reach them."""
    short = [z for z in balance if balance[z] < 0]
    return min(
        sum(-balance[z] for z in short if z not in cut)
        + sum(n for z, n in balance.items() if n > 0 and set(neighbours[z]) & set(cut))
        for size in range(len(short) + 1)
        for cut in combinations(short, size)
    )


@settings(max_examples=150, deadline=None)
@given(st.dictionaries(st.sampled_from(sorted(edge_neighbours())), st.integers(-6, 6).filter(bool), max_size=14))
def test_moves_keep_the_limits_and_serve_the_most(balance):
    neighbours = edge_neighbours()
    moves = best_moves(balance, neighbours)
    assert all(n > 0 and to in neighbours[source] for source, to, n in moves)
    for zone, limit in balance.items():
        assert sum(n for source, _, n in moves if source == zone) <= max(limit, 0)
        assert sum(n for _, to, n in moves if to == zone) <= max(-limit, 0)
    assert sum(n for *_, n in moves) == most_served(balance, neighbours)


def test_moves_over_the_stream_serve_the_most_in_each_window(spark):
    rows = surge_results(ride_messages(spark, data_dir("sf0.01")))
    neighbours, balances, served = edge_neighbours(), {}, {}
    for r in rows.collect():
        spare = r["supply_count"] - r["demand_count"]
        if r["zone_id"] in neighbours and (r["is_hotspot"] or spare > 0):
            balances.setdefault(r["window_start"], {})[r["zone_id"]] = spare
    for r in driver_moves(rows).collect():
        served[r["window_start"]] = served.get(r["window_start"], 0) + r["drivers"]
    most = {w: most_served(b, neighbours) for w, b in balances.items()}
    assert served and served == {w: n for w, n in most.items() if n}
