"""Activity sketches, and days on which demand changed for good."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.helpers import data_dir, duck_rows
from zonepulse.operators import drivers
from zonepulse.operators.history import level_shifts
from zonepulse.plans import expected_sql as R
from zonepulse.plans import rides
from zonepulse.sources.tables import ride_messages


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_estimates_are_close_to_exact_counts(spark, sf):
    base = data_dir(sf)
    exact = {tuple(r[:2]): r[2:] for r in duck_rows(base, R.ACTIVE_PEOPLE_SQL)[1]}
    found = {(r["as_of"], r["zone_id"]): (r["riders"], r["drivers"]) for r in rides.active_last_24h(spark, base).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(a - b) <= 0.05 * b for key in exact for a, b in zip(found[key], exact[key]))


def test_days_delivered_one_by_one_and_again_give_the_same(spark, tmp_path):
    raw = ride_messages(spark, data_dir("sf0.01"))
    whole, parts = str(tmp_path / "whole"), str(tmp_path / "parts")
    drivers.store_activity(raw, whole)
    early = F.col("broker_time") < F.lit("2025-03-06T00:00:00Z").cast("timestamp")
    for part in (raw.where(early), raw.where(~early), raw.where(early)):
        drivers.store_activity(part, parts)
    a, b = (sorted(map(str, drivers.active_people(spark, path, hours=48).collect())) for path in (whole, parts))
    assert a == b


def counts(levels, seed=1):
    """Made-up daily counts that scatter like independent events."""
    draw = random.Random(seed)
    return [max(0, round(draw.gauss(level, level**0.5))) for level in levels]


def test_planted_shifts_are_found_and_flat_series_have_none():
    flat = [1.0] * 35
    for seed in range(200):
        assert level_shifts(counts([400] * 35, seed), flat, 5, 3.0) == []
    for seed in range(50):
        ((day, before, after),) = level_shifts(counts([400] * 20 + [520] * 15, seed), flat, 5, 3.0)
        assert abs(day - 20) <= 1 and abs(before - 400) < 30 and abs(after - 520) < 30
    two = level_shifts(counts([100] * 12 + [200] * 11 + [100] * 12), flat, 5, 3.0)
    assert [day for day, *_ in two] == [12, 23]


def test_weekends_and_empty_series_are_no_shift():
    week = [1.0] * 5 + [0.5] * 2
    assert level_shifts(counts([300 * w for w in week * 5]), week * 5, 5, 3.0) == []
    assert level_shifts([0] * 35, [1.0] * 35, 5, 3.0) == [] == level_shifts([5, 900], [1.0] * 2, 5, 3.0)
