"""Hard negatives against a search through all rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from zonepulse.llm.hard_negatives import Anchors, Block, hilbert_keys, mine

SCHEMA = "vec_id bigint, label int, embedding array<float>, id string, score string, anchor string"


def plain_search(rows, scale=256, positives=5, negatives=3):
    """Every anchor (ids divisible by 5) against every row, in plain Python."""
    good = {
        i: (label, [math.floor(float(x) * scale) for x in vector])
        for i, label, vector in rows
        if None not in (i, label, vector) and all(x is not None and math.isfinite(x) for x in vector)
    }
    found = set()
    for anchor, (own, vector) in good.items():
        if anchor % 5:
            continue
        score = {i: sum(a * b for a, b in zip(vector, v)) for i, (_, v) in good.items() if i != anchor}
        best_first = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in best_first if good[i][0] == own][:positives]:
            fits = [i for i in best_first if good[i][0] != own and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            found |= {(anchor, p, rank, n, score[p], score[n]) for rank, n in enumerate(fits[:negatives], 1)}
    return found


def rows_with_ties(seed, n=300, dims=6):
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(4, dims))
    vectors = (centres[draw.integers(0, 4, n)] + 0.4 * draw.normal(size=(n, dims))).round(1 if seed else 4)
    rows = [(i, int(draw.integers(0, 3)), v) for i, v in enumerate(vectors.astype(np.float32).tolist())]
    odd = [[None] * dims, [math.nan] * dims, [math.inf] + [0.0] * (dims - 1), None, [], [1.0], [0.0] * dims]
    return rows + [(n + i, 1, v) for i, v in enumerate(odd)] + [(n + 10, None, [1.0] * dims), (None, 1, [1.0] * dims)]


@pytest.mark.parametrize("seed,block_rows,anchor_bytes", [(0, 40, 600), (1, 64, 1 << 20), (2, 10_000, 1 << 20)])
def test_equals_a_search_through_all_rows(spark, seed, block_rows, anchor_bytes):
    rows = rows_with_ties(seed)
    # whole repeats count once
    frame = spark.createDataFrame([(*r, "x", "y", "z") for r in rows + rows[:20]], SCHEMA)
    mined = mine(frame, F.col("vec_id") % 5 == 0, block_rows=block_rows, anchor_bytes=anchor_bytes)
    assert mined.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    got = [tuple(r) for r in mined.collect()]
    assert len(got) == len(set(got)) and set(got) == plain_search(rows) != set()


def test_no_rows_and_no_anchors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mine(empty, F.lit(True)).count() == 0
    some = spark.createDataFrame([(1, 1, [1.0], "", "", "")], SCHEMA)
    assert mine(some, F.lit(None).cast("boolean")).count() == 0


@pytest.mark.parametrize("dims,bits", [(2, 4), (3, 3), (5, 2)])
def test_neighbours_on_the_curve_are_one_step_apart(dims, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims), -1).reshape(-1, dims)
    keys = [k.tobytes() for k in hilbert_keys(cells, bits)]
    assert len(set(keys)) == len(cells)
    along = cells[sorted(range(len(keys)), key=keys.__getitem__)]
    assert (np.abs(np.diff(along, axis=0)).sum(1) == 1).all()


def test_only_blocks_that_can_hold_a_wanted_score_are_read():
    # scores with the anchor (3, -1) reach from 20 to 34 in the first block and from -34 to -20 in the second
    blocks = [
        Block("near", np.array([8, -4]), np.array([10, 4]), (1, 2), 0),
        Block("far", np.array([-10, -4]), np.array([-8, 4]), (1, 1), 0),
    ]

    def read(least, most, same_label, label=1):
        goal = Anchors(np.array([7]), np.array([label]), np.array([[3, -1]]), np.array([[least]]), np.array([[most]]), same_label)
        return [b.path for b in goal.wanted(blocks)]

    assert read(34, 99, True) == ["near"] and read(35, 99, True) == []
    assert read(-99, -34, True) == ["far"] and read(-20, 20, True) == ["near", "far"]
    assert read(-99, 99, True, label=2) == ["near"] == read(-99, 99, False), "labels count too"
    assert read(1, 0, True) == []
