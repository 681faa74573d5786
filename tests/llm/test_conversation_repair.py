"""Repairs of conversations against all possible edits, and by hand."""

from __future__ import annotations

import random
import re
from hashlib import sha256
from itertools import product

import pytest

from zonepulse.llm import conversation_repair as R

SCHEMA = "conv_id bigint, turn bigint, role string, text string, code string, place string"


def all_outcomes(codes, letters):
    """Roles that ``letters`` can give, or nothing if they do not fit the turns."""
    outcomes, i = {""}, 0
    for letter in letters:
        if letter != "I":
            if i == len(codes):
                return set()
            code, i = codes[i], i + 1
            if letter != "D" and code & (R.BLANK | R.REPEAT):
                return set()
        if letter == "K":
            outcomes = {roles + "?sua"[code & 3] for roles in outcomes}
        elif letter != "D":
            outcomes = {roles + role for roles in outcomes for role in "ua"}
    return outcomes if i == len(codes) else set()


def cost_of(codes, letters):
    kept = [letter for letter in letters if letter != "I"]
    broken = sum(letter != "D" and bool(code & R.TRUNCATED) for letter, code in zip(kept, codes))
    return broken + sum({"D": 3, "I": 2, "K": 0, "R": 2}[x] for x in letters)


def test_least_of_all_edits():
    draw = random.Random(5)
    for n in (1, 2, 3, 4):
        ways = ["".join(w) for size in range(n, n + 3) for w in product("DIKR", repeat=size)]
        for _ in range(25 if n > 2 else 60):
            codes = [draw.choice([0, 1, 2, 3, 2, 3]) + draw.choice([0, 0, 4, 8, 16]) for _ in range(n)]
            fits = [w for w in ways if any(re.fullmatch("(s?(ua)+)?", r) for r in all_outcomes(codes, w))]
            assert R.cheapest_edits(bytes(codes)) == min((cost_of(codes, w), w) for w in fits)


def test_checkpoints_do_not_change_the_edits():
    draw = random.Random(6)
    for n in (1, 15, 16, 17, 400):
        codes = bytes(draw.choice([1, 2, 3, 2, 3]) + draw.choice([0, 0, 4, 8, 16]) for _ in range(n))
        cost, letters = R.cheapest_edits(codes)
        assert cost == cost_of(codes, letters)
        # parts that end where the conversation may end cost no less on their own
        assert cost <= R.cheapest_edits(codes[: n // 2])[0] + R.cheapest_edits(codes[n // 2 :])[0]


def repaired(spark, rows):
    frame = spark.createDataFrame([(*r, "mine", "too") for r in rows], SCHEMA)
    report = {r["conv"]: r for r in R.repair_report(frame).collect()}
    edits = R.find_edits(frame)
    texts = {}
    for r in R.apply_edits(frame, edits).orderBy("conv", "place").collect():
        texts.setdefault(r["conv"], []).append(f"{r['role']}:{r['text']}")
    assert all(r["repaired_sha256"] == sha256("\n".join(texts.get(c, [])).encode()).hexdigest() for c, r in report.items())
    return report, texts


def test_faults_and_repairs_by_hand(spark):
    # made-up turns with one fault each
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
        (2, 0, "user", "One?"), (2, 0, "user", "One?"), (2, 5, "user", "Two."), (2, 7, "assistant", "cut of"),
        (3, None, None, None), (4, 1, "assistant", "Well. \n"), (None, 0, "user", "No id."), (None, 1, "assistant", "None."),
    ]
    report, texts = repaired(spark, rows)
    names = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    assert {c: tuple(r[n] for n in names) for c, r in report.items()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (5, 0, 1, 1, 2, 6, "KDIKK"),
        3: (0, 1, 0, 0, 0, 3, "D"),
        4: (0, 0, 0, 0, 0, 2, "IK"),
        None: (0, 0, 0, 0, 0, 0, "KK"),
    }
    assert texts[2] == ["user:One?", "assistant:", "user:Two.", "assistant:cut of"]
    assert texts[4] == ["user:", "assistant:Well. \n"] and 3 not in texts


def test_long_conversations_and_texts(spark):
    rows = [(7, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(3000)]
    rows += [(8, 0, "user", "word " * 200_000 + "."), (8, 1, "tool", "Fine.")]
    report, texts = repaired(spark, rows)
    assert report[7]["audit"] == "K" * 3000 and report[8]["audit"] == "KR"
    assert texts[8][1] == "assistant:Fine."


def test_no_rows(spark):
    assert R.repair_report(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("codes,expected", [(b"\x02", (2, "KI")), (b"\x01", (3, "D")), (b"\x03\x02", (4, "IKKI"))])
def test_short_ones(codes, expected):
    assert R.cheapest_edits(codes) == expected
