"""Repair conversations: the cheapest edits that make user and assistant take turns.

A sound conversation has an optional system turn and then user and assistant in
turn, ending with the assistant, or nothing at all.  Each turn is kept, given
another role or deleted, and turns without text are inserted where one is missing.
Blank turns and repeats have to go, and a turn that breaks off costs extra to keep.

The edits come from a dynamic program over the turns, backwards from the end.  It
stores its costs only at about the square root of the number of turns, and
works out each block between two such places again on its way forward, where it
takes the first letter in ASCII order that still leads to the least total.  It
needs one byte per turn; texts are only streamed past, first to mark faults and
then to apply the edits, so a conversation of any length fits into a task.

Defined results: null roles and texts count as one space, and a role other than
system, user and assistant by its first letter has to change.  Turns are ordered by
number (nulls first), then role and text, so repeated rows stand together.  Rows
without a conversation id form one conversation.  A table without rows gives none.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from math import inf, isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonepulse.llm.tables import BLANKS, saved

DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
BROKEN_OFF = 1

# Where a conversation stands: nothing yet, or after a turn of system, user or assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NAMES = {USER: "user", ASSISTANT: "assistant"}
#: Whose turn an edit can make next.
NEXT = (USER, USER, ASSISTANT, USER)
#: Pairs of roles that may follow one another.
FOLLOWS = ((SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER))

# A turn's code: its role in the lowest two bits (0 if it has none of the three), then its faults.
BLANK, REPEAT, TRUNCATED = 4, 8, 16


def with_inserts(costs: list[float]) -> list[float]:
    """``costs`` by standing, where up to two turns may first be inserted."""
    one = COSTS[INSERT]
    return [min(c, one + costs[NEXT[s]], 2 * one + costs[NEXT[NEXT[s]]]) for s, c in enumerate(costs)]


def steps(code: int) -> list[list[tuple[str, int, int]]]:
    """For each standing, the edits of a turn with ``code``: letter, cost and standing after it."""
    role, extra = code & 3, BROKEN_OFF if code & TRUNCATED else 0
    table = []
    for standing in range(4):
        edits = [(DELETE, COSTS[DELETE], standing)]
        if not code & (BLANK | REPEAT):
            if role == NEXT[standing] or (role == SYSTEM and standing == NOTHING):
                edits.append((KEEP, COSTS[KEEP] + extra, role))
            edits.append((REROLE, COSTS[REROLE] + extra, NEXT[standing]))
        table.append(edits)
    return table


STEPS = {code: steps(code) for code in range(32)}
AT_END = with_inserts([0, inf, inf, 0])


def back(code: int, after: list[float]) -> list[float]:
    """Least cost from before a turn to the end, by standing."""
    return with_inserts([min(cost + after[then] for _, cost, then in edits) for edits in STEPS[code]])


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """Least cost for turns with these codes, and the ASCII-least edits that reach it."""
    size = isqrt(len(codes)) + 1
    marks = [AT_END]
    costs = AT_END
    for i in range(len(codes) - 1, -1, -1):
        costs = back(codes[i], costs)
        if i % size == 0:
            marks.append(costs)
    total, standing, edits = costs[NOTHING], NOTHING, []
    marks.pop()
    for start in range(0, len(codes), size):
        block = codes[start : start + size]
        ahead = [marks.pop()]
        for code in reversed(block):
            ahead.append(back(code, ahead[-1]))
        now = ahead.pop()
        for code in block:
            after = ahead.pop()
            while True:
                left = now[standing]
                choices = [(letter, then, False) for letter, cost, then in STEPS[code][standing] if cost + after[then] == left]
                if COSTS[INSERT] + now[NEXT[standing]] == left:
                    choices.append((INSERT, NEXT[standing], True))
                letter, standing, again = min(choices)
                edits.append(letter)
                if not again:
                    break
            now = after
    while AT_END[standing]:
        edits.append(INSERT)
        standing = NEXT[standing]
    return int(total), "".join(edits)


AUDIT = "conv bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"


def _audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each run of equal ``conv``, which may go on over several batches."""

    def audit(conv: int | None, parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        codes = np.concatenate([part["code"].to_numpy() for part in parts])
        turns = pa.chunked_array([part["turn"] for part in parts]).drop_null().to_numpy()
        gaps = turns[-1] - turns[0] - np.count_nonzero(np.diff(turns)) if len(turns) else 0
        roles = codes & 3
        pairs = roles[:-1] * 4 + roles[1:]
        illegal = len(pairs) - np.isin(pairs, [a * 4 + b for a, b in FOLLOWS]).sum()
        faults = [np.count_nonzero(codes & fault) for fault in (BLANK, REPEAT, TRUNCATED)]
        cost, edits = cheapest_edits(codes.astype(np.uint8).tobytes())
        values = [conv, int(gaps), *faults, int(illegal), cost]
        return pa.RecordBatch.from_arrays(
            [*(pa.array([x], pa.int64()) for x in values), pa.array([edits])],
            names=["conv", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"],
        )

    held: list[pa.RecordBatch] = []
    current = None
    for batch in batches:
        runs = pc.run_end_encode(batch["conv"])
        start = 0
        for conv, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            if held and conv != current:
                yield audit(current, held)
                held = []
            current = conv
            held.append(batch.slice(start, end - start))
            start = end
    if held:
        yield audit(current, held)


def _turns(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    return turns.select(
        F.col(id_col).cast("bigint").alias("conv"), F.col(turn_col).cast("bigint").alias("turn"),
        F.coalesce(role_col, F.lit(" ")).alias("role"), F.coalesce(text_col, F.lit(" ")).alias("text"),
    )


def find_edits(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per conversation: conv, its faults, and the cost and letters of its edits.

    gaps are turn numbers missing between the first and the last; blank, duplicate
    and truncated count turns by their first fault; illegal counts neighbours whose
    roles may not follow one another.
    """
    rows = _turns(turns, id_col, turn_col, role_col, text_col).repartition("conv")
    role = F.substring("role", 1, 1)
    earlier = F.row_number().over(Window.partitionBy("conv", "role", "text").orderBy("turn")) > 1
    code = (
        F.when(role == "s", SYSTEM).when(role == "u", USER).when(role == "a", ASSISTANT).otherwise(NOTHING)
    ) + (
        F.when(~F.col("text").rlike(f"[^{BLANKS}]"), BLANK)
        .when(earlier, REPEAT)
        .when(~F.col("text").rlike(f"[.!?][{BLANKS}]*+\\z"), TRUNCATED)
        .otherwise(0)
    )
    coded = rows.withColumn("code", code).sortWithinPartitions("conv", "turn", "role", "text")
    return coded.select("conv", "turn", "code").mapInArrow(_audits, AUDIT)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply each conversation's letters, which come before its turns, to the turns as they pass."""
    names = ["conv", "place", "edit", "role", "text"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
    left: Iterator[str] = iter("")
    conv, place, standing = None, 0, NOTHING
    out: list[tuple] = []

    def add(edit: str, role: str, text: str) -> None:
        nonlocal place
        out.append((conv, place, edit, role, text))
        place += 1

    def inserted(letters: Iterator[str]) -> str | None:
        """Add turns for all insertions that come next, and return the letter after them."""
        nonlocal standing
        for letter in letters:
            if letter != INSERT:
                return letter
            standing = NEXT[standing]
            add(INSERT, NAMES[standing], "")
        return None

    for batch in batches:
        for next_conv, audit, role, text in zip(*(batch[c].to_pylist() for c in ("conv", "audit", "role", "text"))):
            if audit is not None:
                inserted(left)
                left, conv, place, standing = iter(audit), next_conv, 0, NOTHING
                continue
            letter = inserted(left)
            if letter == REROLE:
                standing = NEXT[standing]
                add(letter, NAMES[standing], text)
            elif letter == KEEP:
                standing = SYSTEM if role[0] == "s" else NEXT[standing]
                add(letter, role, text)
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out), types)], names=names)
            out.clear()
    inserted(left)
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out), types)], names=names)


def apply_edits(
    turns: DataFrame, edits: DataFrame,
    id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
) -> DataFrame:
    """Turns of the repaired conversations: conv, place (from 0), edit, role, text.

    ``edits`` is what :func:`find_edits` gave for the same turns.  Each conversation's
    turns lie together and in order.
    """
    rows = _turns(turns, id_col, turn_col, role_col, text_col).withColumn("audit", F.lit(None).cast("string"))
    letters = edits.select("conv", "audit")
    both = rows.unionByName(letters, allowMissingColumns=True)
    ordered = both.repartition("conv").sortWithinPartitions("conv", F.col("audit").isNull(), "turn", "role", "text")
    return ordered.select("conv", "audit", "role", "text").mapInArrow(
        _repaired, "conv bigint, place bigint, edit string, role string, text string"
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([conv], pa.int64()), pa.array([digest.hexdigest()])], names=["conv", "sha256"])

    conv, digest = None, None
    for batch in batches:
        for next_conv, place, role, text in zip(*(batch[c].to_pylist() for c in ("conv", "place", "role", "text"))):
            if place == 0:
                if digest:
                    yield row()
                conv, digest = next_conv, sha256()
            digest.update(f"{'' if place == 0 else chr(10)}{role}:{text}".encode())
    if digest:
        yield row()


def repair_report(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """What :func:`find_edits` returns, with a digest of each repaired conversation (role:text, one per line)."""
    columns = (id_col, turn_col, role_col, text_col)
    edits = saved(find_edits(turns, *columns), "conversation-edits")
    digests = apply_edits(turns, edits, *columns).mapInArrow(_digests, "conv bigint, sha256 string")
    # an id may be null
    digests = digests.withColumnRenamed("conv", "of")
    empty = F.lit(sha256().hexdigest())
    return edits.join(digests, F.col("conv").eqNullSafe(F.col("of")), "left").select(
        *edits.columns, F.coalesce("sha256", empty).alias("repaired_sha256")
    )
