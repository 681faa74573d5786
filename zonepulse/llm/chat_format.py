"""Conversations as training text, with a loss mask on what the assistant said.

A conversation is rendered whole: each turn between control strings that name
its role and its end.  The text is encoded once with offsets, and the tokens
under the loss are those that overlap an assistant's text; both lists are sorted,
so a binary search finds each turn's tokens.

Control strings inside a turn's own text would forge a turn.  They are broken by
an invisible mark after their first character, and marks of the text itself are
doubled, so the text can be read back exactly.

The tokenizer takes control strings as single tokens.  It can therefore be given
any run of whole turns with the same result, and conversations of any length
pass through in pieces of bounded size.

Defined results: a null text is an empty turn; a null role is written as an
empty one; turns with equal numbers are ordered by role and text; repeated rows
are repeated turns; a table without rows gives none.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer
from tokenizers.processors import ByteLevel

START, SPLIT, END = "<|turn|>", "<|text|>", "<|done|>"
#: Control strings of this template and of others in wide use, which texts must not forge.
CONTROLS = (
    START, SPLIT, END, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>",
    "<|endoftext|>",
)
MARK = "⁠"
FORGED = re.compile("|".join(map(re.escape, (MARK, *CONTROLS))))
#: Characters rendered and encoded at a time.
PIECE_CHARS = 200_000

ROLE_UNDER_LOSS = "assistant"


def escape(text: str) -> str:
    return FORGED.sub(lambda m: m[0][0] + MARK + m[0][1:], text)


def unescape(text: str) -> str:
    return re.sub(f"(?s)(.){MARK}", r"\1", text)


def tokenizer(spec: str) -> Tokenizer:
    """The tokenizer of ``spec`` with this template's control strings and exact offsets."""
    library = Tokenizer.from_str(spec)
    library.add_special_tokens([AddedToken(x, normalized=False, special=True) for x in (START, SPLIT, END)])
    library.post_processor = ByteLevel(trim_offsets=False)
    return library


def render(turns: list[tuple[str, str]]) -> tuple[str, np.ndarray]:
    """The text of ``turns`` (role, text) and the start and end of each turn's own text."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role)}{SPLIT}", escape(text)
        parts += [head, body, END]
        spans.append((at + len(head), at + len(head) + len(body)))
        at += len(head) + len(body) + len(END)
    return "".join(parts), np.array(spans, np.int64).reshape(-1, 2)


def masked_tokens(offsets: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Whether each token overlaps a span; offsets and spans are sorted (start, end)."""
    under = np.zeros(len(offsets) + 1, np.int64)
    spans = spans[spans[:, 1] > spans[:, 0]]
    np.add.at(under, np.searchsorted(offsets[:, 1], spans[:, 0], "right"), 1)
    np.add.at(under, np.searchsorted(offsets[:, 0], spans[:, 1], "left"), -1)
    return np.cumsum(under)[:-1] > 0


SCHEMA = pa.schema(
    [("conv", pa.int64()), ("piece", pa.int64()), ("text", pa.string()), ("ids", pa.list_(pa.int32())),
     ("starts", pa.list_(pa.int32())), ("ends", pa.list_(pa.int32())), ("loss", pa.list_(pa.bool_()))]
)
COLUMNS = (
    "conv bigint, piece bigint, text string, ids array<int>, starts array<int>, ends array<int>, loss array<boolean>"
)


def format_conversations(
    turns: DataFrame, tokenizer_path: str, id_col: str = "conv_id", turn_col: str = "turn",
    role_col: str = "role", text_col: str = "text", piece_chars: int = PIECE_CHARS,
) -> DataFrame:
    """Rows of formatted conversations: conv, piece, text, ids, starts, ends, loss.

    A long conversation has several pieces, numbered in order, each of whole
    turns.  Each token has its id, its start and end in the piece's text, and
    whether it counts for the loss.  ``tokenizer_path`` is a byte-level
    ``tokenizers`` JSON file readable by the driver.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = turns.sparkSession.sparkContext.broadcast(file.read())

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = tokenizer(spec.value)

        def piece(conv: int | None, number: int, rows: list[tuple[str, str]]) -> pa.RecordBatch:
            text, spans = render(rows)
            encoded = library.encode(text, add_special_tokens=False)
            offsets = np.array(encoded.offsets, np.int32).reshape(-1, 2)
            loss = masked_tokens(offsets, spans[[role == ROLE_UNDER_LOSS for role, _ in rows]])
            columns = ([conv], [number], [text], [encoded.ids], [offsets[:, 0]], [offsets[:, 1]], [loss])
            return pa.record_batch([pa.array(x, field.type) for x, field in zip(columns, SCHEMA)], schema=SCHEMA)

        rows, size, number, conv = [], 0, 0, None
        for batch in batches:
            for next_conv, role, text in zip(*(batch[c].to_pylist() for c in ("conv", "role", "text"))):
                if rows and (next_conv != conv or size >= piece_chars):
                    yield piece(conv, number, rows)
                    number = number + 1 if next_conv == conv else 0
                    rows, size = [], 0
                conv = next_conv
                rows.append((role, text))
                size += len(text)
        if rows:
            yield piece(conv, number, rows)

    ordered = (
        turns.select(
            F.col(id_col).alias("conv"), F.col(turn_col).alias("turn"),
            F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"),
        )
        .repartition("conv")
        .sortWithinPartitions("conv", "turn", "role", "text")
        .select("conv", "role", "text")
    )
    return ordered.mapInArrow(pieces, COLUMNS)


def turns_in(text: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted piece."""
    return [tuple(map(unescape, turn.split(SPLIT))) for turn in text.replace(START, "").split(END)[:-1]]


def loss_text(text: str, starts: np.ndarray, ends: np.ndarray, loss: np.ndarray) -> str:
    """What the tokens under the loss cover, each character once, as it was before escaping."""
    starts, ends = starts[loss], ends[loss]
    if not len(starts):
        return ""
    # tokens that share a character or touch join into one stretch
    first = np.flatnonzero(np.r_[True, starts[1:] > np.maximum.accumulate(ends)[:-1]])
    stretches = zip(starts[first], np.maximum.reduceat(ends, first))
    return "".join(unescape(text[a:b]) for a, b in stretches)


DIGEST = pa.schema(
    [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
     ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
)


def summarise(formatted: DataFrame) -> DataFrame:
    """One row per formatted conversation, read back from its pieces.

    conv_id, n_turns, turns_sha256 (digest of role, newline, text, newline per
    turn), loss_chars and loss_sha256 (of the text under the loss), formatted_chars.
    """
    from hashlib import sha256

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row() -> pa.RecordBatch:
            values = (conv, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars)
            return pa.record_batch([pa.array([x], f.type) for x, f in zip(values, DIGEST)], schema=DIGEST)

        open_ = False
        for batch in batches:
            for i in range(batch.num_rows):
                number, text = batch["piece"][i].as_py(), batch["text"][i].as_py()
                if number == 0:
                    if open_:
                        yield row()
                    open_, conv = True, batch["conv"][i].as_py()
                    n_turns, turns, loss_chars, loss, chars = 0, sha256(), 0, sha256(), 0
                for role, said in turns_in(text):
                    n_turns += 1
                    turns.update(f"{role}\n{said}\n".encode())
                starts, ends, under = (np.asarray(batch[c][i].values) if c != "loss" else
                                       batch[c][i].values.to_numpy(zero_copy_only=False) for c in ("starts", "ends", "loss"))
                learnt = loss_text(text, starts, ends, under)
                loss.update(learnt.encode())
                loss_chars += len(learnt)
                chars += len(text)
        if open_:
            yield row()

    return formatted.mapInArrow(
        read, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    )
